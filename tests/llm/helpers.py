"""Small documents for the corpus operators, all made up for these tests."""

import random

SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "dor", "pa", "qui", "zen", "bo"]


def word(rnd: random.Random) -> str:
    return "".join(rnd.choice(SYLLABLES) for _ in range(rnd.randint(1, 4)))


def prose(seed: int, n_words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(word(rnd) + ("." if rnd.random() < 0.1 else "") for _ in range(n_words))


def documents(spark, rows):
    """(doc_id, text, lang, source) with an extra column whose name an operator also uses inside."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, score string")


#: Texts that operators must survive: none, empty, white space, one word, very long, a repeated row.
ODD = [(9001, None, None, None), (9002, "", "en", "a"), (9003, " \n\t ", "en", "a"), (9004, "word", "en", None), (9005, "lorem " * 50_000, "en", "a"), (9004, "word", "en", None), (None, "no id here", "en", "a")]
