"""Find license notices in texts.

Fixed phrases are located wherever their words stand consecutively. Reworded
notices are found by an exact set-similarity join between blocks of the texts'
words and notice templates: a block matches when it holds at least
``CONTAINMENT`` of the template's distinct words. Blocks run across line breaks
and overlap by half, and half a block is longer than any template, so a notice
stands whole in one of them however it is wrapped. Words are ordered by how many
blocks hold them, rarest first. A matching block must then hold one of the
template's first few words (prefix filter), have enough known words (length
filter) and enough of them after that first shared word (positional filter);
what remains is counted exactly. No matching block is missed.

The templates are a parameter of bounded size and are sent to the tasks; the
texts are never shuffled, only the few findings are.

Null text counts as empty. Labels belong to a row's id and text, so repeated
rows get equal results and rows with equal id but different texts their own.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices as they stand in documents and source files, by the label they give.
NOTICES = {
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "apache-2.0": "licensed under the apache license version 2 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under a creative commons attribution sharealike 4 0 international license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted",
}
CONTAINMENT = 0.8

_NOT_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{_NOT_WORD}]+"


def _phrase_pattern(phrases: list[str]) -> str:
    """The phrases' words in a row, ASCII case aside, with anything but word characters between."""
    between = f"[{_NOT_WORD}]+"
    spelled = [between.join(f"(?i:{re.escape(w)})" for w in p.split()) for p in phrases]
    return f"(?<![^{_NOT_WORD}])(?:{'|'.join(spelled)})(?![^{_NOT_WORD}])"


def _known_words(text: Column, vocabulary: list[str], half: int) -> Column:
    """Of each block of 2 * ``half`` words, one starting every ``half`` words: its distinct words that stand in some template."""
    known = F.array(*map(F.lit, vocabulary))

    def halves(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words), F.lit(half)), lambda at: F.array_intersect(F.slice(words, at, half), known))

    def blocks(parts: Column) -> Column:
        return F.transform(parts, lambda part, i: F.array_union(part, F.coalesce(F.get(parts, i + 1), F.array().cast("array<string>"))))

    # Each step's result is bound to a name, so it is computed once a text and not once a block.
    words = F.array(F.split(F.lower(text), f"[{_NOT_WORD}]+"))
    return F.flatten(F.transform(F.transform(words, halves), blocks))


def _needed(n_words: int, containment: float) -> int:
    """Shared words that a template of ``n_words`` distinct words asks for."""
    return max(1, math.ceil(containment * n_words - 1e-9))


def notice_matches(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, text_hash, label, containment) of every block of words and template that match."""
    vocabulary = sorted({w for text in notices.values() for w in text.split()})
    half = max(math.ceil(len(text.split()) / containment) for text in notices.values())
    fewest = min(_needed(len(set(text.split())), containment) for text in notices.values())
    blocks = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(_known_words(F.col("text"), vocabulary, half)).alias("words"))
    checkpoint_dir(docs.sparkSession)
    known = blocks.where(F.size("words") >= fewest).checkpoint()
    # At most one row per template word reaches the driver.
    held_by = {r["word"]: r["n"] for r in known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (held_by.get(w, 0), w)))}

    prefixes = []
    for label, text in notices.items():
        ranks = sorted({rank[w] for w in text.split()})
        needed = _needed(len(ranks), containment)
        prefixes += [(label, ranks, needed, place, ranks[place]) for place in range(len(ranks) - needed + 1)]
    templates = docs.sparkSession.createDataFrame(prefixes, "label string, template array<int>, needed int, at int, first int")

    table = F.create_map(*[F.lit(x) for w in vocabulary for x in (w, rank[w])])
    ranked = known.select("doc_id", "text_hash", F.array_sort(F.transform("words", lambda w: table[w])).alias("ranks"))
    after = F.least(F.size("template") - F.col("at"), F.size("ranks") - F.col("place"))
    shared = F.size(F.array_intersect("ranks", "template"))
    return (
        ranked.select("*", F.posexplode("ranks").alias("place", "first"))
        .join(F.broadcast(templates), "first")
        .where((F.size("ranks") >= F.col("needed")) & (F.least("at", "place") + after >= F.col("needed")) & (shared >= F.col("needed")))
        .select("doc_id", "text_hash", "label", (shared / F.size("template")).alias("containment"))
    )


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Word and phrase counts, places and labels of every text."""
    text = F.coalesce("text", F.lit(""))
    any_phrase = _phrase_pattern(list(PHRASES))
    found = F.col("_text").rlike(any_phrase)

    def words_before(pattern: str) -> Column:
        before = F.regexp_extract("_text", pattern, 1)
        return F.when(found, F.regexp_count(before, F.lit(WORD)).cast("long"))

    labels = F.array_compact(F.array(*[F.when(F.col("_text").rlike(_phrase_pattern([p])), F.lit(label)) for p, label in PHRASES.items()]))
    based = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("_text")).select(
        "doc_id",
        "text_hash",
        F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(found, F.regexp_count("_text", F.lit(any_phrase))).otherwise(0).cast("long").alias("n_base"),
        words_before(f"(?s)^(.*?){any_phrase}").alias("first_word"),
        words_before(f"(?s)^(.*){any_phrase}").alias("last_word"),
        F.when(found, labels).otherwise(F.array().cast("array<string>")).alias("base"),
    )
    matched = notice_matches(docs, notices, containment).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment")
    )
    joined = based.join(matched, based["doc_id"].eqNullSafe(matched["_id"]) & (based["text_hash"] == matched["_hash"]), "left")
    none = F.array().cast("array<string>")
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark, folder: str) -> DataFrame:
    """License findings of every document in ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
