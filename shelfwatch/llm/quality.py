"""Quality rules whose cutoffs are certified on labelled documents.

Each text gets counts of words, symbols, repeated lines and repeated word
windows. Two fixed rules reject texts that are too short or mostly repeat
themselves. A third rule rejects a text whose *worst share* (the largest of its
per-word shares of symbols, exclamation marks and capitals, and of its repeated
lines) reaches a cutoff, and that cutoff is learnt per language with a
guarantee: among good documents, at most ``max_false_rejection`` are rejected,
with confidence ``1 - error`` over all languages at once.

Cutoffs are tested from lenient to strict on the labelled good documents with
the exact binomial tail, stopping at the first that can't be certified; a fixed
order needs no correction within a language, and ``error`` is divided by the
number of languages (Bonferroni). A language with too few labels gets no
cutoff, so nothing is rejected there without evidence.

Null text counts as empty, null language is a stratum of its own, repeated
rows count as often as they occur, and null labels are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm import words as W

#: Words in a window that counts as repeated when found twice in a text.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Candidate cutoffs of the worst share, from lenient to strict.
CUTOFFS = [1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3]
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA_COUNTS = ["n_lines", "n_exclamations", "n_capital_words"]

_SYMBOLS = np.isin(W.BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTERS = (W.BYTES & 0xC0) != 0x80
_CAPITAL = (W.BYTES >= 65) & (W.BYTES <= 90)
_SMALL = (W.BYTES >= 97) & (W.BYTES <= 122)


def _counts(texts: W.Texts) -> list[np.ndarray]:
    data, n = texts.data, len(texts)
    in_word = W.NON_SPACE[data]
    starts, ends, first = texts.spans(in_word)
    words = texts.hashes(starts, ends)
    n_words = np.diff(first)

    def words_with(flags: np.ndarray) -> np.ndarray:
        """Words that hold a flagged byte."""
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[ends] > total[starts]

    def sum_words(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[first[1:]] - total[first[:-1]]

    line_starts, line_ends, first_line = texts.spans(data != 10)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(n), np.diff(first_line))
    lines = W.mix(texts.hashes(line_starts, line_ends) + line_text.astype(np.uint64))[has_word]
    line_text = line_text[has_word]
    distinct, seen = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_text, minlength=n)
    n_dup_lines = n_lines - np.bincount(line_text[seen], minlength=n)

    windows, at, first_window = W.shingle_hashes(words, first, WINDOW)
    window_text = np.repeat(np.arange(n), np.diff(first_window)).astype(np.uint64)
    repeated = at[W.repeats(W.mix(windows + window_text))]
    steps = np.zeros(len(words) + WINDOW + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + WINDOW, -1)
    covered = np.cumsum(steps)[: len(words)] > 0
    capital = words_with(_CAPITAL[data]) & ~words_with(_SMALL[data])
    return [
        n_words,
        texts.per_text(in_word & _CHARACTERS[data]),
        texts.per_text(_SYMBOLS[data]),
        n_dup_lines,
        sum_words(covered),
        n_lines,
        texts.per_text(data == 33),
        sum_words(capital),
    ]


def with_counts(docs: DataFrame) -> DataFrame:
    """Append the text counts (long) that the rules use."""
    return W.with_text_columns(docs, [T.StructField(c, T.LongType()) for c in [*COUNTS, *EXTRA_COUNTS]], _counts)


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def worst_share() -> Column:
    """The largest of the shares that the learnt rule looks at, 0 for a text without words."""
    per_word = [F.col(c) / F.col("n_words") for c in ("n_symbols", "n_exclamations", "n_capital_words")]
    return F.when(F.col("n_words") > 0, F.greatest(*per_word, F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))).otherwise(0.0)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly."""
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in log))


def certified_cutoff(rejected: list[int], n: int, error: float, max_false_rejection: float = MAX_FALSE_REJECTION) -> float | None:
    """The strictest cutoff reached before the exact upper bound of false rejection exceeds the limit."""
    best = None
    for cutoff, k in zip(CUTOFFS, rejected, strict=True):
        if k > max_false_rejection * n or binomial_tail(k, n, max_false_rejection) > error:
            break
        best = cutoff
    return best


def learn_cutoffs(counted: DataFrame, labels: DataFrame, error: float = ERROR, max_false_rejection: float = MAX_FALSE_REJECTION) -> DataFrame:
    """(stratum, cutoff) of every language that has a certified cutoff.

    ``counted`` has doc_id, lang and the counts. The labelled rows are reduced
    to one row of counts per language before anything is tested.
    """
    good = labels.where(F.col("quality") == 1).select(F.col("doc_id").alias("_labelled")).distinct()
    share = worst_share()
    per_language = (
        counted.where(~base_failed())
        .join(good, F.col("doc_id") == F.col("_labelled"))
        .groupBy(F.coalesce("lang", F.lit("")).alias("stratum"))
        .agg(F.count("*").alias("n"), F.array(*[F.count(F.when(share >= c, 1)) for c in CUTOFFS]).alias("rejected"))
        .withColumn("tests", F.count("*").over(Window.partitionBy(F.lit(0))))
    )

    def certify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(s, certified_cutoff(list(r), int(n), error / int(t), max_false_rejection)) for s, n, r, t in zip(batch["stratum"], batch["n"], batch["rejected"], batch["tests"], strict=True)]
            yield pd.DataFrame([x for x in found if x[1] is not None], columns=["stratum", "cutoff"]).astype({"cutoff": "float64"})

    return per_language.mapInPandas(certify, "stratum string, cutoff double")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Append the counts, ``base_failed`` and ``kept`` to every document.

    Texts are scanned twice, once for the labelled counts and once for the
    verdicts, rather than stored or shuffled. The cutoffs have one row per
    certified language.
    """
    slim = docs.select("doc_id", "lang", "text")
    cutoffs = learn_cutoffs(with_counts(slim).drop("text"), labels)
    fixed = {r["stratum"]: r["cutoff"] for r in cutoffs.collect()}
    cutoff = F.lit(None).cast("double")
    for stratum, value in sorted(fixed.items()):
        cutoff = F.when(F.coalesce("lang", F.lit("")) == stratum, F.lit(value)).otherwise(cutoff)
    rejected = F.coalesce(worst_share() >= cutoff, F.lit(False))
    return with_counts(docs).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    judged = judge(docs.select("*", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document")), labels)
    return judged.where("kept").select("_document.*")


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Counts and verdict of every document in ``folder``."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return judge(docs.select("doc_id", "lang", "text"), labels).select("doc_id", *COUNTS, "base_failed", "kept")
