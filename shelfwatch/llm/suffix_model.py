"""Score texts with a probabilistic suffix tree learnt from the corpus.

The tree predicts the next symbol from the longest context it has kept. A text
is read as its lower-cased words with one separator between and an end mark;
symbols are letters and classes of other bytes, and a byte within its class is
coded by its frequency, so the score is a probability of the whole text.

Every training text is counted in full: words, bytes and runs of ``DEPTH`` + 1
symbols are summed in tasks and then by key. A context of up to ``DEPTH``
symbols is kept if it was seen ``MIN_SEEN`` times and its next-symbol
distribution diverges from that of its own suffix by more than ``MIN_GAIN``
nats over all its occurrences (a likelihood-ratio test). Distributions are
smoothed towards the suffix's.

The tree grows with the corpus and is a table: for each run of symbols, the
probability of its last one after the longest kept context. Runs that make up
``FREQUENT_RUN_SHARE`` of the corpus are at most ``1 / FREQUENT_RUN_SHARE`` and
are sent to the tasks; the occurrences of all others are joined with the table.

Beside it stands a plain baseline: words scored by their counts plus one. The
word counts grow with the corpus. Words that make up ``FREQUENT_SHARE`` are at
most ``1 / FREQUENT_SHARE`` and are sent to the tasks; the occurrences of all
others are joined with their counts, and none of those can be a hot key.

Null text counts as empty. Equal rows get equal scores, each once. Without any
training text every distribution is uniform.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm import words as W
from shelfwatch.session import scratch_path

DEPTH = 6
MIN_GAIN = 10.0
MIN_SEEN = 10
#: Weight of the suffix's distribution, in occurrences.
SMOOTHING = 8.0
FREQUENT_SHARE = 1e-6
FREQUENT_RUN_SHARE = 1e-7

#: Symbols: 0 text boundary, 1 separator, then letters, digits, two groups of ASCII marks, leading and 16 groups of following UTF-8 bytes.
K = 48


def _symbol_table() -> np.ndarray:
    table = np.full(256, 29, np.int32)
    table[~W.NON_SPACE] = 1
    table[97:123] = np.arange(2, 28)
    table[65:91] = np.arange(2, 28)
    table[48:58] = 28
    table[[ord(c) for c in ".,;:!?"]] = 30
    table[0xC0:] = 31
    table[0x80:0xC0] = 32 + (np.arange(64) & 15)
    return table


SYMBOLS = _symbol_table()
WORDS, GRAMS, BYTES = 0, 1, 2


def held_out(part: int = 7, rest: int = 2) -> Column:
    """Documents that are not learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % part == rest


def _read(texts: W.Texts) -> tuple[np.ndarray, ...]:
    """Word hashes and their text offsets; kept bytes; symbols, which of them are predicted, and the text offsets of those."""
    inside = W.NON_SPACE[texts.data]
    starts, ends, first = texts.spans(inside)
    words = texts.hashes(starts, ends, lower=True)
    later = np.ones(len(starts), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    keep = inside.copy()
    keep[starts[later] - 1] = True
    kept = W.LOWER[texts.data[keep]]
    sizes = texts.per_text(keep)
    # Each text's symbols follow DEPTH boundary symbols, and one more ends it.
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    stream = np.zeros(int(offsets[-1]) + DEPTH * (len(texts) + 1), np.int32)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    stream[np.arange(len(kept)) + text_of + DEPTH * (text_of + 1)] = SYMBOLS[kept]
    predicted = np.arange(int(offsets[-1])) + DEPTH * np.repeat(np.arange(1, len(texts) + 1), sizes + 1)
    return words, first, kept, stream, predicted, offsets


def _runs(stream: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Each predicted symbol with the ``DEPTH`` before it, as one number with the newest in the last place."""
    code = stream.astype(np.int64)
    for back in range(1, DEPTH + 1):
        code[back:] += stream[:-back] * np.int64(K**back)
    return code[predicted]


class _Counter:
    """Sums counts by key, and gives them out whenever many keys have gathered."""

    def __init__(self, kind: int, most: int = 2_000_000):
        self.kind, self.most, self.parts, self.size = kind, most, [], 0

    def add(self, keys: np.ndarray, weight: int = 1) -> Iterator[pa.RecordBatch]:
        distinct, counts = np.unique(keys, return_counts=True)
        self.parts.append((distinct, counts * weight))
        self.size += len(self.parts[-1][0])
        if self.size > self.most:
            self._merge()
            if self.size > self.most // 2:
                yield from self.flush()

    def _merge(self) -> None:
        keys = np.concatenate([k for k, _ in self.parts])
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in self.parts])).astype(np.int64)
        self.parts, self.size = [(distinct, counts)], len(distinct)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            self._merge()
            keys, counts = self.parts[0]
            self.parts, self.size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), self.kind, np.int32)), pa.array(keys.astype(np.uint64).view(np.int64)), pa.array(counts)], names=["kind", "code", "n"])


def count_corpus(training: DataFrame, others: DataFrame) -> DataFrame:
    """(kind, code, n): how often each word, run of symbols and byte occurs in all of ``training``, read from the shared folder.

    Runs that only ``others`` hold are listed with a count of 0, so every run of either has a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [_Counter(kind) for kind in (WORDS, GRAMS, BYTES)]
        for batch in batches:
            for _, texts in W.slices(batch.column(0)):
                words, _, kept, stream, predicted, _ = _read(texts)
                for counter, keys in zip(counters, (words, _runs(stream, predicted), kept), strict=True):
                    if len(keys):
                        yield from counter.add(keys)
        for counter in counters:
            yield from counter.flush()

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(GRAMS)
        for batch in batches:
            for _, texts in W.slices(batch.column(0)):
                _, _, _, stream, predicted, _ = _read(texts)
                yield from counter.add(_runs(stream, predicted), weight=0)
        yield from counter.flush()

    path, schema = scratch_path(training.sparkSession, "suffix-model"), "kind int, code long, n long"
    counted = training.select("text").mapInArrow(count, schema).unionByName(others.select("text").mapInArrow(list_runs, schema))
    counted.groupBy("kind", "code").agg(F.sum("n").alias("n")).write.parquet(path)
    return training.sparkSession.read.schema(schema).parquet(path)


def byte_scores(counts: DataFrame) -> np.ndarray:
    """``log10`` of each byte within its class."""
    per_byte = np.zeros(256)
    for row in counts.where(F.col("kind") == BYTES).collect():
        per_byte[row["code"]] = row["n"]
    lowered = np.unique(W.LOWER)
    in_class = np.bincount(SYMBOLS[lowered], per_byte[lowered] + 1, minlength=K)
    return np.log10((per_byte + 1) / in_class[SYMBOLS])


def run_scores(counts: DataFrame) -> DataFrame:
    """(code, n, log): ``log10`` of each run's last symbol after the longest kept context, read from the shared folder.

    Contexts grow by one symbol a step. One has at most ``K`` next symbols and
    ``K`` longer contexts, so no key of these joins and windows is hot.
    """
    runs = counts.where(F.col("kind") == GRAMS)
    total = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    scored = None
    for depth in range(DEPTH + 1):
        here = runs.groupBy((F.col("code") % K ** (depth + 1)).alias("code")).agg(F.sum("n").alias("n"))
        if scored is None:
            scored = here.withColumn("p", (F.col("n") + SMOOTHING / K) / (total + SMOOTHING))
            continue
        suffixes = scored.select(F.col("code").alias("suffix"), F.col("p").alias("shorter"))
        context = Window.partitionBy("context")
        smooth = (F.col("n") + SMOOTHING * F.col("shorter")) / (F.col("seen") + SMOOTHING)
        gain = F.sum(F.col("n") * F.log(F.col("smooth") / F.col("shorter"))).over(context)
        # A context that says no more than its suffix keeps the suffix's distribution; longer ones may still diverge.
        scored = (
            here.withColumn("suffix", F.col("code") % K**depth)
            .join(suffixes, "suffix")
            .withColumn("context", F.expr(f"code div {K}"))
            .withColumn("seen", F.sum("n").over(context))
            .withColumn("smooth", smooth)
            .withColumn("gain", gain)
            .select("code", "n", F.when((F.col("seen") >= MIN_SEEN) & (F.col("gain") >= MIN_GAIN), F.col("smooth")).otherwise(F.col("shorter")).alias("p"))
        )
    path = scratch_path(counts.sparkSession, "suffix-tree")
    scored.select("code", "n", F.log10("p").alias("log")).write.parquet(path)
    return counts.sparkSession.read.schema("code long, n long, log double").parquet(path)


def _sorted_logs(frequent: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes in ascending order and their ``log``."""
    found = frequent.select("code", "log").toArrow()
    codes = found["code"].to_numpy()
    order = np.argsort(codes)
    return codes[order], found["log"].to_numpy()[order]


def _look_up(keys: np.ndarray, first: np.ndarray, codes: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of each text: how many ``keys`` are among ``codes``, the sum of their ``logs``, and the other keys."""
    keys = keys.view(np.int64)
    if len(codes):
        # Each different key is looked up once, in order, which is faster than finding every occurrence.
        distinct, which = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(codes, distinct), len(codes) - 1)
        is_known = codes[at] == distinct
        known = is_known[which]
        found = np.where(is_known, logs[at], 0.0)[which]
    else:
        known, found = np.zeros(len(keys), bool), np.zeros(len(keys))
    n_known = np.concatenate([[0], np.cumsum(known)])[first]
    log = np.concatenate([[0.0], np.cumsum(found)])[first]
    return np.diff(n_known), np.diff(log), pa.ListArray.from_arrays(pa.array((first - n_known).astype(np.int32)), pa.array(keys[~known]))


_SCORED = [
    T.StructField("n_tokens", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("known", T.LongType()),
    T.StructField("log_counts", T.DoubleType()),
    T.StructField("rare", T.ArrayType(T.LongType())),
    T.StructField("rare_runs", T.ArrayType(T.LongType())),
]


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out and score all of them."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    training = rows.where(~F.coalesce("held_out", F.lit(False)))
    counts = count_corpus(training, rows.where("held_out"))
    words = counts.where(F.col("kind") == WORDS)
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = training.count()
    train_tokens = n_words + n_texts
    norm = float(np.log10(train_tokens + n_distinct + (n_texts > 0) + 1))
    least = max(1.0, FREQUENT_SHARE * train_tokens)
    words = words.select("code", "n", F.log10(F.col("n") + 1).alias("log"))
    runs = run_scores(counts)
    least_run = max(1.0, FREQUENT_RUN_SHARE * runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    frequent = _sorted_logs(words.where(F.col("n") >= least)), _sorted_logs(runs.where(F.col("n") >= least_run))
    shared = spark.sparkContext.broadcast((*frequent, byte_scores(counts)))

    def score(texts: W.Texts) -> list:
        frequent_words, frequent_runs, byte_log10 = shared.value
        words, first, kept, stream, predicted, offsets = _read(texts)
        known, log_counts, rare = _look_up(words, first, *frequent_words)
        _, log_runs, rare_runs = _look_up(_runs(stream, predicted), offsets, *frequent_runs)
        spelled = np.concatenate([[0.0], np.cumsum(byte_log10[kept])])
        return [np.diff(first) + 1, log_runs + np.diff(spelled[offsets - np.arange(len(offsets))]), known, log_counts, rare, rare_runs]

    keyed = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    path = scratch_path(spark, "suffix-scores")
    scored = W.with_text_columns(keyed, _SCORED, score).drop("text")
    scored.write.option("compression", "zstd").parquet(path)
    scored = spark.read.schema(scored.schema).parquet(path)

    # Equal rows are scored as one and repeated at the end. Sums are rounded by a text's place in its batch, so one of them is taken.
    same = [F.min(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "score", "known", "log_counts")]
    each = scored.groupBy("row_key").agg(*same, F.count("*").alias("copies"))
    rare = scored.select("row_key", F.explode("rare").alias("code"))
    found = (
        rare.join(words.where(F.col("n") < least), "code")
        .groupBy("row_key")
        .agg(F.sum("log").alias("rare_log"), F.count("*").alias("rare_known"))
    )
    rare_runs = scored.select("row_key", F.explode("rare_runs").alias("code"))
    found_runs = rare_runs.join(runs.where(F.col("n") < least_run), "code").groupBy("row_key").agg(F.sum("log").alias("run_log"))
    none, end_log = F.lit(0), float(np.log10(n_texts + 1))
    joined = each.join(found, "row_key", "left").join(found_runs, "row_key", "left")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce(F.col("rare_known") / F.col("copies"), none) + int(n_texts > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce(F.col("rare_log") / F.col("copies"), F.lit(0.0)) + end_log - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce(F.col("run_log") / F.col("copies"), F.lit(0.0))).alias("score"),
    )


def document_scores(spark, folder: str) -> DataFrame:
    """Model and baseline scores of every document in ``folder``."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
