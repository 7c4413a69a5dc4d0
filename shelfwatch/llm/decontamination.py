"""Find benchmark passages inside documents.

Texts and items become shingles of five lower-cased words, punctuation aside. A
document is looked at in windows as long as each item. A window's SimHash (the
weighted majority of its shingles' hash bits) is compared with the items of
that length through a multi-index: the 64 bits are cut into eight blocks, and
two fingerprints within ``RADIUS`` bits must agree within two bits on at least
one block, so looking blocks up finds *every* item within the radius. The
candidates are then verified exactly: the weighted share of the item's shingles
that stand in the window must reach ``MIN_SIMILARITY``. Shingles that several
items share weigh less, and those of no item weigh least in a fingerprint, so
that a few changed words don't outweigh a shared passage.

Windows that hold none of the benchmark's shingles have similarity 0 with every
item and get no fingerprint, which skips nearly all text.

The benchmark is the small side, but its size is never assumed: it is worked
off in blocks of at most ``BLOCK_CHARS`` characters, each of which is sent to
the tasks. Items of fewer than five words have no shingle and match nothing, as
do null and empty texts. Repeated rows give repeated findings.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm import words as W
from shelfwatch.session import checkpoint_dir

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Fingerprint bits that may differ, eight blocks of eight bits, and bits that may differ in a block that is looked up.
RADIUS = 23
BLOCKS = 8
BLOCK_RADIUS = RADIUS // BLOCKS
#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 20_000_000

LEAK = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _texts(column: list[str | None]) -> W.Texts:
    encoded = [(t or "").encode() for t in column]
    offsets = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(t) for t in encoded], out=offsets[1:])
    return W.Texts(np.frombuffer(b"".join(encoded), np.uint8), offsets)


def _shingles(texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, first = W.word_hashes(texts, W.ALPHANUMERIC)
    return W.shingle_hashes(words, first, SHINGLE)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


class BenchmarkIndex:
    """The items' shingles, weights and fingerprints, grouped by window length."""

    def __init__(self, items: list[tuple[int, str | None]], shared: tuple[np.ndarray, np.ndarray] | None = None):
        """``shared``: shingles that several items of a larger benchmark hold, and how many do; by default ``items`` are all."""
        hashes, _, first = _shingles(_texts([text for _, text in items]))
        per_item = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        self.known, held_by = np.unique(np.concatenate([*per_item, np.zeros(0, np.uint64)]), return_counts=True)
        if shared is not None and len(shared[0]):
            held_by[np.searchsorted(self.known, shared[0])] = shared[1]
        self.weights = np.maximum(1, 4 // np.maximum(held_by, 1)).astype(np.int32)
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.known & np.uint64((1 << 22) - 1)] = True
        self.items: dict[int, list[tuple[int, set[int], int]]] = {}
        prints: dict[int, list[np.uint64]] = {}
        for (item_id, _), own, a, b in zip(items, per_item, first[:-1], first[1:], strict=True):
            if b > a and item_id is not None:
                at = np.searchsorted(self.known, own)
                sums = np.concatenate([[np.zeros(64, np.int32)], np.cumsum(_bits(hashes[a:b]) * self.weight(hashes[a:b])[:, None], axis=0, dtype=np.int32)])
                total = int(self.weight(hashes[a:b]).sum())
                self.items.setdefault(int(b - a), []).append((item_id, set(at.tolist()), int(self.weights[at].sum())))
                prints.setdefault(int(b - a), []).append(np.packbits(2 * sums[-1] > total).view(np.uint64)[0])
        self.prints = {n: np.array(x, np.uint64) for n, x in prints.items()}
        # By length: for each block and each of its 256 values, the items within two bits.
        values = np.arange(256, dtype=np.uint8)
        self.blocks = {n: [np.bitwise_count(values[:, None] ^ x.view(np.uint8).reshape(-1, BLOCKS)[None, :, k]) <= BLOCK_RADIUS for k in range(BLOCKS)] for n, x in self.prints.items()}

    def weight(self, hashes: np.ndarray) -> np.ndarray:
        """Weight of each shingle; those of no item weigh 1."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.weights[at], 1).astype(np.int32)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item holds."""
        if not len(self.known):
            return np.zeros(0, np.int64)
        maybe = np.flatnonzero(self.marks[hashes & np.uint64((1 << 22) - 1)])
        at = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        return maybe[self.known[at] == hashes[maybe]]

    def search(self, hashes: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, float]]:
        """(item_id, first shingle, similarity) of the items found in one text, the best place of each."""
        found: dict[int, tuple[float, int]] = {}
        which = np.searchsorted(self.known, hashes[hits]).tolist()
        # Only the surroundings of hits are fingerprinted: sums over the shingles within the longest window of one.
        for length in self.items:
            span = min(length, len(hashes))
            steps = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(steps, np.maximum(hits - span + 1, 0), 1)
            np.add.at(steps, hits + 1, -1)
            starts = np.flatnonzero(np.cumsum(steps)[: len(hashes) - span + 1] > 0)
            for part in np.array_split(starts, max(1, len(starts) // 20_000)):
                self._windows(hashes, part, span, length, hits, which, found)
        return [(item_id, at, similarity) for item_id, (similarity, at) in sorted(found.items())]

    def _windows(self, hashes, starts, span, length, hits, which, found) -> None:
        """Compare the windows that begin at ``starts``; ``which`` names the benchmark shingle of each hit."""
        if not len(starts):
            return
        low = int(starts[0])
        near = hashes[low : int(starts[-1]) + span]
        weights = self.weight(near)
        sums = np.zeros((len(near) + 1, 65), np.int32)
        np.cumsum(np.column_stack([_bits(near), np.ones(len(near), np.uint8)]) * weights[:, None], axis=0, out=sums[1:])
        window = sums[starts - low + span] - sums[starts - low]
        prints = np.packbits(2 * window[:, :64] > window[:, 64:], axis=1)
        maybe = self.blocks[length][0][prints[:, 0]]
        for k in range(1, BLOCKS):
            maybe = maybe | self.blocks[length][k][prints[:, k]]
        at, item = np.nonzero(maybe)
        distance = np.bitwise_count(prints.view(np.uint64)[at, 0] ^ self.prints[length][item])
        near_enough = np.flatnonzero(distance <= RADIUS)
        begin = starts[at[near_enough]]
        low, high = np.searchsorted(hits, begin), np.searchsorted(hits, begin + span)
        for i, start, a, b in zip(item[near_enough].tolist(), begin.tolist(), low.tolist(), high.tolist(), strict=True):
            item_id, own, total = self.items[length][i]
            similarity = sum(int(self.weights[k]) for k in own.intersection(which[a:b])) / total
            best, place = found.get(item_id, (0.0, 0))
            if similarity >= MIN_SIMILARITY and (similarity, -start) > (best, -place):
                found[item_id] = (similarity, start)


def _find(index: BenchmarkIndex, texts: W.Texts) -> list[list]:
    hashes, _, first = _shingles(texts)
    out: list[list] = [[] for _ in range(len(texts))]
    hits = index.hits(hashes)
    text_of = np.searchsorted(first, hits, side="right") - 1
    for text in np.unique(text_of):
        low, high = first[text], first[text + 1]
        out[text] = [dict(zip(LEAK.names, x, strict=True)) for x in index.search(hashes[low:high], hits[text_of == text] - low)]
    return [out]


def _shared_shingles(items: DataFrame) -> DataFrame:
    """(block, shingle, n): shingles that several items hold, for each block that holds them, and how many items do."""

    def distinct(texts: W.Texts) -> list:
        hashes, _, first = _shingles(texts)
        return [[np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]]

    held = W.with_text_columns(items, [T.StructField("shingles", T.ArrayType(T.LongType()))], distinct)
    per_block = held.select("block", F.explode("shingles").alias("shingle")).groupBy("shingle", "block").agg(F.count("*").alias("n"))
    return (
        per_block.groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
        .where("n > 1")
        .select(F.explode("blocks").alias("block"), "shingle", "n")
    )


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "leaks") -> DataFrame:
    """Append the column ``name``: the benchmark items found in each text, with place and similarity."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    n_chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, math.ceil(2 * n_chars / BLOCK_CHARS))
    out = docs.drop(name).withColumn(name, F.array().cast(T.ArrayType(LEAK)))
    items = items.withColumn("block", F.pmod(F.hash("item_id"), F.lit(n_blocks)))
    if n_blocks > 1:
        checkpoint_dir(docs.sparkSession)
        shared = _shared_shingles(items).checkpoint()
    for block in range(n_blocks):
        rows = items.where(F.col("block") == block).collect()
        held_by = None
        if n_blocks > 1:
            counted = shared.where(F.col("block") == block).toArrow()
            held_by = counted["shingle"].to_numpy().view(np.uint64), counted["n"].to_numpy()
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], held_by))
        found = W.with_text_columns(out, [T.StructField("_found", T.ArrayType(LEAK))], lambda texts, index=index: _find(index.value, texts), text)
        out = found.withColumn(name, F.concat(name, "_found")).drop("_found")
    return out


def leaks(spark, folder: str) -> DataFrame:
    """Each benchmark item that a document of ``folder`` contains: one row per document and item."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.*")
