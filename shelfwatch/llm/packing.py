"""Pack documents into training sequences of equal length and similar cost.

A piece of ``n`` tokens costs ``n + n * n / QUADRATIC_AT``: the layers' share
grows with its tokens, and attention within the piece with their square. The
longest documents are placed first, each in the sequence that has cost least so
far among those with room for it. A document for which no room is large enough
is cut, its parts going to the cheapest sequences that have any room.

Packing needs no shuffle. Every task packs its documents in groups of about
``GROUP_TOKENS`` tokens as they are read, so its memory is bounded. A group's
last tokens, which can't fill a sequence, go to shorter ones whose lengths are
powers of two; no token is padding. Sequence ids hold the task's partition and
a counter, so they are unique, and stay the same when a task runs again.

A null text counts as empty, and an empty document still has its end token.
Rows that repeat, or lack an id, are packed like any other. Only ``doc_id`` and
``text`` are read; other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm import words as W
from shelfwatch.llm.tokens import WordEncoder, per_text, tokenizer_file, word_end_encode

CAPACITY = 4096
#: Id put after each document.
END = 2
#: Tokens of a piece at which attention costs as much as the rest: six times a model width of 1,024.
QUADRATIC_AT = 6 * 1024
GROUP_TOKENS = 256 * CAPACITY
TOKENIZER = "word_bpe_49k.json"

PIECE = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("tokens", T.BinaryType()),
    ]
)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(word_end_encode(path))


def cost(tokens: int) -> float:
    return tokens + tokens * tokens / QUADRATIC_AT


def assign(sizes: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these ``sizes``: (document, start, length, sequence, offset) of each piece."""
    full, rest = divmod(sum(sizes), capacity)
    lengths = np.array([capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1])
    room, costs = lengths.copy(), np.zeros(len(lengths))
    pieces = []
    for doc in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        start = 0
        while start < sizes[doc]:
            left = sizes[doc] - start
            fits = room >= left
            to = int(np.argmin(np.where(fits if fits.any() else room > 0, costs, np.inf)))
            length = min(left, int(room[to]))
            pieces.append((doc, start, length, to, int(lengths[to] - room[to])))
            room[to] -= length
            costs[to] += cost(length)
            start += length
    return pieces


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents: where each lies in its document and in its sequence, and its ids.

    ``tokens`` holds the ids as little-endian 32-bit numbers, ready for ``numpy.frombuffer``.
    """
    kept = docs.select("doc_id", "text")
    schema = T.StructType([kept.schema["doc_id"], *PIECE.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        encoder = _encoder(tokenizer_file(TOKENIZER, tokenizer_dir))
        target = to_arrow_schema(schema)
        sequence = TaskContext.get().partitionId() << 32
        doc_ids: list = []
        waiting: list[np.ndarray] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            sizes = [len(x) for x in waiting]
            rows = [(doc_ids[d], start, n, sizes[d], sequence + to, offset, waiting[d][start : start + n].tobytes()) for d, start, n, to, offset in assign(sizes)]
            sequence = max(row[4] for row in rows) + 1
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), target, strict=True)], schema=target)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at, texts in W.slices(batch.column(1)):
                starts, ends, first = texts.spans(W.NON_SPACE[texts.data])
                found, sizes = encoder(texts, starts, ends)
                edges = per_text(sizes, first)
                for i in range(len(texts)):
                    doc_ids.append(ids[at + i])
                    waiting.append(np.append(found[edges[i] : edges[i + 1]], END).astype("<u4"))
                    tokens += len(waiting[-1])
                    if tokens >= GROUP_TOKENS:
                        yield packed()
                        doc_ids, waiting, tokens = [], [], 0
        if waiting:
            yield packed()

    return kept.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in ``folder``, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
