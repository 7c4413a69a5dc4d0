"""Align the tokens that two tokenizers cut the same text into.

Tokenizer A is a byte-level BPE, B a BPE over pieces with byte fallback. Both
see the text after one space. Where a token of A and one of B end at the same
byte, the two are linked, and these places cut the text into groups, each a run
of A's tokens that covers the same bytes as a run of B's. How often two ids are
linked in the whole corpus tells which ids of A stand for one of B.

The work on a batch is a chain of array operations: token lists are flattened
with the index of their document, running sums of token lengths give the byte
where each token ends, looking up A's (document, end) keys among B's, which are
in the same order, yields the links, and counts of id pairs are merged by Spark.

Of two tokens that end together one is a suffix of the other. So there are at
most as many different id pairs as both vocabularies have bytes, about half a
million, whatever the corpus; their counts fit in every task.

Null and empty texts, and those whose tokens don't add up to the text (as with
the character B writes for a space), have no tokens. Repeated rows are aligned
and counted one by one. Only ``doc_id`` and ``text`` are read; other columns
don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from shelfwatch.llm import words as W
from shelfwatch.llm.tokens import WordEncoder, byte_level_encoding, per_text, tokenizer_file
from shelfwatch.session import scratch_path

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"
SPACE_MARK = "▁"
#: Bytes of text whose tokens are aligned at once; they take a few hundred times as much memory.
SLICE_BYTES = 1 << 18
#: Links that are counted or looked up at once; a single document may have more.
LINKS_AT_ONCE = 200_000

ALIGNMENT = [
    T.StructField("n_a", T.LongType()),
    T.StructField("n_b", T.LongType()),
    T.StructField("groups", T.StringType()),
    T.StructField("link_a", T.ArrayType(T.IntegerType())),
    T.StructField("link_b", T.ArrayType(T.IntegerType())),
]


class Tokenizers:
    """Both tokenizers, and the number of bytes that each of their ids stands for."""

    def __init__(self, folder: str | None):
        a = byte_level_encoding(tokenizer_file(TOKENIZER_A, folder))
        b = SentencePieceProcessor(model_file=tokenizer_file(TOKENIZER_B, folder))
        pieces = [b.id_to_piece(i) for i in range(b.vocab_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        self.bytes_a = np.array([len(a.decode_single_token_bytes(i)) for i in range(a.n_vocab)])
        self.bytes_b = np.array([len(p) for p in self.pieces])
        self.a = WordEncoder(lambda words: [a.encode_ordinary(" " + w) for w in words])
        self.b = WordEncoder(lambda words: [self._checked(w, ids) for w, ids in zip(words, b.encode(words, num_threads=1), strict=True)])

    def _checked(self, word: str, ids: list[int]) -> list[int]:
        """``ids``, or -1 if they don't spell the word."""
        return ids if b"".join([self.pieces[i] for i in ids]) == b" " + word.encode() else [-1]


@lru_cache(maxsize=1)
def _tokenizers(folder: str | None) -> Tokenizers:
    return Tokenizers(folder)


def word_spans(texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the parts that both tokenizers treat alone, and each text's first part.

    A part follows a space (or begins the text) and ends before the next space
    that comes after a visible character. A text's last space begins no part.
    """
    data, n = texts.data, len(texts.data)
    padded = np.r_[np.zeros(3, np.uint8), data]
    before, second, third = padded[2 : n + 2], padded[1 : n + 1], padded[:n]
    # White space outside ASCII begins with one of these bytes; some visible characters do too, which only makes parts longer.
    wide = ((second == 0xC2) & ((before == 0x85) | (before == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3) & (second >= 0x80) & (second <= 0x9A) & (before >= 0x80))
    blank = ~W.NON_SPACE[before] | ((before >= 0x1C) & (before <= 0x1F)) | wide
    cut = (data == 0x20) & ~blank
    starts_of_texts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    cut[starts_of_texts] = False
    cut[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1] = False
    cuts = np.flatnonzero(cut)
    starts = np.sort(np.concatenate([starts_of_texts, cuts + 1]))
    ends = np.sort(np.concatenate([cuts, texts.offsets[1:][np.diff(texts.offsets) > 0]]))
    return starts, ends, np.searchsorted(starts, texts.offsets)


def _ends(tokens: pa.ListArray, n_bytes: np.ndarray) -> np.ndarray:
    """For every token, the number of its document and, in the low 40 bits, the byte at which it ends there. No token is empty, so these ascend."""
    offsets = tokens.offsets.to_numpy()
    total = np.zeros(offsets[-1] + 1, np.int64)
    np.cumsum(n_bytes[tokens.values.to_numpy()], out=total[1:])
    sizes = np.diff(offsets)
    return total[1:] + np.repeat((np.arange(len(sizes)) << 40) - total[offsets[:-1]], sizes)


def _joined(ids: pa.Array, edges: np.ndarray) -> pa.Array:
    """Each group's ids in decimal, separated by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), ids.cast(pa.string())), ",")


def align(a: pa.ListArray, b: pa.ListArray, bytes_a: np.ndarray, bytes_b: np.ndarray) -> list[pa.Array]:
    """The columns of ``ALIGNMENT`` for documents with the tokens ``a`` and ``b``."""
    ends_a, ends_b = _ends(a, bytes_a), _ends(b, bytes_b)
    place = np.searchsorted(ends_b, ends_a)
    linked = np.append(ends_b, -1)[place] == ends_a
    edges = pa.array(np.searchsorted(ends_a[linked] >> 40, np.arange(len(a) + 1)), pa.int32())
    sides = [(a.values, np.flatnonzero(linked)), (b.values, place[linked])]
    parts = [_joined(ids, np.r_[0, at + 1]) for ids, at in sides]
    groups = pc.binary_join(pa.ListArray.from_arrays(edges, pc.binary_join_element_wise(*parts, "|")), ";")
    link_a, link_b = (pa.ListArray.from_arrays(edges, ids.take(pa.array(at))) for ids, at in sides)
    return [a.value_lengths(), b.value_lengths(), groups, link_a, link_b]


def _aligned(texts: W.Texts, tokenizers: Tokenizers) -> list[pa.Array]:
    starts, ends, first = word_spans(texts)
    tokens = []
    for encoder in (tokenizers.a, tokenizers.b):
        ids, sizes = encoder(texts, starts, ends)
        tokens.append((ids, per_text(sizes, first)))
    (ids_a, edges_a), (ids_b, edges_b) = tokens
    wrong = np.unique(np.searchsorted(edges_b, np.flatnonzero(ids_b < 0), side="right") - 1)
    lists = []
    for ids, edges in ((ids_a, edges_a), (ids_b, edges_b)):
        sizes = np.diff(edges)
        kept = np.ones(len(sizes), bool)
        kept[wrong] = False
        lists.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes * kept)], pa.int32()), pa.array(ids[np.repeat(kept, sizes)])))
    return align(*lists, tokenizers.bytes_a, tokenizers.bytes_b)


def with_alignment(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, groups, link_a, link_b): both numbers of tokens, the groups, and the linked ids in order.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A, a bar, ids of B, and a semicolon between groups.
    """
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], *ALIGNMENT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            # Tokens take far more room than text, so every slice is handed on by itself.
            for at, texts in W.slices(batch.column(1), SLICE_BYTES):
                columns = [batch.column(0).slice(at, len(texts)), *_aligned(texts, _tokenizers(tokenizer_dir))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return docs.mapInArrow(run, schema)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches, each with its links, A's id in the upper half of a number and B's in the lower, and where each document's links start."""
    for batch in batches:
        offsets, at = batch.column("link_a").offsets.to_numpy(), 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + LINKS_AT_ONCE, side="right")) - 1)
            part = batch.slice(at, end - at)
            a, b = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("link_a", "link_b"))
            yield part, a << 32 | b, offsets[at : end + 1] - offsets[at]
            at = end


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how often two ids are linked, and whether no other id of A is linked more often to ``b``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, part, _ in _links(batches):
            found, times = np.unique(part, return_counts=True)
            at = np.searchsorted(links, found)
            known = np.append(links, -1)[at] == found
            n[at[known]] += times[known]
            links, n = np.insert(links, at[~known], found[~known]), np.insert(n, at[~known], times[~known])
        yield pa.RecordBatch.from_arrays([pa.array(links >> 32, pa.int32()), pa.array(links & 0xFFFFFFFF, pa.int32()), pa.array(n)], names=["a", "b", "n"])

    counts = aligned.select("link_a", "link_b").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def with_link_figures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the links of ``aligned`` with their number, how many are the best for their id of B, and the sum of their counts."""
    pairs = counts.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("link"), "n", F.col("best").cast("long").alias("best")).toArrow().sort_by("link")
    shared = aligned.sparkSession.sparkContext.broadcast([pairs[c].to_numpy() for c in ("link", "best", "n")])
    kept = [f for f in aligned.schema.fields if f.name not in ("link_a", "link_b")]
    schema = T.StructType([*kept, *[T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum")]])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *figures = shared.value
        for batch, links, first in _links(batches):
            at = np.searchsorted(known, links)
            totals = [np.diff(np.r_[0, np.cumsum(figure[at])][first]) for figure in figures]
            columns = [*(batch.column(f.name) for f in kept), *(pa.array(c, pa.int64()) for c in (np.diff(first), *totals))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return aligned.mapInArrow(look_up, schema)


def alignment_figures(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document in ``folder`` align, with a digest of its groups."""
    aligned = with_alignment(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = aligned.select("doc_id", "n_a", "n_b", F.size("link_a").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "link_a", "link_b")
    path = scratch_path(spark, "alignment")
    rows.write.parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return with_link_figures(stored, link_counts(stored)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
