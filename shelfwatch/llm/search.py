"""Rank documents by the terms they share with each item of a query set.

Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A
rare term weighs more, and its share in the score grows with its occurrences,
ever more slowly, and more slowly in a long document: ``score`` states this in
whole numbers. Length acts only through the normaliser ``m``, so documents of
equal ``m`` form a stratum, where a term's impact depends on its occurrences
alone and is computed once for each number of them.

1. Every document is cut into terms where it is read, and only the query set's
   terms are kept, with their occurrences. These postings are written once.
2. They are counted: documents, terms, and documents holding each term.
3. They are sorted by ``m`` into an index of strata. For each item, the best
   impacts of its terms in a stratum add up to a bound that no document there
   exceeds. Strata are visited from the highest bound down, until the bound
   falls below the lowest score that still counts.

A common length is split over many tasks, each of which hands on only its best
documents for each item. The query set is worked off in blocks of
``BLOCK_CHARS`` characters.

Null and empty texts hold no term. Items without terms, or without a matching
document, give no rows. The texts of rows that share an ``item_id`` count as
one item. Repeated documents are ranked one by one. Of equal scores the smaller
``doc_id`` comes first, null last. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm import words as W
from shelfwatch.llm.tokens import ranges
from shelfwatch.session import scratch_path

TOP = 10
#: Characters of query text whose terms are sent to the tasks at once.
BLOCK_CHARS = 5_000_000
#: The same ranking in DuckDB's SQL.
REFERENCE_SQL = (Path(__file__).parent / "sql" / "ranked_documents.sql").read_text()


def item_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct terms of each text, as hashes."""
    hashes: list[np.ndarray] = []
    for _, part in W.slices(pa.array(texts, pa.large_string())):
        words, first = W.word_hashes(part, W.ALPHANUMERIC)
        hashes += [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return hashes


def postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts): each document's number of terms, and which of the ``known`` ones (by position) it holds how often."""
    numbers = T.ArrayType(T.IntegerType())
    fields = [T.StructField("n_terms", T.LongType()), T.StructField("terms", numbers), T.StructField("counts", numbers)]

    def count(texts: W.Texts) -> list:
        words, first = W.word_hashes(texts, W.ALPHANUMERIC)
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        hits = np.flatnonzero(known[at] == words)
        text_of = np.searchsorted(first, hits, side="right") - 1
        pairs, counts = np.unique(text_of * len(known) + at[hits], return_counts=True)
        edges = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known)), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (pairs % len(known), counts)]
        return [np.diff(first), *lists]

    return W.with_text_columns(docs.select("doc_id", "text"), fields, count).drop("text")


class Strata:
    """Postings of some documents by stratum, term and number of occurrences."""

    def __init__(self, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        norms, stratum = np.unique(norms, return_inverse=True)
        self.n_strata, self.n_docs, self.n_terms = len(norms), len(sizes), len(weights)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        group = stratum[doc] * self.n_terms + terms
        order = np.lexsort((counts, group))
        self.doc, group, counts = doc[order], group[order], counts[order].astype(np.int64)
        # One impact for each stratum, term and number of occurrences.
        first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (counts[1:] != counts[:-1])])
        tf = counts[first]
        impact = weights[group[first] % self.n_terms] * (1_000_000_000 * tf // (1000 * tf + 8 * norms[group[first] // self.n_terms]))
        self.impact = np.repeat(impact, np.diff(np.r_[first, len(group)]))
        self.groups, self.starts = np.unique(group, return_index=True)
        self.ends = np.r_[self.starts[1:], len(group)]

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best ``TOP`` with a score of at least ``least``, and their scores."""
        wanted = np.arange(self.n_strata)[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.groups, wanted), len(self.groups) - 1)
        held = self.groups[at] == wanted
        # Impacts grow with occurrences, so the last posting of a group has the best one.
        bounds = np.where(held, self.impact[self.ends[at] - 1], 0).sum(axis=1)
        order = np.argsort(-bounds, kind="stable")
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        done, step = 0, 1
        while done < len(order) and bounds[order[done]] >= max(least, 1):
            visit = order[done : done + step]
            groups = at[visit][held[visit]]
            found = ranges(self.starts[groups], self.ends[groups] - self.starts[groups])
            # Sums stay far below 2**53, where doubles are exact.
            total = np.bincount(self.doc[found], self.impact[found], self.n_docs).astype(np.int64)
            better = np.flatnonzero(total >= max(least, 1))
            docs.append(better)
            scores.append(total[better])
            best = np.concatenate(scores)
            if len(best) >= TOP:
                least = max(least, int(np.partition(best, -TOP)[-TOP]))
            done, step = done + step, 2 * step
        return np.concatenate(docs), np.concatenate(scores)


def _best_of_tasks(index: DataFrame, items: list[tuple[int | None, np.ndarray]], weights: np.ndarray) -> DataFrame:
    """Every task's best documents for each item; ``index`` is sorted by ``m``."""
    schema = T.StructType([T.StructField("item", T.IntegerType()), index.schema["doc_id"], T.StructField("score", T.LongType())])
    shared = index.sparkSession.sparkContext.broadcast(([terms for _, terms in items], weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, weights = shared.value
        # For each item: score, whether the id is missing, id.
        best = [np.zeros((3, 0), np.int64) for _ in terms_of]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, m, terms, counts = (batch.column(c) for c in ("doc_id", "m", "terms", "counts"))
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.cast(pa.int64()).fill_null(0).to_numpy()
            strata = Strata(m.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy(), weights)
            for i, item in enumerate(terms_of):
                docs, scores = strata.search(item, int(best[i][0, -1]) if best[i].shape[1] == TOP else 1)
                if len(docs):
                    both = np.concatenate([best[i], np.stack([scores, missing[docs], ids[docs]])], axis=1)
                    best[i] = both[:, np.lexsort((both[2], both[1], -both[0]))[:TOP]]
        item = np.repeat(np.arange(len(best)), [x.shape[1] for x in best])
        score, missing, ids = np.concatenate([np.zeros((3, 0), np.int64), *best], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids, mask=missing.astype(bool)), pa.array(score)], names=schema.names)

    return index.mapInArrow(run, schema)


def rank(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``TOP`` best documents of each row of ``queries`` (item_id, text)."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = queries.select("item_id", "text").where(F.length("text") > 0)
    n_chars = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, math.ceil(2 * n_chars / BLOCK_CHARS))
    schema = T.StructType([queries.schema["item_id"], T.StructField("rank", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])
    found = [spark.createDataFrame([], schema)]
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.hash("item_id"), F.lit(n_blocks)) == block).collect()
        hashes: dict[int | None, np.ndarray] = {}
        for (item_id, _), terms in zip(rows, item_terms([r["text"] for r in rows]), strict=True):
            hashes[item_id] = np.union1d(hashes.get(item_id, terms), terms)
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes.values()]))
        if len(known):
            found.append(_rank_block(docs, {i: np.searchsorted(known, terms) for i, terms in hashes.items()}, known, schema))
    return reduce(DataFrame.unionByName, found)


def _rank_block(docs: DataFrame, items: dict[int | None, np.ndarray], known: np.ndarray, schema: T.StructType) -> DataFrame:
    spark = docs.sparkSession
    path = scratch_path(spark, "postings")
    counted = postings(docs, known)
    counted.write.parquet(path)
    stored = spark.read.schema(counted.schema).parquet(path)
    n_docs, n_terms = stored.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(known), np.int64)
    held = stored.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    m = F.expr(f"100 - 90 + (90 * n_terms * {n_docs}L) div {max(n_terms, 1)}L")
    index = stored.where(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "counts")
    index = index.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    ids = list(items)
    best = _best_of_tasks(index, list(items.items()), weights)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame(list(enumerate(ids)), T.StructType([T.StructField("item", T.IntegerType()), schema["item_id"]]))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return ranked.join(F.broadcast(names), "item").select(*schema.names)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``folder`` that rank highest for each benchmark item."""
    return rank(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
