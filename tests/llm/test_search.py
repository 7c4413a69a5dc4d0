"""Ranking by shared terms against a plain scorer and the reference SQL."""

import math
import re
from collections import Counter

import duckdb
import pytest

from shelfwatch.llm import search
from tests.llm.helpers import ODD, documents, prose
from tests.oracle import assert_same

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item_id in {i for i, _ in items}:
        own = {t for i, text in items if i == item_id for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in own}
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            scores.append((sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own), doc_id))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1] is None, s[1]))[:10]
        out += [(item_id, rank, doc_id, score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_chars", [search.BLOCK_CHARS, 1000])
def test_ranking_equals_a_plain_scorer(spark, monkeypatch, block_chars):
    monkeypatch.setattr(search, "BLOCK_CHARS", block_chars)
    docs = [(i, prose(i % 90, 10 + i % 70), "en", "a") for i in range(300)] + [(400 + i, "Same words, SAME rank", None, None) for i in range(15)] + ODD
    items = [(i, prose(i, 12) + " Ünï") for i in range(12)] + [(20, "same rank"), (21, None), (22, ""), (23, "!?"), (24, "nowhere"), (None, "no word"), (20, "same rank"), (20, "lorem")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in search.rank(documents(spark, docs), queries).collect()]
    assert sorted(found, key=repr) == ranked(docs, items)


def test_empty_tables_rank_nothing(spark):
    docs, queries = documents(spark, [(1, word_ := "some text", None, None)]), spark.createDataFrame([(1, word_)], "item_id long, text string")
    assert search.rank(docs.limit(0), queries).count() == 0
    assert search.rank(docs, queries.limit(0)).count() == 0
    assert search.rank(docs, queries).count() == 1


def test_ranking_equals_the_reference_sql(spark, sf0001):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf0001}/{table}.parquet')")
    assert assert_same(search.ranked_documents(spark, sf0001), con, search.REFERENCE_SQL) == 400
