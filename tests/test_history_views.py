"""Restocks, consolidation and the change log of scrapes against plain loops."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.timefmt import parse_iso_stamp
from shelfwatch.operators import history as ops
from shelfwatch.plans import crawl_views, history_views
from shelfwatch.session import scratch_path
from shelfwatch.sources import read_book_store, read_price_store
from tests.fixtures import RUN1

SAYS = {"Out of stock": True, "OUT OF STOCK (late)": True, "In stock": False, "Instock": False, "Unknown": None, None: None, "": None}


def test_restocks_with_skipped_and_repeated_rows(spark):
    rnd = random.Random(4)
    rows = []
    for title in "abcdef":
        for i in range(60):
            row = (title, RUN1.replace(hour=i // 10, minute=i % 10 // 3), rnd.random() < 0.5, i, float(i), rnd.choice(list(SAYS)))
            rows += [row] * rnd.choice([1, 1, 2])
    expected = Counter()
    for title in "abcdef":
        since = None
        for _, at, _, _, price, text in sorted((r for r in rows if r[0] == title), key=lambda r: r[1:4]):
            if SAYS[text] is True:
                since = since or at
            elif SAYS[text] is False:
                if since:
                    expected[title, at, since, price] += 1
                since = None
    df = spark.createDataFrame(rows, "title string, observed_at timestamp, from_feed boolean, seq long, price double, availability string")
    assert Counter(map(tuple, ops.restock_alerts(df).collect())) == expected and len(expected) > 20


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_consolidated_history_counts_nothing_twice(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    tables = {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("crawl_requests", "book_snapshots", "listing_cards", "price_store")}
    feed = {(r["observed_at"], r["seq"]): r for r in tables["book_snapshots"]}.values()
    bad = {r["observed_at"] for r in feed if r["title"] and r["price"] is None}
    by_card = {r["request_id"] for r in tables["crawl_requests"] if r["landing"] == "cards"}
    usable = Counter((r.request_id, r.page_no, r.card_pos) for r in crawl_views.observations_from_cards(spark, folder).collect() if r.title and r.request_id in by_card)
    expected = {
        "store": len(tables["price_store"]),
        "feed": sum(bool(r["title"]) and r["observed_at"] not in bad for r in feed),
        "html": sum(bool(r.title) for r in crawl_views.extract_observations(spark, folder).collect()),
        "cards": len(usable),
    }
    out = scratch_path(spark, "consolidated")
    found = history_views.consolidate_history(spark, folder, out).cache()
    assert {r.source: r["count"] for r in found.groupBy("source").count().collect()} == {k: n for k, n in expected.items() if n}
    stored = dict(read_book_store(spark, folder).select("title", parse_iso_stamp("first_seen")).collect())
    earliest = dict(found.groupBy("title").agg(F.min("observed_at")).collect())
    assert {(r.title, r.first_seen) for r in found.collect()} == {(t, stored.get(t) or at) for t, at in earliest.items()}
    assert spark.read.parquet(f"{out}/products").count() == len(earliest)


def plain_change_log(stored, saved):
    """(request_id, title, previous, new) of each run's titles whose two newest rows differ; runs are saved in order of time and request."""
    rows = defaultdict(list)
    for title, at, seq, price in stored:
        rows[title].append((at, 0, seq, price))
    runs = defaultdict(list)
    for r in saved:
        runs[r.observed_at, r.request_id].append(r)
    log, standing = [], {}
    for (_, request_id), own in sorted(runs.items()):
        for r in own:
            rows[r.title].append((r.observed_at, request_id + 1, r.seq, r.price))
        for title in {r.title for r in own}:
            newest = sorted(rows[title])[-2:]
            standing[title] = len(newest) == 2 and newest[0][3] != newest[1][3]
            if standing[title]:
                log.append((request_id, title, newest[0][3], newest[1][3]))
    return sorted(log), standing


def store_views_history(spark, folder):
    books = dict(read_book_store(spark, folder).select("book_id", "title").collect())
    prices = read_price_store(spark, folder).select("book_id", parse_iso_stamp("observed_at").alias("at"), "entry_id", "price").collect()
    return [(books[r.book_id], r.at, r.entry_id, r.price) for r in prices]


def test_figures_of_days_between_sightings(spark):
    """Gaps of up to half a year, several rows at one instant, and titles seen once."""
    rnd = random.Random(8)
    rows = [(t, RUN1 + dt.timedelta(days=rnd.choice([1, 40, 170]) * rnd.randint(0, 2), hours=rnd.randint(0, 2)), float(rnd.randint(1, 99))) for t in "aabbbcccccd" for _ in range(2)]
    found = {r.day: tuple(r)[1:] for r in ops.figures_by_day(spark.createDataFrame(rows, "title string, observed_at timestamp, price double")).collect()}
    first, last = min(r[1] for r in rows).date(), max(r[1] for r in rows).date()
    expected = {}
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        past = [r for r in rows if r[1].date() <= day]
        prices = [p for t, at, p in past if at == max(r[1] for r in past if r[0] == t)]
        expected[day] = (len(prices), pytest.approx(sum(prices) / len(prices)), max(prices), min(prices))
    assert found == expected and len(found) > 100


def test_spellings_of_one_title_become_one_product(spark):
    rnd = random.Random(6)
    spellings = {"café au lait": ["Café au lait", "cafe\u0301  AU lait", " café\u00a0au lait\n"], "cafe au lait": ["Cafe au lait"], "b": ["B", "b "], "": [" "]}
    rows = []
    for i in range(200):
        row = (rnd.choice(sum(spellings.values(), [])), RUN1.replace(hour=rnd.randint(0, 5)), rnd.random() < 0.5, i, float(i), None)
        rows += [row] * rnd.choice([1, 1, 2])
    df = spark.createDataFrame(rows, "title string, observed_at timestamp, from_feed boolean, seq long, price double, availability string")
    found = {r.product_key: r for r in ops.merged_products(ops.with_product_key(df)).collect()}
    assert found.keys() == spellings.keys()
    for key, titles in spellings.items():
        own = sorted((r for r in rows if r[0] in titles), key=lambda r: r[1:4])
        assert tuple(found[key])[1:] == (own[0][0], len({r[0] for r in own}), len(own), own[0][1], own[-1][1], own[-1][4], own[-2][4])


def test_merged_products_keep_every_history_row(spark, sf0001):
    out = scratch_path(spark, "merged")
    merged = history_views.merge_split_products(spark, sf0001, out)
    history = spark.read.parquet(f"{out}/history")
    assert merged.agg(F.sum("snapshots")).first()[0] == history.count() > 0
    assert merged.count() == history.select("product_key").distinct().count() < history.select("title").distinct().count()
