"""The three-run case with hand-derived answers, and the fourth-run variations."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.display import in_stock
from shelfwatch.functions.timefmt import minute_label
from shelfwatch.operators import feed as ops
from shelfwatch.operators import store
from shelfwatch.plans import ingest
from tests.fixtures import RUN2, THREE_RUNS, TIE_RUN, UNTITLED_RUN, feed


def store_dir(spark):
    return tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def catalogue(saved):
    return ops.feed_current_catalog(saved)


def test_ingest_three_runs(spark):
    d = store_dir(spark)
    ingest.fold_runs(spark, feed(spark, THREE_RUNS), d)
    products = {r["title"]: r for r in ingest.read_products(spark, d).collect()}
    assert len(products) == 5
    assert products["Alpha"]["rating"] == 3
    assert ingest.read_history(spark, d).count() == 10


def test_catalogue_in_title_order(spark):
    cat = catalogue(ops.saved_rows(feed(spark, THREE_RUNS))).orderBy("title", "seq")
    assert [(r["title"], r["current_price"]) for r in cat.collect()] == [
        ("Alpha", 14.0), ("Beta", 25.0), ("Zeta", 5.0), ("alpha", 25.0), ("Émile", 5.0)
    ]
    flags = {r["title"]: r["f"] for r in cat.select("title", in_stock("availability").alias("f")).collect()}
    assert flags == {"Alpha": True, "Beta": True, "alpha": True, "Zeta": False, "Émile": False}


def test_changes_largest_first(spark):
    ch = ops.title_price_changes(ops.saved_rows(feed(spark, THREE_RUNS)))
    rows = ch.orderBy(F.abs("difference").desc(), "title").collect()
    assert [(r.title, r.previous_price, r.new_price, r.difference) for r in rows] == [
        ("alpha", 30.0, 25.0, -5.0), ("Alpha", 12.5, 14.0, 1.5)
    ]


def test_summary_and_extremes(spark):
    cat = catalogue(ops.saved_rows(feed(spark, THREE_RUNS))).withColumn("entry_id", F.col("seq"))
    s = store.catalog_summary(cat).first()
    assert s.total == 5 and s.avg_price == pytest.approx(14.8)
    e = store.price_extremes(cat).first()
    assert e.dearest_title == "Beta" and e.cheapest_title == "Zeta"


def test_history_deltas_newest_first(spark):
    saved = ops.saved_rows(feed(spark, THREE_RUNS)).withColumnRenamed("seq", "entry_id")
    h = saved.withColumn("book_id", F.xxhash64("title"))
    d = store.history_deltas(h).orderBy("title", F.desc("observed_at")).collect()
    by = {}
    for r in d:
        by.setdefault(r.title, []).append(r.delta)
    assert by["Alpha"] == [1.5, 2.5, None]
    assert by["Beta"] == [0.0, 5.0, None]


def test_run_summary(spark):
    rows = ops.run_summary(feed(spark, THREE_RUNS)).orderBy("observed_at").collect()
    assert [(r.extracted, r.saved, r.changes) for r in rows] == [(4, 4, 0), (4, 3, 3), (3, 3, 2)]


def test_minute_label_truncates(spark):
    df = spark.createDataFrame([(RUN2,)], "t timestamp")
    assert df.select(minute_label("t")).first()[0] == "2024-01-15 06:00"


def test_tie_run(spark):
    rows = THREE_RUNS + TIE_RUN
    d = store_dir(spark)
    ingest.fold_runs(spark, feed(spark, rows), d)
    assert ingest.read_history(spark, d).count() == 12
    saved = ops.saved_rows(feed(spark, rows))
    cat = catalogue(saved)
    assert cat.count() == 6
    hist = saved.select(
        F.xxhash64("title").alias("book_id"), F.col("seq").alias("entry_id"), "observed_at", "price", "availability",
        F.lit(None).cast("string").alias("observed_text"),
    )
    cat_rows = cat.withColumn("entry_id", F.col("seq")).withColumn("book_id", F.xxhash64("title"))
    assert store.full_history(cat_rows, hist).count() == 17
    ch = {r.title: (r.previous_price, r.new_price) for r in ops.title_price_changes(saved).collect()}
    assert ch["Alpha"] == (14.0, 16.0)


def test_untitled_and_empty_runs_save_nothing(spark):
    d = store_dir(spark)
    assert ingest.fold_runs(spark, feed(spark, UNTITLED_RUN), d).count() == 0
    assert ingest.fold_runs(spark, feed(spark, []), d).count() == 0
    assert ingest.read_history(spark, d).count() == 0


def test_run_by_run_equals_one_shot_and_replay_is_safe(spark):
    rows = THREE_RUNS + TIE_RUN
    one_shot, stepwise = store_dir(spark), store_dir(spark)
    ingest.fold_runs(spark, feed(spark, rows), one_shot)
    for run in sorted({r[0] for r in rows}, reverse=True):  # late runs first
        ingest.fold_runs(spark, feed(spark, [r for r in rows if r[0] == run]), stepwise)
    ingest.fold_runs(spark, feed(spark, [r for r in rows if r[0] == TIE_RUN[0][0]]), stepwise)  # replay
    for read in (ingest.read_history, ingest.read_products):
        assert sorted(map(tuple, read(spark, one_shot).collect())) == sorted(map(tuple, read(spark, stepwise).collect()))


def test_catalogue_ties_all_or_last(spark):
    rows = THREE_RUNS + TIE_RUN
    saved = ops.saved_rows(feed(spark, rows))
    hist = saved.select(
        F.xxhash64("title").alias("book_id"), F.col("seq").alias("entry_id"), "observed_at", "price", "availability",
        F.lit(None).cast("string").alias("observed_text"),
    )
    books = saved.select(F.xxhash64("title").alias("book_id"), "title", "link", "rating",
                         F.col("observed_at").alias("first_seen")).dropDuplicates(["book_id"])
    assert store.current_catalog(books, hist).count() == 6
    last = store.current_catalog(books, hist, ties="last")
    assert last.count() == 5
    assert last.where("title = 'Alpha'").first().current_price == 16.0
    with pytest.raises(ValueError):
        store.latest_rows(hist, ties="first")
