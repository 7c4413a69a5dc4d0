"""Laws that tie queries to each other, checked on the odd tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwatch.plans import store_views
from shelfwatch.sources import read_price_store


def test_latest_move_that_is_the_newest_row_is_the_price_change(spark, odd):
    moves = store_views.all_price_moves(spark, odd)
    newest = store_views.recency_rank(spark, odd).where("rank_newest = 1").select("entry_id")
    latest = moves.join(newest, "entry_id").where(F.col("title").isNotNull())
    got = sorted((r.book_id, r.previous_price, r.new_price, r.difference) for r in latest.collect())
    want = sorted(
        (r.book_id, r.previous_price, r.new_price, r.difference) for r in store_views.price_changes(spark, odd).collect()
    )
    assert got == want


def test_stamp_text_round_trips(spark, odd):
    stamps = store_views.run_timestamps(spark, odd).join(
        read_price_store(spark, odd).select("entry_id", "observed_at"), "entry_id"
    )
    assert stamps.where(F.col("stamp_text") != F.col("observed_at")).count() == 0
    assert stamps.where(F.col("observed_at_ts").isNull()).count() == 0


def test_positions_in_both_directions_add_up(spark, odd):
    pos = store_views.sort_by_time(spark, odd)
    n = pos.groupBy("book_id").agg(F.count("*").alias("n"))
    bad = pos.join(n, "book_id").where(F.col("oldest_first") + F.col("newest_first") != F.col("n") + 1)
    assert bad.count() == 0


def test_nonzero_deltas_are_exactly_the_price_moves(spark, odd):
    deltas = store_views.history_deltas(spark, odd)
    moves = store_views.all_price_moves(spark, odd)
    nonzero = deltas.where(F.col("delta").isNotNull() & (F.col("delta") != 0)).select("entry_id")
    assert sorted(r[0] for r in nonzero.collect()) == sorted(r[0] for r in moves.select("entry_id").collect())


def test_recency_rank_is_a_permutation_per_book(spark, odd):
    r = store_views.recency_rank(spark, odd)
    w = Window.partitionBy("book_id")
    stats = r.select("book_id", F.count("*").over(w).alias("n"), F.max("rank_newest").over(w).alias("hi"))
    assert stats.where("n != hi").count() == 0
    assert r.groupBy("book_id", "rank_newest").count().where("count > 1").count() == 0
