"""Views over the observation feed (``book_snapshots``), alone or with the store.

The feed's saved rows are what ingest would write (see
:mod:`shelfwatch.operators.feed`); these views answer the monitor's questions
straight from the feed without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.money import format_money as format_money_col
from shelfwatch.operators import feed as ops
from shelfwatch.session import apply_session_conf
from shelfwatch.sources import read_book_store, read_feed, read_price_store, store_books, store_history


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    return read_feed(spark, folder)


def drop_untitled(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a usable title: observed_at, seq, title, price."""
    return ops.drop_untitled(_feed(spark, folder)).select("observed_at", "seq", "title", "price")


def first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved title with the link, rating and time of its first saved row."""
    saved = ops.saved_rows(_feed(spark, folder))
    return ops.first_sightings(saved).select("title", "link", "rating", "first_seen")


def feed_current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalogue from the feed: each saved title's rows at its latest run, ties kept."""
    return ops.feed_current_catalog(ops.saved_rows(_feed(spark, folder)))


def feed_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose two newest saved rows differ in price."""
    return ops.title_price_changes(ops.saved_rows(_feed(spark, folder)))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: extracted, saved and changes standing after the run."""
    return ops.run_summary(_feed(spark, folder))


def reject_invalid_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with a titled row lacking a price, with their row counts."""
    return ops.rejected_runs(_feed(spark, folder)).select("observed_at", "rows", "titled_rows", "null_price_rows")


def format_money(spark: SparkSession, folder: str) -> DataFrame:
    """Feed prices as pound text, or N/D."""
    f = _feed(spark, folder)
    return f.select("observed_at", "seq", format_money_col("price").alias("money"))


def resolve_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each titled feed row with the stored book id of its exact title, or NULL."""
    titled = ops.drop_untitled(_feed(spark, folder))
    books = read_book_store(spark, folder)
    return ops.resolve_product_id(titled, books).select("observed_at", "seq", "title", "book_id")


def new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Saved feed titles that the stored dimension does not hold yet."""
    saved = ops.saved_rows(_feed(spark, folder))
    books = read_book_store(spark, folder)
    return ops.new_products(saved, books).select("title", "link", "rating", "first_seen")


def catalog_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue of stored history plus the feed, as after ingesting the feed.

    Store rows take their title from the stored dimension; feed rows are the
    saved rows. ``first_seen`` is the stored one when the title is stored,
    else the title's earliest saved feed time.
    """
    feed = _feed(spark, folder)
    books = store_books(read_book_store(spark, folder))
    history = store_history(read_price_store(spark, folder))
    stored = history.join(books.select("book_id", "title"), "book_id").select(
        "title", "price", "availability", "observed_at", F.lit(False).alias("from_feed")
    )
    saved = ops.saved_rows(feed)
    fed = saved.select("title", "price", "availability", "observed_at", F.lit(True).alias("from_feed"))
    latest = ops.newest_rows_by_title(stored.unionByName(fed))
    feed_first = saved.groupBy("title").agg(F.min("observed_at").alias("_feed_first"))
    stored_first = books.select("title", F.col("first_seen").alias("_stored_first"))
    return (
        latest.join(stored_first, "title", "left")
        .join(feed_first, "title", "left")
        .select(
            "title",
            F.col("price").alias("current_price"),
            "availability",
            F.col("observed_at").alias("last_updated"),
            "from_feed",
            F.coalesce("_stored_first", "_feed_first").alias("first_seen"),
        )
    )
