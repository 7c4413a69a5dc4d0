"""Views over the stored dimension (``book_store``) and history (``price_store``).

These are the monitor's dashboard and detail-page queries. Each reads the two
store tables from ``folder`` and returns a lazy DataFrame. Those with a
``store_dir`` also show the runs that were ingested into that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.display import (
    change_amount,
    change_direction,
    change_message as change_message_col,
    in_stock,
    rating_score,
    rating_stars as rating_stars_col,
)
from shelfwatch.functions.money import round_price as round_price_col
from shelfwatch.functions.timefmt import iso_stamp_text, minute_label
from shelfwatch.operators import store
from shelfwatch.operators.ordering import with_position
from shelfwatch.plans.live_store import store_tables
from shelfwatch.session import apply_session_conf
from shelfwatch.sources import read_book_store, read_price_store, store_history


def _history(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    return store_history(read_price_store(spark, folder))


def store_catalog(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Current catalogue of the store with its internal columns (see ``store.current_catalog``)."""
    books, history = store_tables(spark, folder, store_dir)
    return store.current_catalog(books, history)


def current_catalog(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Every stored book at its latest snapshot time, ties kept."""
    return store_catalog(spark, folder, store_dir).drop("last_updated_text")


def price_changes(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Books whose two newest snapshots differ in price."""
    books, history = store_tables(spark, folder, store_dir)
    return store.price_changes(books, history)


def full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue row joined with all snapshots of its book."""
    books, history = store_tables(spark, folder)
    return store.full_history(store.current_catalog(books, history), history).drop("observed_text")


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of catalogue rows and their mean price."""
    return store.catalog_summary(store_catalog(spark, folder))


def price_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Dearest and cheapest catalogue rows."""
    return store.price_extremes(store_catalog(spark, folder))


def last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return store.last_seen(_history(spark, folder))


def snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    return store.snapshot_counts(_history(spark, folder))


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per book, parallel arrays of minute labels and two-decimal prices, oldest first.

    The arrays are built by sorting each book's (time, id, label, price)
    structs: an aggregation that yields one row per book, as the chart needs.
    """
    history = _history(spark, folder)
    points = history.select(
        "book_id",
        F.struct(
            F.col("observed_at").alias("t"),
            F.col("entry_id").alias("id"),
            minute_label("observed_at").alias("label"),
            round_price_col("price").alias("price"),
        ).alias("p"),
    )
    series = points.groupBy("book_id").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    return series.select(
        "book_id",
        F.transform("ps", lambda p: p["label"]).alias("labels"),
        F.transform("ps", lambda p: p["price"]).alias("prices"),
    )


def series_json(spark: SparkSession, folder: str) -> DataFrame:
    """The chart series serialised as JSON arrays."""
    s = price_series(spark, folder)
    return s.select("book_id", F.to_json("labels").alias("labels_json"), F.to_json("prices").alias("prices_json"))


def default_book_id(spark: SparkSession, folder: str) -> int | None:
    """The book a detail page opens on when none is chosen: the lowest id with history."""
    row = _history(spark, folder).agg(F.min("book_id").alias("b")).first()
    return None if row is None else row["b"]


def product_history(spark: SparkSession, folder: str, book_id: int | None = None) -> DataFrame:
    """All snapshots of one book, oldest first (``book_id`` defaults to ``default_book_id``)."""
    if book_id is None:
        book_id = default_book_id(spark, folder)
    h = store.product_history(_history(spark, folder), book_id)
    return h.select("position", "entry_id", "observed_at", "price", "availability")


def product_detail(spark: SparkSession, folder: str, book_id: int | None = None) -> DataFrame:
    """The catalogue row of one book for its detail page (``book_id`` as in ``product_history``)."""
    if book_id is None:
        book_id = default_book_id(spark, folder)
    return store.product_detail(store_catalog(spark, folder), book_id).select(
        "book_id", "title", "link", "rating", "first_seen", "current_price", "availability", "last_updated"
    )


def recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    r = store.recency_rank(_history(spark, folder))
    return r.select("entry_id", "book_id", F.col("rank_newest").cast("int").alias("rank_newest"))


def last_two_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    r = store.last_two_snapshots(_history(spark, folder))
    return r.select("entry_id", "book_id", F.col("rank_newest").cast("int").alias("rank_newest"), "observed_at", "price")


def history_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return store.history_deltas(_history(spark, folder)).select("entry_id", "book_id", "observed_at", "price", "delta")


def all_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    books, history = store_tables(spark, folder)
    return store.all_price_moves(books, history)


def change_direction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's move from the previous one: ▼, ▲, — or 'primer registro', with its size."""
    d = store.history_deltas(_history(spark, folder))
    return d.select("entry_id", change_direction("delta").alias("direction"), change_amount("delta").alias("amount"))


def change_messages(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """One run-log line per current price change."""
    c = price_changes(spark, folder, store_dir)
    return c.select(
        "book_id",
        change_message_col("book_id", "title", "previous_price", "new_price", "difference").alias("message"),
    )


def in_stock_flags(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return h.select("entry_id", "availability", in_stock("availability").alias("in_stock"))


def round_prices(spark: SparkSession, folder: str) -> DataFrame:
    h = _history(spark, folder)
    return h.select("entry_id", "price", round_price_col("price").alias("price_2dp"))


def rating_stars(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    b = read_book_store(spark, folder)
    return b.select("book_id", rating_stars_col("rating").alias("stars"), rating_score("rating").alias("score"))


def run_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Stored run stamps read as instants and written back in the store's text form."""
    h = _history(spark, folder)
    return h.select("entry_id", F.col("observed_at").alias("observed_at_ts"), iso_stamp_text("observed_at").alias("stamp_text"))


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return store.sort_by_time(_history(spark, folder)).select("entry_id", "book_id", "oldest_first", "newest_first")


def sort_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows numbered in binary title order, then entry id."""
    cat = store_catalog(spark, folder).select("entry_id", "title")
    return with_position(cat, [F.col("title"), F.col("entry_id")]).select("position", "entry_id", "title")


def sort_by_change_size(spark: SparkSession, folder: str) -> DataFrame:
    """Current price changes numbered by absolute size, largest first, then title and id."""
    c = price_changes(spark, folder).select("book_id", "title", "difference")
    ordered = with_position(c, [F.abs("difference").desc(), F.col("title"), F.col("book_id")])
    return ordered.select("position", "book_id", "title", "difference")
