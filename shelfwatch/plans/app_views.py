"""The dashboard and the product page, as panel tables.

Each page is one DataFrame in long form: a ``panel`` column names the part
of the page a row belongs to, and the other columns are NULL where a panel
does not use them. No panel is gathered into a single row, so a page's size
grows with the catalogue without any task holding the whole of it.

All panels of a page derive from one read of the store tables (one file
listing), so they agree with each other even while new runs are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.display import (
    CHANGES_CUT,
    EXTREMES_CUT,
    LISTING_CUT,
    PAGE_TITLE_CUT,
    change_amount,
    change_direction,
    in_stock,
    rating_score,
    rating_stars,
    truncate_title,
)
from shelfwatch.functions.money import format_money, round_price
from shelfwatch.functions.timefmt import day_label, minute_label
from shelfwatch.operators import store
from shelfwatch.operators.ordering import with_position
from shelfwatch.plans import scrape, store_views
from shelfwatch.plans.live_store import store_tables
from shelfwatch.session import scratch_path

PANEL_SCHEMA = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("display_title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("previous_price", T.DoubleType()),
    T.StructField("difference", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("stars", T.StringType()),
    T.StructField("availability", T.StringType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("label", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("total", T.LongType()),
    T.StructField("json", T.StringType()),
])


def _panel(df: DataFrame, name: str, **cols) -> DataFrame:
    return df.select(*[
        (F.lit(name) if f.name == "panel" else cols.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in PANEL_SCHEMA.fields
    ])


def dashboard(books: DataFrame, history: DataFrame) -> DataFrame:
    """Panels ``listing`` (title order), ``change`` (largest first), ``summary``, ``dearest``, ``cheapest``."""
    catalog = store.current_catalog(books, history)
    listing = with_position(catalog, [F.col("title"), F.col("entry_id")])
    listing_rows = _panel(
        listing, "listing",
        position=F.col("position"), book_id=F.col("book_id"), entry_id=F.col("entry_id"), title=F.col("title"),
        display_title=truncate_title("title", LISTING_CUT), price=F.col("current_price"),
        price_text=format_money("current_price"), rating=F.col("rating"), stars=rating_stars("rating"),
        availability=F.col("availability"), in_stock=in_stock("availability"), label=minute_label("last_updated"),
        last_updated=F.col("last_updated"),
    )
    changes = with_position(
        store.price_changes(books, history), [F.abs("difference").desc(), F.col("title"), F.col("book_id")]
    )
    change_rows = _panel(
        changes, "change",
        position=F.col("position"), book_id=F.col("book_id"), title=F.col("title"),
        display_title=truncate_title("title", CHANGES_CUT), price=F.col("new_price"),
        price_text=format_money("new_price"), previous_price=F.col("previous_price"),
        difference=F.col("difference"), direction=change_direction("difference"), amount=change_amount("difference"),
    )
    summary = store.catalog_summary(catalog)
    summary_rows = _panel(
        summary, "summary", total=F.col("total"), price=F.col("avg_price"), price_text=format_money("avg_price")
    )
    extremes = store.price_extremes(catalog)
    extreme_rows = [
        _panel(
            extremes, kind,
            entry_id=F.col(f"{kind}_entry_id"), title=F.col(f"{kind}_title"),
            display_title=truncate_title(f"{kind}_title", EXTREMES_CUT), price=F.col(f"{kind}_price"),
            price_text=format_money(f"{kind}_price"),
        )
        for kind in ("dearest", "cheapest")
    ]
    return reduce(DataFrame.unionByName, [listing_rows, change_rows, summary_rows, *extreme_rows])


def product_page(books: DataFrame, history: DataFrame, book_id: int) -> DataFrame:
    """Panels ``detail``, ``history`` (newest first, ``position`` is the # column), ``series``, ``trend``."""
    catalog = store.current_catalog(books, history)
    detail = store.product_detail(catalog, book_id)
    detail_rows = _panel(
        detail, "detail",
        book_id=F.col("book_id"), entry_id=F.col("entry_id"), title=F.col("title"),
        display_title=truncate_title("title", PAGE_TITLE_CUT, ellipsis=False), price=F.col("current_price"),
        price_text=format_money("current_price"), rating=F.col("rating"),
        stars=rating_stars("rating"), amount=rating_score("rating"), availability=F.col("availability"),
        in_stock=in_stock("availability"), label=day_label("first_seen"),
    )
    one = store.history_deltas(store.product_history(history, book_id))
    # Pages open only for catalogued books.
    one = one.join(detail.select("book_id"), "book_id", "left_semi")
    newest = store.sort_by_time(one)
    history_rows = _panel(
        newest, "history",
        position=F.col("newest_first"), book_id=F.col("book_id"), entry_id=F.col("entry_id"),
        price=F.col("price"), price_text=format_money("price"), difference=F.col("delta"),
        direction=change_direction("delta"), amount=change_amount("delta"),
        availability=F.col("availability"), in_stock=in_stock("availability"), label=minute_label("observed_at"),
    )
    points = one.select(
        "book_id",
        F.struct(F.col("observed_at").alias("t"), F.col("entry_id").alias("id"),
                 minute_label("observed_at").alias("label"), round_price("price").alias("price")).alias("p"),
    )
    series = points.groupBy("book_id").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    series_rows = _panel(
        series, "series",
        book_id=F.col("book_id"), total=F.size("ps"),
        json=F.to_json(F.struct(
            F.transform("ps", lambda p: p["label"]).alias("labels"),
            F.transform("ps", lambda p: p["price"]).alias("prices"),
        )),
    )
    counts = store.snapshot_counts(one)
    trend_rows = _panel(
        counts, "trend", book_id=F.col("book_id"), total=F.col("snapshots"),
        label=F.when(F.col("trend_ready"), F.lit("trend")).otherwise(F.lit("single record")),
    )
    return reduce(DataFrame.unionByName, [detail_rows, history_rows, series_rows, trend_rows])


def dashboard_home(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """The dashboard's panels; with ``store_dir``, the runs ingested there are part of them."""
    return dashboard(*store_tables(spark, folder, store_dir))


def product_detail_page(spark: SparkSession, folder: str, book_id: int | None = None, store_dir: str | None = None) -> DataFrame:
    """The product page's panels; ``book_id`` defaults to the lowest id with history."""
    books, history = store_tables(spark, folder, store_dir)
    if book_id is None:
        row = history.agg(F.min("book_id").alias("b")).first()
        book_id = None if row is None else row["b"]
    of_book = F.col("book_id") == F.lit(book_id).cast("bigint")
    return product_page(books.where(of_book), history.where(of_book), book_id)


def refreshed_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard after its refresh button: the web refresh is saved, then all panels show its prices."""
    store_dir = scratch_path(spark, "store")
    scrape.web_refresh_run(spark, folder, store_dir)
    return dashboard_home(spark, folder, store_dir)


def scrape_to_dashboard(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """From fetched pages to the dashboard: the scheduled scrape is saved, then all panels show the store as it stands."""
    store_dir = store_dir or scratch_path(spark, "store")
    scrape.run_scrape_job(spark, folder, store_dir)
    return dashboard_home(spark, folder, store_dir).select(
        "panel", "position", "book_id", "title", "rating", "price", "previous_price", "difference", "availability", "last_updated", "total"
    )


def scrape_change_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The change lines that the scheduled scrape prints once its runs are saved."""
    store_dir = scratch_path(spark, "store")
    scrape.run_scrape_job(spark, folder, store_dir)
    return store_views.change_messages(spark, folder, store_dir)
