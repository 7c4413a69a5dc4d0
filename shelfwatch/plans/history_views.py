"""Jobs over the whole price history: the stored tables and the observation feed together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.cleaning import is_titled
from shelfwatch.operators import cards as card_ops
from shelfwatch.operators import feed as feed_ops
from shelfwatch.operators import history as ops
from shelfwatch.plans.crawl_views import CARD_KEYS, observations_from_pages
from shelfwatch.session import apply_session_conf, scratch_path
from shelfwatch.sources import (
    read_book_store,
    read_catalog_pages,
    read_crawl_requests,
    read_feed,
    read_listing_cards,
    read_price_store,
    store_books,
    store_history,
)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    saved = feed_ops.saved_rows(read_feed(spark, folder))
    return ops.titled_history(read_book_store(spark, folder), store_history(read_price_store(spark, folder)), saved)


def restock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every time a product came back from out of stock, and since when it had been out."""
    return ops.restock_alerts(_history(spark, folder))


def monthly_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's prices month by month, compared with its last month that has any."""
    return ops.monthly_price_trends(_history(spark, folder))


def catalog_figures_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline figures for every past day."""
    return ops.figures_by_day(_history(spark, folder))


def compact_price_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The history as periods of unchanged price and availability, written and read back."""
    return _written(ops.compact_history(_history(spark, folder)), out_dir or scratch_path(spark, "compact_history"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_split_products(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Products whose title was spelled in several ways, joined to one product with one history.

    Writes ``history`` (every row with its ``product_key``) and ``products``
    under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "merged_products")
    history = _written(ops.with_product_key(_history(spark, folder)), f"{out_dir}/history")
    return _written(ops.merged_products(history), f"{out_dir}/products").drop("product_key")


def consolidate_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One price history from the stored tables, the feed, fetched pages and landed cards, counting nothing twice.

    What counts as a copy depends on the source: stored rows are all kept,
    feed rows are copies if their run and place in it agree, and cards if their
    request, page and position do. A feed run with a titled row that lacks a
    price is left out whole, and untitled rows of any source are. Writes
    ``history`` and ``products`` (one row for each title, with its first
    sighting) under ``out_dir``.
    """
    apply_session_conf(spark)
    out_dir = out_dir or scratch_path(spark, "consolidated")
    requests = read_crawl_requests(spark, folder)
    books = store_books(read_book_store(spark, folder))
    by_card = requests.where(F.col("landing") == "cards").select("request_id", F.col("requested_at").alias("observed_at"))
    cards = read_listing_cards(spark, folder).join(by_card, "request_id").dropDuplicates(CARD_KEYS)
    sources = {
        "store": store_history(read_price_store(spark, folder)).join(books.select("book_id", "title"), "book_id"),
        "feed": feed_ops.saved_rows(read_feed(spark, folder)).dropDuplicates(["observed_at", "seq"]),
        "html": observations_from_pages(requests, read_catalog_pages(spark, folder)),
        "cards": card_ops.observations_from_cards(cards),
    }
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("source"), "title", "observed_at", "price", "availability") for name, df in sources.items()
    ])
    history = _written(rows.where(is_titled("title")), f"{out_dir}/history")
    earliest = history.groupBy("title").agg(F.min("observed_at").alias("_earliest"))
    stored = books.select("title", F.col("first_seen").alias("_stored"))
    firsts = earliest.join(stored, "title", "left").select("title", F.coalesce("_stored", "_earliest").alias("first_seen"))
    products = _written(firsts, f"{out_dir}/products")
    return history.join(products, "title").select("source", "title", "observed_at", "price", "availability", "first_seen")
