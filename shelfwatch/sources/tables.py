"""Table readers.

Each table lives in ``<folder>/<name>.parquet`` and is read with its fixed
schema from :mod:`shelfwatch.schemas`. The readers are lazy: Spark prunes the
columns a job does not use and pushes its filters into the Parquet scan.

The stored tables keep their instants as ISO-8601 text (``first_seen`` and
``observed_at``); :func:`store_books` and :func:`store_history` add the parsed
instants next to the text, since some reports print the text as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.timefmt import parse_iso_stamp
from shelfwatch.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_book_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_store")


def read_price_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_store")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The observation feed (``book_snapshots``)."""
    return read_table(spark, folder, "book_snapshots")


def read_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_cards")


def read_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_pages")


def read_crawl_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_requests")


def store_books(books: DataFrame) -> DataFrame:
    """Stored product dimension with ``first_seen`` parsed to an instant.

    Output: book_id, title, link, rating, first_seen (timestamp), first_seen_text.
    """
    return books.select(
        "book_id",
        "title",
        "link",
        "rating",
        parse_iso_stamp("first_seen").alias("first_seen"),
        books["first_seen"].alias("first_seen_text"),
    )


def store_history(prices: DataFrame) -> DataFrame:
    """Stored price history with ``observed_at`` parsed to an instant.

    Output: entry_id, book_id, price, availability, observed_at (timestamp),
    observed_text (the stored ISO text).
    """
    return prices.select(
        "entry_id",
        "book_id",
        "price",
        "availability",
        parse_iso_stamp("observed_at").alias("observed_at"),
        prices["observed_at"].alias("observed_text"),
    )
