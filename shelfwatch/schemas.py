"""Fixed schemas of the tables shelfwatch reads and writes.

Tables are always read with these schemas: a field missing from a file reads
as NULL and a field the schema does not name is ignored, so upstream changes
never silently change a job's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CRAWL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("pages_requested", T.IntegerType()),
    T.StructField("url_template", T.StringType()),
    T.StructField("trigger_kind", T.StringType()),
    T.StructField("interval_minutes", T.IntegerType()),
    T.StructField("landing", T.StringType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LISTING_CARDS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("title_attr", T.StringType()),
    T.StructField("anchor_text", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("availability_text", T.StringType()),
    T.StructField("rating_classes", T.ArrayType(T.StringType())),
])

BOOK_STORE = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("first_seen", T.StringType()),
])

PRICE_STORE = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("availability", T.StringType()),
    T.StructField("observed_at", T.StringType()),
])

BOOK_SNAPSHOTS = T.StructType([
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("availability", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("link", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

#: Raw product-card fields cut out of a page, before any typing.
RAW_CARDS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title_attr", T.StringType()),
    T.StructField("anchor_text", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("availability_text", T.StringType()),
    T.StructField("rating_classes", T.ArrayType(T.StringType())),
])

#: Product dimension written by ingest: one row per saved title, partitioned
#: by the UTC day of its first sighting.
PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("first_day", T.DateType()),
])

#: Append-only price history written by ingest, partitioned by run: its day, and its stamp in microseconds.
PRICE_HISTORY = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("availability", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("link", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("run", T.LongType()),
])

#: Rows of rejected runs, as they landed, partitioned like the history.
QUARANTINE = T.StructType([*BOOK_SNAPSHOTS.fields, T.StructField("run_date", T.DateType()), T.StructField("run", T.LongType())])

TABLE_SCHEMAS = {
    "crawl_requests": CRAWL_REQUESTS,
    "catalog_pages": CATALOG_PAGES,
    "listing_cards": LISTING_CARDS,
    "book_store": BOOK_STORE,
    "price_store": PRICE_STORE,
    "book_snapshots": BOOK_SNAPSHOTS,
}
