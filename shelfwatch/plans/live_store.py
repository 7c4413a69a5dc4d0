"""The stored tables and the runs ingested since, as one dimension and one history.

Scrape and feed runs are folded into a store folder that is layered over
``book_store`` and ``price_store`` (see :mod:`shelfwatch.plans.ingest`). Views
that are given that folder show both: a stored title keeps its ``book_id``; a
title first seen in a run gets a negative one from the hash of its title, so
its page keeps its address and never meets a stored id.

History rows of runs get an ``entry_id`` from the run's second and the row's
place in the run. It grows with time, lies above the stored ids, and rows that
were landed twice share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.timefmt import iso_stamp_text
from shelfwatch.plans import ingest
from shelfwatch.session import apply_session_conf
from shelfwatch.sources import read_book_store, read_price_store, store_books, store_history

#: 2000-01-01 in Unix seconds: run seconds counted from here fit in 31 bits until 2068.
_EPOCH = 946_684_800


def run_book_id(title: str = "title") -> Column:
    """The id of a title that the stored dimension lacks."""
    return -F.xxhash64(title).bitwiseAND(F.lit(2**62 - 1)) - 1


def _run_entry_id() -> Column:
    return F.shiftleft(F.unix_seconds("observed_at") - _EPOCH, 32) + F.coalesce("seq", F.lit(0))


def store_tables(spark: SparkSession, folder: str, store_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Dimension and history of the stored tables and, with ``store_dir``, of the runs ingested there."""
    apply_session_conf(spark)
    books = store_books(read_book_store(spark, folder))
    history = store_history(read_price_store(spark, folder))
    if store_dir is None:
        return books, history
    added = ingest.read_products(spark, store_dir).select(
        run_book_id().alias("book_id"), "title", "link", "rating", "first_seen", iso_stamp_text("first_seen").alias("first_seen_text")
    )
    known = books.select("title", F.col("book_id").alias("_stored_id"))
    observed = ingest.read_history(spark, store_dir).join(known, "title", "left").select(
        _run_entry_id().alias("entry_id"),
        F.coalesce("_stored_id", run_book_id()).alias("book_id"),
        "price",
        "availability",
        "observed_at",
        iso_stamp_text("observed_at").alias("observed_text"),
    )
    # A title that a run added before the stored dimension got it is shown once, as stored.
    return books.unionByName(added.join(known, "title", "left_anti")), history.unionByName(observed)
