"""Readers for the catalogue tables: fixed schemas, column pruning left to Spark."""

from shelfwatch.sources.tables import (
    read_table,
    read_book_store,
    read_price_store,
    read_feed,
    read_listing_cards,
    read_catalog_pages,
    read_crawl_requests,
    store_history,
    store_books,
)

__all__ = [
    "read_table",
    "read_book_store",
    "read_price_store",
    "read_feed",
    "read_listing_cards",
    "read_catalog_pages",
    "read_crawl_requests",
    "store_history",
    "store_books",
]
