"""Jobs over crawl requests, fetched pages and landed cards.

Run stamps: observations cut from the pages of a crawl request carry the
request's ``requested_at`` as their run stamp (``observed_at``), so replaying
the same pages gives the same run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import cleaning as C
from shelfwatch.operators import cards as card_ops
from shelfwatch.operators import pages as page_ops
from shelfwatch.session import apply_session_conf
from shelfwatch.sources import read_catalog_pages, read_crawl_requests, read_listing_cards

CARD_KEYS = ["request_id", "page_no", "card_pos"]

log = logging.getLogger(__name__)


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    return read_listing_cards(spark, folder)


def clean_title(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select(*CARD_KEYS, C.clean_title().alias("title"))


def clean_price(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select(*CARD_KEYS, C.clean_price().alias("price"))


def clean_availability(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select(*CARD_KEYS, C.clean_availability().alias("availability"))


def clean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select(*CARD_KEYS, C.clean_rating().alias("rating"))


def clean_link(spark: SparkSession, folder: str, prefix: str = C.DEFAULT_LINK_PREFIX) -> DataFrame:
    return _cards(spark, folder).select(*CARD_KEYS, C.clean_link("href", prefix).alias("link"))


def drop_invalid_cards(spark: SparkSession, folder: str) -> DataFrame:
    return card_ops.drop_invalid_cards(_cards(spark, folder)).select(*CARD_KEYS, "price_text")


def observations_from_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Landed cards typed into observations; cards without anchor or parseable price dropped."""
    obs = card_ops.observations_from_cards(_cards(spark, folder))
    return obs.select(*CARD_KEYS, "title", "price", "availability", "rating", "link")


def running_yield(spark: SparkSession, folder: str) -> DataFrame:
    return card_ops.running_yield(_cards(spark, folder)).select("request_id", "page_no", "kept", "running_kept")


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Pages each crawl request asks for, capped at fifty.

    Requests asking for fewer than one page are reported as errors in the
    log (their details are in :func:`invalid_page_requests`) and list no pages.
    """
    apply_session_conf(spark)
    requests = read_crawl_requests(spark, folder)
    errors = page_ops.invalid_page_requests(requests).where(F.col("severity") == "error").count()
    if errors:
        log.error("%d crawl requests ask for fewer than one page; they list no pages", errors)
    return page_ops.page_manifest(requests)


def invalid_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl requests reported as errors (fewer than one page) or clamped (over the cap)."""
    apply_session_conf(spark)
    return page_ops.invalid_page_requests(read_crawl_requests(spark, folder))


def drop_failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    ok = page_ops.drop_failed_pages(read_catalog_pages(spark, folder))
    return ok.select("request_id", "page_no", "fetched_at", "url")


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product-card fields of every successful page fetch, in document order."""
    apply_session_conf(spark)
    return page_ops.extract_cards(page_ops.drop_failed_pages(read_catalog_pages(spark, folder)))


def page_yield(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    return page_ops.page_yield(read_catalog_pages(spark, folder))


def layout_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    apply_session_conf(spark)
    return page_ops.layout_change_alerts(read_crawl_requests(spark, folder), read_catalog_pages(spark, folder))


def observations_from_pages(requests: DataFrame, pages: DataFrame, landing: str | None = "html",
                            link_prefix: str = C.DEFAULT_LINK_PREFIX) -> DataFrame:
    """Typed observations of the pages of crawl requests, in page and card order.

    Only pages that a request asked for count (the cap limits what is
    fetched, not what is read), failed fetches are skipped, and a page landed twice yields its cards once.
    Output: observed_at (the request's ``requested_at``), seq, request_id,
    page_no, card_pos, title, price, availability, rating, link.
    """
    if landing is not None:
        requests = requests.where(F.col("landing") == landing)
    raw = page_ops.extract_cards(page_ops.requested_pages(requests, pages)).dropDuplicates(CARD_KEYS)
    obs = card_ops.observations_from_cards(raw, link_prefix)
    stamped = obs.join(requests.select("request_id", F.col("requested_at").alias("observed_at")), "request_id")
    return stamped.select(
        "observed_at",
        card_ops.card_seq().alias("seq"),
        *CARD_KEYS,
        "title",
        "price",
        "availability",
        "rating",
        "link",
    )


def extract_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations from the fetched pages of html crawl requests."""
    apply_session_conf(spark)
    return observations_from_pages(read_crawl_requests(spark, folder), read_catalog_pages(spark, folder))
