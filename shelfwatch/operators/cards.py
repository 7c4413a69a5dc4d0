"""Typing landed product cards into observations.

Input rows carry the raw fields of one card (``title_attr``, ``anchor_text``,
``href``, ``price_text``, ``availability_text``, ``rating_classes``), either
landed as such (``listing_cards``) or cut from pages by
:mod:`shelfwatch.operators.pages`. Every rule is a built-in column expression
from :mod:`shelfwatch.functions.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import cleaning as C

#: Spacing of card positions in a run's ``seq``: page_no * CARD_SEQ_STRIDE + card_pos.
CARD_SEQ_STRIDE = 1_000_000


def usable():
    """A card is usable when it has a title anchor and a price that parses."""
    return F.col("anchor_text").isNotNull() & F.coalesce(C.price_parses("price_text"), F.lit(False))


def drop_invalid_cards(cards: DataFrame) -> DataFrame:
    return cards.where(usable())


def observations_from_cards(cards: DataFrame, link_prefix: str = C.DEFAULT_LINK_PREFIX) -> DataFrame:
    """Usable cards typed into observation columns (raw columns are replaced).

    Output keeps every input column except the raw fields, and adds title,
    price, availability, rating and link.
    """
    typed = drop_invalid_cards(cards).select(
        "*",
        C.clean_title().alias("title"),
        C.clean_price().alias("price"),
        C.clean_availability().alias("availability"),
        C.clean_rating().alias("rating"),
        C.clean_link("href", link_prefix).alias("link"),
    )
    return typed.drop("title_attr", "anchor_text", "href", "price_text", "availability_text", "rating_classes")


def card_seq():
    """Position of a card within its run: pages in order, cards in order within a page."""
    return (F.col("page_no").cast("bigint") * F.lit(CARD_SEQ_STRIDE) + F.col("card_pos")).cast("bigint")


def page_usable_counts(cards: DataFrame) -> DataFrame:
    """Usable cards per (request_id, page_no) present in the input (0 possible)."""
    return cards.groupBy("request_id", "page_no").agg(F.count_if(usable()).alias("kept"))


def running_yield(cards: DataFrame) -> DataFrame:
    """Per request, usable cards per page and their running total in page order.

    The window is partitioned by request; a request holds at most the
    page cap's worth of rows after the per-page aggregation.
    """
    pages = page_usable_counts(cards)
    so_far = Window.partitionBy("request_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return pages.withColumn("running_kept", F.sum("kept").over(so_far))
