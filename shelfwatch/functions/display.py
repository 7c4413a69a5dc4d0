"""Display columns used by the dashboard, the detail page and run logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions._col import as_col
from shelfwatch.functions.money import two_decimals_text

ELLIPSIS = "…"
FULL_STAR = "★"
EMPTY_STAR = "☆"

#: Direction labels: price fell, rose, stayed, or the snapshot is the first one.
DOWN, UP, FLAT, FIRST_RECORD = "▼", "▲", "—", "primer registro"

#: Cut lengths: dashboard cells with an ellipsis, and plain cuts.
EXTREMES_CUT, LISTING_CUT, CHANGES_CUT = 35, 50, 60
CONSOLE_CUT, PAGE_TITLE_CUT, LOG_CUT = 38, 40, 45


def truncate_title(title, n: int, ellipsis: bool = True) -> Column:
    """First ``n`` characters, plus ``…`` when the title was longer and ``ellipsis`` is set."""
    t = as_col(title)
    cut = F.substring(t, 1, n)
    if not ellipsis:
        return cut
    return F.concat(cut, F.when(F.length(t) > n, F.lit(ELLIPSIS)).otherwise(F.lit("")))


def rating_stars(rating) -> Column:
    r = as_col(rating)
    return F.when(r.isNotNull(), F.concat(F.repeat(F.lit(FULL_STAR), r), F.repeat(F.lit(EMPTY_STAR), 5 - r)))


def rating_score(rating) -> Column:
    r = as_col(rating)
    return F.when(r.isNotNull(), F.concat(r.cast("string"), F.lit("/5")))


def in_stock(availability, strict: bool = False) -> Column:
    """Dashboard badge: any text containing ``stock`` counts, so ``Out of stock`` is in stock.

    ``strict=True`` is the corrected reading where only ``in stock`` texts count.
    """
    low = F.lower(as_col(availability))
    flag = low.contains("stock")
    if strict:
        flag = low.contains("in stock") & ~low.contains("out of stock")
    return F.coalesce(flag, F.lit(False))


def change_direction(delta) -> Column:
    d = as_col(delta)
    return (
        F.when(d.isNull(), F.lit(FIRST_RECORD))
        .when(d < 0, F.lit(DOWN))
        .when(d > 0, F.lit(UP))
        .otherwise(F.lit(FLAT))
    )


def change_amount(delta) -> Column:
    """``£`` and the size of an up or down move; NULL for flat moves and first records."""
    d = as_col(delta)
    return F.when((d < 0) | (d > 0), F.concat(F.lit("£"), two_decimals_text(F.abs(d))))


def change_message(book_id, title, previous_price, new_price, difference, cut: int = LOG_CUT) -> Column:
    """Run-log line ``[id] title: £old → £new (+diff)``; ``+`` only on rises."""
    diff = as_col(difference)
    sign = F.when(diff > 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(
        F.lit("["), as_col(book_id).cast("string"), F.lit("] "),
        F.substring(as_col(title), 1, cut),
        F.lit(": £"), two_decimals_text(previous_price),
        F.lit(" → £"), two_decimals_text(new_price),
        F.lit(" ("), sign, two_decimals_text(diff), F.lit(")"),
    )
