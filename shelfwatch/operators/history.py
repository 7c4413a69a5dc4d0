"""Questions about the whole price history: stored rows and saved feed rows together.

A history row has title, observed_at, from_feed, seq (``entry_id`` of stored
rows), price and availability. A title's rows are ordered by time, stored rows
before feed rows, then ``seq``.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["observed_at", "from_feed", "seq"]

#: Days that are summed up as one where a price stands for all of them.
BLOCK = 32

#: Runs of characters that Unicode counts as white space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def titled_history(books: DataFrame, history: DataFrame, saved: DataFrame) -> DataFrame:
    """All history rows: those of the stored tables with their book's title, and the feed's saved rows."""
    stored = history.join(books.select("book_id", "title"), "book_id")
    rest = ["price", "availability"]
    return stored.select("title", "observed_at", F.lit(False).alias("from_feed"), F.col("entry_id").alias("seq"), *rest).unionByName(
        saved.select("title", "observed_at", F.lit(True).alias("from_feed"), "seq", *rest)
    )


def is_out(availability: str = "availability") -> Column:
    """True for out of stock, false for in stock, NULL for texts that say neither."""
    text = F.lower(availability)
    return F.when(text.contains("out of stock"), F.lit(True)).when(text.contains("stock"), F.lit(False))


def restock_alerts(rows: DataFrame) -> DataFrame:
    """Every time a title was available again after being out of stock: title, restocked_at, out_since, price.

    Rows that say nothing about stock are skipped, so they neither end nor
    begin a series. A series of out-of-stock rows begins where the row before
    it is not one, and ``out_since`` is the time of the latest such beginning.
    """
    order = Window.partitionBy("title").orderBy(*ORDER)
    was_out = F.coalesce(F.lag("out").over(order), F.lit(False))
    known = rows.withColumn("out", is_out()).where(F.col("out").isNotNull()).withColumn("was_out", was_out)
    begins = F.when(F.col("out") & ~F.col("was_out"), F.col("observed_at"))
    since = known.withColumn("out_since", F.last(begins, ignorenulls=True).over(order))
    return since.where(F.col("was_out") & ~F.col("out")).select("title", F.col("observed_at").alias("restocked_at"), "out_since", "price")


def monthly_price_trends(rows: DataFrame) -> DataFrame:
    """Each title's price by calendar month, with the average of its last month that has rows.

    Months are summed up before they are shuffled, so the window only sees one
    row for each month of a title.
    """
    months = rows.groupBy("title", F.trunc("observed_at", "month").alias("month")).agg(
        F.count("*").alias("snapshots"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return months.withColumn("previous_avg", F.lag("avg_price").over(Window.partitionBy("title").orderBy("month")))


def _steps(begin: Column, end: Column, size: int) -> Column:
    """Spans of ``size`` days from ``begin`` up to ``end``, exclusive; none if they are equal."""
    spans = F.transform(F.sequence(begin, end - size, F.lit(size)), lambda d: F.struct(d.alias("begin"), F.lit(size).alias("days")))
    return F.when(end > begin, spans).otherwise(F.array().cast("array<struct<begin: int, days: int>>"))


def figures_by_day(rows: DataFrame) -> DataFrame:
    """The catalogue's size, mean price and extremes at the end of every day: day, total, avg_price, max_price, min_price.

    A title counts with all rows at its latest instant so far, also on days
    without rows, from its first day to the last one of all titles. Prices
    are summed up by the days between which they stand. The number of such
    pairs depends on the calendar and not on the catalogue, so only they are
    spread over the days, whole blocks of days at once.
    """
    sums = [F.sum("total").alias("total"), F.sum("price").alias("price"), F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price")]
    instants = rows.groupBy("title", "observed_at").agg(
        F.count("*").alias("total"), F.sum("price").alias("price"), F.max("price").alias("max_price"), F.min("price").alias("min_price")
    )
    day = F.unix_date(F.to_date("observed_at"))
    states = instants.groupBy("title", day.alias("begin")).agg(
        F.max_by(F.struct("total", "price", "max_price", "min_price"), "observed_at").alias("state")
    )
    after_last = rows.agg(F.max(day) + 1).scalar()
    following = F.lead("begin").over(Window.partitionBy("title").orderBy("begin"))
    periods = states.withColumn("end", following).groupBy("begin", "end").agg(
        *[f(f"state.{c}").alias(c) for c, f in {"total": F.sum, "price": F.sum, "max_price": F.max, "min_price": F.min}.items()]
    ).withColumn("end", F.coalesce("end", after_last))
    first_block = F.least(F.ceil(F.col("begin") / BLOCK).cast("int") * BLOCK, "end")
    last_block = F.greatest(F.floor(F.col("end") / BLOCK).cast("int") * BLOCK, first_block)
    spans = F.concat(_steps(F.col("begin"), first_block, 1), _steps(first_block, last_block, BLOCK), _steps(last_block, F.col("end"), 1))
    spread = periods.select(F.inline(spans), "total", "price", "max_price", "min_price").groupBy("begin", "days").agg(*sums)
    each = F.explode(F.sequence("begin", F.col("begin") + F.col("days") - 1)).alias("day")
    days = spread.select(each, "total", "price", "max_price", "min_price").groupBy("day").agg(*sums)
    return days.select(F.date_from_unix_date("day").alias("day"), "total", (F.col("price") / F.col("total")).alias("avg_price"), "max_price", "min_price")


def compact_history(rows: DataFrame) -> DataFrame:
    """Periods in which a title's price and availability stayed the same.

    Output: title, period (from 1), price, availability, valid_from, last_seen,
    valid_until (where the next period begins), snapshots.
    """
    order = Window.partitionBy("title").orderBy(*ORDER)
    state = F.struct("price", "availability")
    begins = (F.row_number().over(order) == 1) | ~F.lag(state).over(order).eqNullSafe(state)
    numbered = rows.withColumn("begins", begins.cast("bigint")).withColumn("period", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy("title", "period").agg(
        F.first("price").alias("price"),
        F.first("availability").alias("availability"),
        F.min("observed_at").alias("valid_from"),
        F.max("observed_at").alias("last_seen"),
        F.count("*").alias("snapshots"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("title").orderBy("period"))
    return periods.select("title", "period", "price", "availability", "valid_from", "last_seen", until.alias("valid_until"), "snapshots")


def plain_spelling(title: str) -> str:
    """A title in lower case and composed characters, with single spaces inside and none around it."""
    return _SPACES.sub(" ", unicodedata.normalize("NFC", title.lower())).strip(" ")


def with_product_key(rows: DataFrame) -> DataFrame:
    """Append ``product_key``, equal for spellings that differ only in case, spacing or Unicode form."""

    @F.pandas_udf("string")
    def keys(titles: pd.Series) -> pd.Series:
        return titles.map(plain_spelling, na_action="ignore")

    return rows.withColumn("product_key", keys("title"))


def merged_products(rows: DataFrame) -> DataFrame:
    """One row for each ``product_key``: its first title, how often and when it was seen, and its two newest prices."""
    order = Window.partitionBy("product_key").orderBy(*ORDER)
    numbered = rows.withColumn("place", F.row_number().over(order)).withColumn("before", F.lag("price").over(order))
    return numbered.groupBy("product_key").agg(
        F.min_by("title", "place").alias("title"),
        F.count_distinct("title").alias("spellings"),
        F.count("*").alias("snapshots"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.max_by("price", "place").alias("current_price"),
        F.max_by("before", "place").alias("previous_price"),
    )
