"""Operators over the observation feed.

The feed (``book_snapshots``) holds one row per extracted product card of a
run; a run is the set of rows sharing ``observed_at``, and ``seq`` is the
card's position in the run. Rows landed twice are kept and count twice.

Saving rules:

* a row is *titled* when its title is not NULL and not empty (whitespace-only
  titles are titled);
* a run is *invalid* when one of its titled rows has no price, and an invalid
  run saves nothing;
* the *saved rows* are the titled rows of valid runs;
* titles are compared exactly (case, spaces and Unicode form all matter).

Run-level facts are computed with partial aggregation, so a run holding a
large share of the feed is combined map-side before it is shuffled. Per-title
rankings use ``rank``/``row_number`` filters that Spark limits per partition
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.cleaning import is_titled
from shelfwatch.functions.money import price_difference
from shelfwatch.operators.ordering import rows_at_latest, running_total



def _titled():
    return is_titled("title")


def _null_price():
    return F.col("price").isNull()


def product_id(title="title"):
    """Opaque product id: equal for equal titles, different for different titles."""
    return F.sha2(F.col(title) if isinstance(title, str) else title, 256)


def drop_untitled(feed: DataFrame) -> DataFrame:
    """Rows with a usable title (NULL and empty titles go, whitespace-only stays)."""
    return feed.where(_titled())


def run_stats(feed: DataFrame, run: str = "observed_at") -> DataFrame:
    """Per run (named by the column ``run``): rows, titled rows and titled rows without a price."""
    return feed.groupBy(run).agg(
        F.count("*").alias("rows"),
        F.count_if(_titled()).alias("titled_rows"),
        F.count_if(_titled() & _null_price()).alias("null_price_rows"),
    )


def invalid_runs(feed: DataFrame) -> DataFrame:
    """Run stamps of runs with a titled row lacking a price."""
    return feed.where(_titled() & _null_price()).select("observed_at").distinct()


def saved_rows(feed: DataFrame, invalid: DataFrame | None = None) -> DataFrame:
    """Titled rows of valid runs, repeats kept.

    The invalid-run list (``invalid``, else computed from ``feed``) is one row
    per bad run; adaptive execution broadcasts it when it is measured small and
    otherwise shuffles both sides, splitting a very large run's partition.
    """
    bad = invalid_runs(feed) if invalid is None else invalid
    return feed.where(_titled()).join(bad, "observed_at", "left_anti")


def first_sightings(saved: DataFrame) -> DataFrame:
    """Per saved title, link, rating and time of its earliest row (by observed_at, then seq).

    Output: title, link, rating, first_seen, first_seq.
    """
    first = saved.groupBy("title").agg(
        F.min_by(
            F.struct("link", "rating", "observed_at", "seq"),
            F.struct("observed_at", "seq"),
        ).alias("f")
    )
    return first.select(
        "title",
        F.col("f.link").alias("link"),
        F.col("f.rating").alias("rating"),
        F.col("f.observed_at").alias("first_seen"),
        F.col("f.seq").alias("first_seq"),
    )


def newest_rows_by_title(saved: DataFrame) -> DataFrame:
    """Each title's saved rows at its latest run, ties and repeats kept (skew-safe, see ``rows_at_latest``)."""
    return rows_at_latest(saved, ["title"], "observed_at").select(*saved.columns)


def feed_current_catalog(saved: DataFrame) -> DataFrame:
    """Current catalogue of the feed: title, seq, current_price, availability, last_updated, link, rating, first_seen."""
    latest = newest_rows_by_title(saved).select(
        "title",
        "seq",
        F.col("price").alias("current_price"),
        "availability",
        F.col("observed_at").alias("last_updated"),
    )
    first = first_sightings(saved).select("title", "link", "rating", "first_seen")
    return latest.join(first, "title")


def title_price_changes(saved: DataFrame) -> DataFrame:
    """Titles whose two newest saved rows (by observed_at, then seq) differ in price."""
    newest = Window.partitionBy("title").orderBy(F.desc("observed_at"), F.desc("seq"))
    top2 = saved.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= 2)
    pairs = top2.groupBy("title").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("price"))).alias("new_price"),
        F.max(F.when(F.col("_rn") == 2, F.col("price"))).alias("previous_price"),
        F.count("*").alias("_n"),
    )
    return pairs.where((F.col("_n") == 2) & (F.col("new_price") != F.col("previous_price"))).select(
        "title",
        "previous_price",
        "new_price",
        price_difference("new_price", "previous_price").alias("difference"),
    )


def change_status_by_run(saved: DataFrame) -> DataFrame:
    """For each (title, run) with saved rows: is the title's newest pair a change once the run is in?

    Each title's rows are first reduced to its two newest rows per run (a
    per-(title, run) top-2), so the per-title window only sees one row per run
    the title appears in. Output: title, observed_at, changed (boolean),
    delta (+1 when the title starts counting as changed, -1 when it stops, else 0).
    """
    in_run = Window.partitionBy("title", "observed_at").orderBy(F.desc("seq"))
    top = saved.withColumn("_rn", F.row_number().over(in_run)).where(F.col("_rn") <= 2)
    per_run = top.groupBy("title", "observed_at").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("price"))).alias("p1"),
        F.max(F.when(F.col("_rn") == 2, F.col("price"))).alias("p2"),
        F.max("_rn").alias("n"),
    )
    by_title = Window.partitionBy("title").orderBy("observed_at")
    prev_last = F.lag("p1").over(by_title)
    changed = (
        F.when(F.col("n") == 2, F.col("p1") != F.col("p2"))
        .when(prev_last.isNull(), F.lit(False))
        .otherwise(F.col("p1") != prev_last)
    )
    status = per_run.withColumn("changed", changed)
    flag = F.col("changed").cast("int")
    return status.withColumn("delta", flag - F.coalesce(F.lag(flag).over(by_title), F.lit(0)))


def run_summary(feed: DataFrame) -> DataFrame:
    """Per run: rows extracted, rows saved, and changes standing once the run is folded in.

    ``changes`` counts titles whose two newest saved rows differ after all
    valid runs up to and including the run. It is a running total over runs of
    the per-title status changes, computed day by day.
    """
    stats = run_stats(feed)
    deltas = change_status_by_run(saved_rows(feed)).groupBy("observed_at").agg(F.sum("delta").alias("_d"))
    runs = (
        stats.join(deltas, "observed_at", "left")
        .withColumn("_d", F.coalesce(F.col("_d"), F.lit(0)).cast("bigint"))
        .withColumn("_day", F.to_date("observed_at"))
    )
    totals = running_total(runs, "observed_at", "_d", "_day", "changes")
    return totals.select(
        "observed_at",
        F.col("rows").alias("extracted"),
        F.when(F.col("null_price_rows") > 0, F.lit(0)).otherwise(F.col("titled_rows")).cast("bigint").alias("saved"),
        "changes",
    )


def rejected_runs(feed: DataFrame) -> DataFrame:
    """Runs the store refuses: observed_at, rows, titled_rows, null_price_rows (> 0)."""
    return run_stats(feed).where(F.col("null_price_rows") > 0)


def resolve_product_id(titled: DataFrame, books: DataFrame) -> DataFrame:
    """Attach the stored ``book_id`` whose title equals the row's title exactly (NULL if none)."""
    return titled.join(books.select("title", "book_id"), "title", "left")


def new_products(saved: DataFrame, books: DataFrame) -> DataFrame:
    """Saved titles the stored dimension lacks, with their first-sighting attributes."""
    return first_sightings(saved).join(books.select("title"), "title", "left_anti")
