"""Analytics over the stored product dimension and price history.

Inputs are the outputs of :func:`shelfwatch.sources.store_books` (book_id,
title, link, rating, first_seen, ...) and :func:`shelfwatch.sources.store_history`
(entry_id, book_id, price, availability, observed_at, observed_text).

Ordering within a book is by ``observed_at`` then ``entry_id``: the id breaks
ties between snapshots of one run. The current catalogue keeps ties on
``observed_at`` alone (a book listed twice in its latest run gives two rows),
while the change detector numbers rows with ``row_number`` so that both of its
rows may come from one run.

Every per-book ranking is a ``rank``/``row_number`` filtered to the first one
or two rows. Spark plans those as a partial ``WindowGroupLimit`` ahead of the
shuffle, so a book with a very long history sends only its top rows across the
network, and the following aggregate or join reuses the ``book_id``
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.money import price_difference
from shelfwatch.operators.ordering import rows_at_latest


def newest_first():
    """Per book, newest snapshot first; ``entry_id`` breaks ties within a run."""
    return Window.partitionBy("book_id").orderBy(F.desc("observed_at"), F.desc("entry_id"))


def oldest_first():
    return Window.partitionBy("book_id").orderBy(F.asc("observed_at"), F.asc("entry_id"))


def latest_rows(history: DataFrame, ties: str = "all") -> DataFrame:
    """Each book's snapshots at its latest ``observed_at``.

    ``ties="all"`` keeps every snapshot of a book at that instant (``rank``),
    so a book listed twice in its latest run appears twice; ``ties="last"``
    keeps only the newest of them (highest ``entry_id``).
    """
    if ties == "last":
        rn = F.row_number().over(newest_first())
        return history.withColumn("_rk", rn).where(F.col("_rk") == 1).drop("_rk")
    if ties != "all":
        raise ValueError("ties must be 'all' or 'last'")
    return rows_at_latest(history, ["book_id"], "observed_at").select(*history.columns)


def current_catalog(books: DataFrame, history: DataFrame, ties: str = "all") -> DataFrame:
    """Every stored book with its latest price, availability and time.

    A book without history is absent. Output: book_id, title, link, rating,
    first_seen, current_price, availability, last_updated, entry_id,
    last_updated_text. See :func:`latest_rows` for ``ties``.
    """
    latest = latest_rows(history, ties)
    return latest.join(books, "book_id").select(
        "book_id",
        "title",
        "link",
        "rating",
        "first_seen",
        F.col("price").alias("current_price"),
        "availability",
        F.col("observed_at").alias("last_updated"),
        "entry_id",
        F.col("observed_text").alias("last_updated_text"),
    )


def recency_rank(history: DataFrame) -> DataFrame:
    """Number each book's snapshots from the newest: 1..n without gaps."""
    return history.withColumn("rank_newest", F.row_number().over(newest_first()))


def last_two_snapshots(history: DataFrame) -> DataFrame:
    """The two newest snapshots of each book, ranked 1 and 2."""
    return recency_rank(history).where(F.col("rank_newest") <= 2)


def price_changes(books: DataFrame, history: DataFrame) -> DataFrame:
    """Books whose two newest snapshots differ in price.

    Exact float inequality; availability alone is not a change; a book seen
    once is absent; both rows may share one instant. Output: book_id, title,
    previous_price, new_price, difference.
    """
    top2 = last_two_snapshots(history)
    pairs = top2.groupBy("book_id").agg(
        F.max(F.when(F.col("rank_newest") == 1, F.col("price"))).alias("new_price"),
        F.max(F.when(F.col("rank_newest") == 2, F.col("price"))).alias("previous_price"),
        F.count("*").alias("_n"),
    )
    changed = pairs.where((F.col("_n") == 2) & (F.col("new_price") != F.col("previous_price")))
    return changed.join(books.select("book_id", "title"), "book_id").select(
        "book_id",
        "title",
        "previous_price",
        "new_price",
        price_difference("new_price", "previous_price").alias("difference"),
    )


def history_deltas(history: DataFrame) -> DataFrame:
    """Each snapshot with ``delta`` = price minus the book's previous price (NULL first, zeros kept)."""
    prev = F.lag("price").over(oldest_first())
    return history.withColumn("delta", F.col("price") - prev)


def all_price_moves(books: DataFrame, history: DataFrame) -> DataFrame:
    """Every snapshot whose price differs from the same book's previous snapshot.

    Output: book_id, title (NULL when the book is not stored), entry_id,
    observed_at, previous_price, new_price, difference.
    """
    moves = (
        history.withColumn("previous_price", F.lag("price").over(oldest_first()))
        .where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    )
    return moves.join(books.select("book_id", "title"), "book_id", "left").select(
        "book_id",
        "title",
        "entry_id",
        "observed_at",
        "previous_price",
        F.col("price").alias("new_price"),
        price_difference("price", "previous_price").alias("difference"),
    )


def last_seen(history: DataFrame) -> DataFrame:
    """Latest snapshot time per book (partial aggregation before the shuffle)."""
    return history.groupBy("book_id").agg(F.max("observed_at").alias("last_seen"))


def snapshot_counts(history: DataFrame) -> DataFrame:
    """Snapshots per book and whether there are enough (more than one) for a trend."""
    return history.groupBy("book_id").agg(F.count("*").alias("snapshots")).withColumn(
        "trend_ready", F.col("snapshots") > 1
    )


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """One row: catalogue rows (ties each count) and their mean price; no row when empty."""
    return (
        catalog.agg(F.count("*").alias("total"), F.avg("current_price").alias("avg_price"))
        .where(F.col("total") > 0)
    )


def price_extremes(catalog: DataFrame) -> DataFrame:
    """Dearest and cheapest catalogue rows; ties go to the first title, then entry id.

    ``min_by`` over a struct key picks the first extreme in (price, title,
    entry_id) order in one partial-then-final aggregation.
    """
    row = F.struct("entry_id", "title", "current_price")
    agg = catalog.agg(
        F.min_by(row, F.struct(-F.col("current_price"), F.col("title"), F.col("entry_id"))).alias("d"),
        F.min_by(row, F.struct(F.col("current_price"), F.col("title"), F.col("entry_id"))).alias("c"),
    )
    return agg.where(F.col("d").isNotNull()).select(
        F.col("d.entry_id").alias("dearest_entry_id"),
        F.col("d.title").alias("dearest_title"),
        F.col("d.current_price").alias("dearest_price"),
        F.col("c.entry_id").alias("cheapest_entry_id"),
        F.col("c.title").alias("cheapest_title"),
        F.col("c.current_price").alias("cheapest_price"),
    )


def full_history(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Each catalogue row with every snapshot of its book (k tied rows repeat the history k times)."""
    cat = catalog.select(F.col("entry_id").alias("catalog_entry_id"), "book_id", "title")
    return cat.join(history, "book_id").select(
        "catalog_entry_id", "book_id", "title", "entry_id", "observed_at", "price", "availability",
        "observed_text",
    )


def product_history(history: DataFrame, book_id: int) -> DataFrame:
    """All snapshots of one book, oldest first, with a 1-based position.

    The filter on ``book_id`` reaches the Parquet scan; the window then runs
    over that one book only.
    """
    one = history.where(F.col("book_id") == F.lit(book_id).cast("bigint"))
    return one.withColumn("position", F.row_number().over(oldest_first()).cast("bigint"))


def product_detail(catalog: DataFrame, book_id: int) -> DataFrame:
    """The catalogue row of one book with the lowest entry id; empty for unknown ids."""
    one = catalog.where(F.col("book_id") == F.lit(book_id).cast("bigint"))
    first = Window.partitionBy("book_id").orderBy("entry_id")
    return one.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def sort_by_time(history: DataFrame) -> DataFrame:
    """1-based positions of each snapshot within its book, oldest first and newest first."""
    return history.withColumn(
        "oldest_first", F.row_number().over(oldest_first()).cast("bigint")
    ).withColumn("newest_first", F.row_number().over(newest_first()).cast("bigint"))
