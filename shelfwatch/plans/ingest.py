"""Folding observation runs into the store: a product dimension and a price history.

Layout under a store folder:

* ``products/``: one row per saved title (product_id, title, link, rating,
  first_seen, first_seq), partitioned by ``first_day``, the UTC day of the
  first sighting. The row holds the attributes of the title's earliest saved
  row, by (observed_at, seq): in time order the first write wins, and a run
  that lands late but happened earlier still supplies the first sighting.
* ``price_history/``: one row per saved observation (repeats kept),
  partitioned by run: ``run_date``, the UTC day of the run stamp, and
  ``run``, the stamp in microseconds.
* ``quarantine/``: the rows of rejected runs, partitioned like the history.

Folding a run replaces its partition in history and quarantine, whatever it
held before, and touches no other run's files. So a run may be folded again
after its rows changed, or after a missing price was added or lost, and the
store is the same as if the run had landed in its last form.

The dimension follows. A product whose first sighting came from a run that
is folded again, and no longer holds it, gets the earliest one left in the
history, or goes when there is none. Only those products are looked up in the
history; an ordinary new run reads none of it.

Writes replace whole partitions (dynamic partition overwrite). Lost executors
only cost task retries; the final commit that swaps partitions is not atomic
on plain Parquet, so a failure inside it needs the run folded again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators import feed as feed_ops
from shelfwatch.operators.quality import ConstraintViolation
from shelfwatch.schemas import BOOK_SNAPSHOTS, PRICE_HISTORY, PRODUCTS, QUARANTINE
from shelfwatch.session import apply_session_conf

HISTORY_COLUMNS = ["product_id", "title", "observed_at", "seq", "price", "availability"]
RUN_KEYS = ["run_date", "run"]


def products_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/products"


def history_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/price_history"


def quarantine_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/quarantine"


def init_tables(spark: SparkSession, store_dir: str) -> None:
    """Create the tables when absent; safe to repeat (``mode('ignore')``)."""
    for path, schema, keys in (
        (products_path(store_dir), PRODUCTS, ["first_day"]),
        (history_path(store_dir), PRICE_HISTORY, RUN_KEYS),
        (quarantine_path(store_dir), QUARANTINE, RUN_KEYS),
    ):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*keys).parquet(path)


def read_products(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(PRODUCTS).parquet(products_path(store_dir)).where(F.col("title").isNotNull())


def landed_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/landed_runs"


def read_history(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(PRICE_HISTORY).parquet(history_path(store_dir)).where(F.col("title").isNotNull())


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(quarantine_path(store_dir)).where(F.col("observed_at").isNotNull())


def conform_feed(df: DataFrame) -> DataFrame:
    """Project any feed-like DataFrame onto the feed schema: absent fields NULL, extra fields dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in BOOK_SNAPSHOTS.fields
    ])


def _with_run(df: DataFrame) -> DataFrame:
    return df.withColumn("run_date", F.to_date("observed_at")).withColumn("run", F.unix_micros("observed_at"))


def _require_stamps(feed: DataFrame) -> None:
    if not feed.where(F.col("observed_at").isNull()).isEmpty():
        raise ConstraintViolation("a row has no run stamp (observed_at); nothing was saved")


def _touched(df: DataFrame, col: str) -> list:
    return [r[0] for r in df.select(col).distinct().collect()]


def _replace_partitions(content: DataFrame, path: str, schema: StructType, keys: list[str], days: list, runs: DataFrame | None = None) -> None:
    """Give the partitions of these ``days``, or only those of ``runs``, the rows of ``content``; others stay as they are.

    Spark only replaces partitions that get rows, so a stored one that loses
    all its rows gets a row of NULLs, which the readers leave out. Replaced
    files are deleted when the whole job commits, so ``content`` may be read
    from them.

    The rebalance hint lets adaptive execution pack small partitions together
    and split a skewed one before the write, so a run or day holding a large
    share of the rows is written by several tasks and a small one by one.
    """
    emptied = content.sparkSession.read.schema(schema).parquet(path).where(F.col(keys[0]).isin(days)).select(*keys).distinct()
    if runs is not None:
        emptied = emptied.join(runs.select(*keys), keys, "left_semi")
    emptied = emptied.join(content.select(*keys), keys, "left_anti")
    blank = emptied.select(*[F.col(f.name) if f.name in keys else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    (
        content.select(*schema.fieldNames())
        .unionByName(blank)
        .hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_quarantine(feed: DataFrame, store_dir: str, invalid: DataFrame | None = None) -> None:
    """Put every row of a rejected run in quarantine; runs of ``feed`` that are valid now leave it."""
    init_tables(feed.sparkSession, store_dir)
    bad = feed.join(feed_ops.invalid_runs(feed) if invalid is None else invalid, "observed_at", "left_semi")
    runs = _with_run(feed.select("observed_at")).distinct()
    _replace_partitions(_with_run(bad), quarantine_path(store_dir), QUARANTINE, RUN_KEYS, _touched(runs, "run_date"), runs)


def fold_runs(spark: SparkSession, feed: DataFrame, store_dir: str, *, strict: bool = False,
              known_titles: DataFrame | None = None) -> DataFrame:
    """Fold whole runs of observations into the store and return the history rows written.

    A run is the set of rows sharing ``observed_at``; every run in ``feed``
    must be complete. Runs with a titled row lacking a price are rejected
    whole: with ``strict`` the call raises before writing anything, otherwise
    their rows go to quarantine and the other runs are saved. A row without
    ``observed_at`` belongs to no run and fails the call before anything is
    written.

    ``known_titles`` (a ``title`` column) names products already held by a
    read-only base dimension layered under this store: they are not added
    to the store's own dimension, since the base row wins.
    """
    apply_session_conf(spark)
    init_tables(spark, store_dir)
    feed = conform_feed(feed)
    _require_stamps(feed)
    # One row per rejected run, and one per run: small, and read several times below.
    invalid = feed_ops.invalid_runs(feed).persist(StorageLevel.MEMORY_AND_DISK)
    runs = _with_run(feed.select("observed_at").distinct()).persist(StorageLevel.MEMORY_AND_DISK)
    saved = feed_ops.saved_rows(feed, invalid).withColumn("product_id", feed_ops.product_id("title"))
    saved = _with_run(saved).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if strict and not invalid.isEmpty():
            raise ConstraintViolation("a run has a titled row without a price; nothing was saved")
        write_quarantine(feed, store_dir, invalid)
        _replace_partitions(saved, history_path(store_dir), PRICE_HISTORY, RUN_KEYS, _touched(runs, "run_date"), runs)
        update_products(spark, saved, runs, store_dir, known_titles)
    finally:
        for cached in (saved, runs, invalid):
            cached.unpersist()
    return feed_ops.saved_rows(feed).withColumn("product_id", feed_ops.product_id("title")).select(*HISTORY_COLUMNS)


def _product_rows(saved: DataFrame) -> DataFrame:
    firsts = feed_ops.first_sightings(saved).withColumn("product_id", feed_ops.product_id("title"))
    return firsts.withColumn("first_day", F.to_date("first_seen")).select(*PRODUCTS.fieldNames())


def _sighting(product: str) -> Column:
    lowest = F.lit(-(2**63)).cast("bigint")
    return F.struct(F.col(f"{product}.first_seen"), F.coalesce(f"{product}.first_seq", lowest))


def update_products(spark: SparkSession, saved: DataFrame, runs: DataFrame, store_dir: str,
                    known_titles: DataFrame | None = None) -> None:
    """Bring the dimension in line with the history, in which ``runs`` were just replaced by ``saved``.

    Each title's earliest row in the batch is compared with its stored first
    sighting, and wins if it is as early or earlier. A stored sighting from a
    replaced run that is not won this way is gone: the earliest row left in
    the history takes its place. Only days that gain or lose a product are
    rewritten.
    """
    firsts = _product_rows(saved)
    if known_titles is not None:
        firsts = firsts.join(known_titles.select("title"), "title", "left_anti")
    row = F.struct(*PRODUCTS.fieldNames())
    stored = read_products(spark, store_dir)
    replaced_run = runs.select(F.col("observed_at").alias("_run"))
    met = (
        stored.select("title", row.alias("old"))
        .join(replaced_run, F.col("old.first_seen") == F.col("_run"), "left")
        .join(firsts.select("title", row.alias("new")), "title", "left")
        .where(F.col("_run").isNotNull() | F.col("new").isNotNull())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        wins = F.col("new").isNotNull() & (_sighting("new") <= _sighting("old"))
        won = met.where(wins & ~F.col("new").eqNullSafe(F.col("old")))
        lost = met.where(F.col("_run").isNotNull() & ~wins)
        added = firsts.join(stored.select("title"), "title", "left_anti").unionByName(won.select("new.*"))
        if not lost.isEmpty():
            left = read_history(spark, store_dir).join(lost.select("title"), "title", "left_semi")
            added = added.unionByName(_product_rows(left))
        gone = won.unionByName(lost).select("title", F.col("old.first_day").alias("first_day"))
        days = _touched(added.select("first_day").unionByName(gone.select("first_day")), "first_day")
        if days:
            kept = stored.where(F.col("first_day").isin(days)).join(gone.select("title"), "title", "left_anti")
            _replace_partitions(kept.unionByName(added), products_path(store_dir), PRODUCTS, ["first_day"], days)
    finally:
        met.unpersist()


def land_parts(spark: SparkSession, batch: DataFrame, batch_id: int, store_dir: str) -> DataFrame:
    """Keep a micro-batch's rows and return all rows landed so far of the runs it belongs to, with their ``batch_id``.

    A run may arrive in several micro-batches. Each batch's rows are kept
    under its id, so repeating a batch replaces its own part and no other.
    """
    apply_session_conf(spark)
    _require_stamps(batch)
    rows = conform_feed(batch).withColumn("run_date", F.to_date("observed_at")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "batch_id").parquet(landed_path(store_dir))
    runs = conform_feed(batch).select("observed_at").distinct()
    days = _touched(runs.select(F.to_date("observed_at").alias("run_date")), "run_date")
    landed = spark.read.schema(rows.schema).parquet(landed_path(store_dir)).where(F.col("run_date").isin(days) & (F.col("batch_id") <= batch_id))
    return landed.join(runs, "observed_at", "left_semi").select(*BOOK_SNAPSHOTS.fieldNames(), "batch_id")


def land_runs(spark: SparkSession, batch: DataFrame, batch_id: int, store_dir: str) -> DataFrame:
    """As :func:`land_parts`, ready to be folded: the runs' rows without their batch."""
    return land_parts(spark, batch, batch_id, store_dir).drop("batch_id")


def merge_into_store(books: DataFrame, saved: DataFrame) -> DataFrame:
    """The stored dimension after adding the saved feed titles it lacks.

    Stored rows are kept unchanged (``source = 'store'``). Each new title gets
    the attributes of its first sighting and a new ``book_id`` above every
    stored id: the new titles are sorted by title and numbered by
    ``monotonically_increasing_id``, which is unique across partitions and
    stable for the same input. Output: title, book_id, link, rating,
    first_seen, source.
    """
    stored = books.select(
        "title", "book_id", "link", "rating", "first_seen", F.lit("store").alias("source")
    )
    fresh = feed_ops.new_products(saved, books)
    top = books.agg(F.max("book_id").alias("m")).first()
    base = (top["m"] if top and top["m"] is not None else 0) + 1
    numbered = fresh.orderBy("title").withColumn("book_id", F.monotonically_increasing_id() + F.lit(base))
    added = numbered.select("title", "book_id", "link", "rating", "first_seen", F.lit("new").alias("source"))
    return stored.unionByName(added)
