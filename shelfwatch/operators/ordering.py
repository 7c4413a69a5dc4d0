"""Global 1-based positions for ordered reports, computed without a single task.

A ``row_number()`` over a window with no partitioning moves every row into one
task. Instead the rows are range-partitioned and sorted by Spark
(``orderBy``), each row takes its index within its sorted partition, the rows
per partition are counted, and each partition's starting offset is the sum of
the counts before it. The offsets table has one row per partition, so its
size is bounded by the partition count and it is joined back by broadcast.

The sorted rows are checkpointed to the shared checkpoint folder before they
are counted, so that the counts and the indexes are taken from the same
physical partitioning even if a stage is retried or re-planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir


def with_position(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """Add a bigint 1-based ``name`` column following ``order_by`` (which should be a total order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    ordered = ordered.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    indexed = ordered.withColumn("_idx", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = indexed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint"))
        .drop("_part", "_mono", "_idx", "_offset")
    )


def running_total(df: DataFrame, order_col: str, value_col: str, bucket_col: str, name: str) -> DataFrame:
    """Running sum of ``value_col`` in ``order_col`` order, as ``name``, in two levels.

    Rows are grouped into buckets (``bucket_col``, e.g. the day of a timestamp,
    monotone in ``order_col``). Within a bucket the running sum is a window
    partitioned by the bucket; the bucket's starting offset is the running sum
    of bucket totals, a window over one row per bucket. No step sees more than
    one bucket's rows or the (small) table of bucket totals.
    """
    totals = df.groupBy(bucket_col).agg(F.sum(value_col).alias("_bucket_total"))
    before = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(bucket_col, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(bucket_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_within", F.sum(value_col).over(within))
        .join(offsets, bucket_col)
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_within", "_offset")
    )


def rows_at_latest(df: DataFrame, keys: list, ts: str) -> DataFrame:
    """Every row of each key at the key's latest ``ts``, ties and exact copies kept.

    A join with the per-key maximum keeps them. The maximum is summed up in
    map tasks and has one row per key; adaptive execution broadcasts it when it
    is small and otherwise splits a skewed join partition, so a group of copies
    holding a large share of the rows is never in one task. A filter on a key
    reaches both scans.
    """
    latest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(latest, [*keys, ts], "left_semi")
