"""Results do not depend on how many partitions the shuffles use."""

import pytest

from shelfwatch.plans import feed_views, reports, store_views

JOBS = [
    store_views.current_catalog,
    store_views.price_changes,
    store_views.sort_by_title,
    store_views.sort_by_change_size,
    store_views.price_series,
    feed_views.feed_current_catalog,
    feed_views.run_summary,
    reports.column_widths,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_for_any_shuffle_width(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(sorted(map(repr, job(spark, odd).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_rows_at_latest_keeps_a_hot_group_of_copies(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shelfwatch.operators.ordering import rows_at_latest

    hot = spark.range(6000).select(F.lit("hot").alias("k"), F.lit(9).alias("t"), F.lit(1.0).alias("v"))
    older = spark.range(500).select(F.lit("hot").alias("k"), (F.col("id") % 9).cast("int").alias("t"), F.lit(2.0).alias("v"))
    others = spark.range(3000).select((F.col("id") % 300).cast("string").alias("k"), (F.col("id") % 7).cast("int").alias("t"),
                                      F.col("id").cast("double").alias("v"))
    df = hot.unionByName(older).unionByName(others).repartition(8)
    got = rows_at_latest(df, ["k"], "t").select("k", "t", "v")
    w = Window.partitionBy("k").orderBy(F.desc("t"))
    want = df.withColumn("r", F.rank().over(w)).where("r = 1").drop("r")
    assert got.where("k = 'hot'").count() == 6000
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
