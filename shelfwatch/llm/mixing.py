"""Mix sources to target weights by repeating or thinning their documents.

Sizes are words. Sources in code-point order (null last) weigh 1, 2, 3,
repeating, and share the total size of all sources by weight. A source can
give at most ``MAX_REPEATS`` times its own size; what it can't take is shared
among the others by weight until no source is above its limit. With level L of
the shared amount per unit of weight, a source's target is
min(MAX_REPEATS * size, L * weight), and L is found from running totals over
the sources in the order in which they reach their limits.

A document is then emitted floor(rate) times, rate being its source's target
over its size, and once more with a probability of the rate's fraction. These
draws are not independent, or a few long documents could carry a source far
off its target. A source's documents are lined up by size, and the extra copies
go to places at even steps from a start that is hashed from the source; among
documents of one size, to those whose hash of id and text is lowest. So every
document has its probability, reruns draw the same copies, and a source comes
within one document of its target.

Counts by source and size decide how many documents of each size get a copy,
and counts by leading bits of the hash up to which hash they do. Nothing sorts
a source's documents in one task.

Null text has size 0. Rows with equal id and text draw alike. A source without
words has target 0 and none of its documents is emitted. ``mix`` keeps every
column of its input but ``copy``; ``plan_mix`` replaces columns that are named
like those it adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.sized import measured
from shelfwatch.session import scratch_path

WEIGHTS = [1, 2, 3]
MAX_REPEATS = 3
SEED = 11
#: Leading bits of the 53-bit draws by which documents of one source and size are counted.
CELL_BITS = 12

_WORD = r"[^\x20\x09-\x0D]+"


def _key(source: str = "source") -> Column:
    """Sorts sources by code point with null last, and joins null with null."""
    return F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source)))


def source_targets(sized: DataFrame) -> DataFrame:
    """(_key, source_size, target) of every source, from rows with ``_key`` and ``_size``.

    The windows run over one row per source, not over documents.
    """
    totals = sized.groupBy("_key").agg(F.sum("_size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    in_order = Window.partitionBy(F.lit(0)).orderBy("_key")
    position = F.row_number().over(in_order) - 1
    weighted = totals.withColumn("_weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (position % len(WEIGHTS) + 1).cast("int")))
    limit = MAX_REPEATS * F.col("source_size")
    # Sources reach their limits in this order as the level rises.
    reached = Window.partitionBy(F.lit(0)).orderBy(F.col("_limit") / F.col("_weight"), "_key")
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    )
    levels = weighted.withColumn("_limit", limit).withColumn("_level", level)
    # The first source that stays under its limit at its own level fixes the level for all.
    final = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("_weight"), F.col("_key"), F.col("_level")))).over(everything)
    return levels.withColumn("_final", final.getField("_level")).select(
        "_key",
        "source_size",
        F.least(F.col("_limit").cast("double"), F.col("_final") * F.col("_weight")).alias("target"),
    )


def _highest_draws(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(_key, _size, _highest): documents of this source and size get an extra copy if their draw isn't higher."""
    cells = sized.groupBy("_key", "_size", F.shiftright("_draw", 53 - CELL_BITS).alias("_cell")).agg(F.count("*").alias("_n"))
    by_size = Window.partitionBy("_key").orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, 0)
    classes = cells.groupBy("_key", "_size").agg(F.sum("_n").alias("_docs")).withColumn("_upto", F.sum("_docs").over(by_size))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "_key"), 11) / F.lit(float(1 << 53))
    fraction = F.col("_rate") - F.floor("_rate")
    wanted = F.floor(F.col("_upto") * fraction + start) - F.floor((F.col("_upto") - F.col("_docs")) * fraction + start)
    chosen = classes.join(targets, "_key").select("_key", "_size", wanted.alias("_wanted")).where("_wanted > 0")
    # The cell in which the last wanted document lies, and its place there.
    by_cell = Window.partitionBy("_key", "_size").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    reached = cells.withColumn("_upto", F.sum("_n").over(by_cell)).join(chosen, ["_key", "_size"])
    last = reached.withColumn("_place", F.col("_wanted") - F.col("_upto") + F.col("_n")).where("_place between 1 and _n")
    inside = sized.withColumn("_cell", F.shiftright("_draw", 53 - CELL_BITS)).join(last.select("_key", "_size", "_cell", "_place"), ["_key", "_size", "_cell"])
    place = F.row_number().over(Window.partitionBy("_key", "_size").orderBy("_draw"))
    return inside.withColumn("_at", place).where("_at = _place").select("_key", "_size", F.col("_draw").alias("_highest"))


def _planned(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_mix`` of size, source_size, target and copies."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", F.xxhash64("text")), 11)
    sized = docs.withColumns({"_key": _key(), "_size": size, "_draw": draw})
    counted = sized.select("_key", "_size", "_draw")
    path = scratch_path(docs.sparkSession, "sizes")
    counted.write.parquet(path)
    stored = docs.sparkSession.read.schema(counted.schema).parquet(path)
    rate = F.least(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0), F.lit(float(MAX_REPEATS)))
    targets = measured(source_targets(stored).withColumn("_rate", rate).withColumnsRenamed({"source_size": "_source_size", "target": "_target"}), 100_000)
    highest = measured(_highest_draws(stored, targets))
    copies = F.floor("_rate") + F.coalesce(F.col("_draw") <= F.col("_highest"), F.lit(False)).cast("long")
    plan = F.struct(F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), copies.alias("copies"))
    return sized.join(targets, "_key").join(highest, ["_key", "_size"], "left").select(*[sized[f"`{c}`"] for c in docs.columns], plan.alias("_mix"))


def plan_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix emits the row)."""
    return _planned(docs.drop("size", "source_size", "target", "copies")).select("*", "_mix.*").drop("_mix")


def mix(docs: DataFrame) -> DataFrame:
    """Every document as often as the mix takes it, with ``copy`` counting from 1."""
    planned = _planned(docs.drop("copy")).where(F.col("_mix.copies") > 0)
    return planned.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))).drop("_mix")


def mixed_sizes(spark, folder: str) -> DataFrame:
    """What the mix takes of every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
