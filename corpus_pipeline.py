"""Turn raw documents into a training mix: quality rules, line dedup, near-dedup, decontamination, mixing.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and
returns documents for the next; ``run`` writes every step's result to the
shared scratch folder and reads it back, so a lost executor costs no more than
the step at work. All steps but the last return the columns of ``docs``, whatever
their names; the last adds ``copy``. Null and empty texts have no words, so the
quality rules drop them, and repeated rows end up as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import boilerplate, decontamination, mixing, near_duplicates, quality
from shelfwatch.session import scratch_path


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` brought up to date if it is one of them."""
    counted = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else docs
    return counted.select(*[F.col(f"`{c}`") for c in columns])


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut each source's boilerplate lines out of its texts."""
    return _with_length(boilerplate.drop_boilerplate(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), name="_found_leaks")
    return found.where(F.size("_found_leaks") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        result = stage(spark, docs, folder)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
