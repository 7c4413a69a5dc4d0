"""Report and export jobs over the stored catalogue.

Exports write in parallel: rows are range-partitioned and sorted in report
order, so the output folder holds ordered part files (part 0 first), each a
complete file. Every export refuses an empty catalogue before writing
anything, and returns what it wrote, read back, with a 1-based ``position``
in report order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.display import (
    CHANGES_CUT,
    EXTREMES_CUT,
    LISTING_CUT,
    LOG_CUT,
    PAGE_TITLE_CUT,
    truncate_title as truncate_col,
)
from shelfwatch.functions.money import round_price
from shelfwatch.functions.timefmt import day_label, file_stamp, minute_label, truncate_to_minute
from shelfwatch.operators import reports as ops
from shelfwatch.operators import store
from shelfwatch.operators.ordering import with_position
from shelfwatch.plans.store_views import _history, store_catalog
from shelfwatch.session import apply_session_conf, scratch_path
from shelfwatch.sources import read_book_store

#: CSV layout of the catalogue export: UTF-8 with a byte-order mark, CRLF line
#: ends, quotes doubled, NULL and empty values written as nothing.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
BOM = "﻿"


class EmptyCatalogError(ValueError):
    """The store has no catalogue rows to export."""


def require_rows(df: DataFrame) -> None:
    if df.isEmpty():
        raise EmptyCatalogError("the catalogue is empty; run an ingest first")


def catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue projected to the report columns."""
    return ops.catalog_report(store_catalog(spark, folder))


def column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Display widths of the catalogue report's columns."""
    return ops.column_widths(ops.catalog_report(store_catalog(spark, folder)).drop("entry_id"))


def history_column_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Display widths of the history report's columns; an empty catalogue is an error, as in the report."""
    catalog = store_catalog(spark, folder)
    require_rows(catalog)
    rows = ops.history_report(store.full_history(catalog, _history(spark, folder)))
    return ops.column_widths(rows, ops.HISTORY_HEADERS, ops.HISTORY_WIDTH_FLOORS)


def time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored snapshot: minute label, day label and file-name stamp of its time."""
    h = _history(spark, folder)
    return h.select(
        "entry_id",
        minute_label("observed_at").alias("minute_label"),
        day_label("observed_at").alias("day_label"),
        file_stamp("observed_at").alias("file_stamp"),
    )


def truncate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored book, its title cut for each place it is shown.

    ``t35``, ``t50`` and ``t60`` are the dashboard cells (extremes, listing,
    change panel), with an ellipsis when cut; ``t40`` (page title) and ``t45``
    (run log) are plain cuts. Lengths count code points.
    """
    apply_session_conf(spark)
    b = read_book_store(spark, folder)
    return b.select(
        "book_id",
        truncate_col("title", EXTREMES_CUT).alias("t35"),
        truncate_col("title", LISTING_CUT).alias("t50"),
        truncate_col("title", CHANGES_CUT).alias("t60"),
        truncate_col("title", PAGE_TITLE_CUT, ellipsis=False).alias("t40"),
        truncate_col("title", LOG_CUT, ellipsis=False).alias("t45"),
    )


def _positions_from_files(df: DataFrame) -> DataFrame:
    """Number rows read back from ordered part files: file name order, then row order in a file."""
    tagged = df.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    return with_position(tagged, [F.col("_file"), F.col("_row")]).drop("_file", "_row")


def write_catalog_csv(catalog: DataFrame, out_dir: str) -> None:
    """Write the catalogue CSV in title order (binary), ties by entry id."""
    require_rows(catalog)
    rows = ops.catalog_csv_rows(catalog).orderBy("title", "entry_id").drop("title", "entry_id")
    rows = rows.withColumnRenamed(ops.CATALOG_HEADERS[0], BOM + ops.CATALOG_HEADERS[0])
    rows.write.options(**CSV_OPTIONS).mode("errorifexists").csv(out_dir)


def read_catalog_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """The catalogue CSV read back: position, titulo, precio, rating, disponibilidad, actualizado."""
    schema = "titulo string, precio string, rating int, disponibilidad string, actualizado string"
    raw = (
        spark.read.schema(schema)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"})
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .csv(out_dir)
    )
    numbered = _positions_from_files(raw)
    return numbered.select(
        "position", "titulo", "precio", "rating",
        F.coalesce("disponibilidad", F.lit("")).alias("disponibilidad"), "actualizado",
    )


def export_catalog_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue CSV and return it read back."""
    out_dir = out_dir or scratch_path(spark, "catalog_csv")
    write_catalog_csv(store_catalog(spark, folder), out_dir)
    return read_catalog_csv(spark, out_dir)


def export_catalog_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue as a typed table in title order and return it read back."""
    catalog = store_catalog(spark, folder)
    require_rows(catalog)
    out_dir = out_dir or scratch_path(spark, "catalog_report")
    report = with_position(
        catalog.select(
            "entry_id",
            "title",
            round_price("current_price").alias("price"),
            "rating",
            "availability",
            truncate_to_minute("last_updated").alias("last_updated"),
        ),
        [F.col("title"), F.col("entry_id")],
    )
    report.orderBy("position").drop("entry_id").write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("position", "title", "price", "rating", "availability", "last_updated")


def export_history_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every snapshot of every catalogue row, by title then time, and return it read back."""
    catalog = store_catalog(spark, folder)
    require_rows(catalog)
    history = _history(spark, folder)
    rows = store.full_history(catalog, history).select(
        "title",
        "catalog_entry_id",
        F.col("observed_at").alias("_t"),
        "entry_id",
        round_price("price").alias("price"),
        "availability",
        minute_label("observed_at").alias("observed_at"),
    )
    report = with_position(rows, [F.col("title"), F.col("catalog_entry_id"), F.col("_t"), F.col("entry_id")])
    out_dir = out_dir or scratch_path(spark, "history_report")
    report.orderBy("position").select("position", "title", "price", "availability", "observed_at").write.mode(
        "errorifexists"
    ).parquet(out_dir)
    return spark.read.parquet(out_dir)
