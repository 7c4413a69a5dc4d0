"""Report projections of the current catalogue and its history.

Column names of the reports are Spanish, as the monitor's users know them:
``titulo``, ``precio``, ``rating``, ``disponibilidad`` and
``ultima_actualizacion``; file headers are ``Título``, ``Precio (£)``,
``Rating``, ``Disponibilidad`` and ``Última actualización``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shelfwatch.functions.money import round_price, two_decimals_text
from shelfwatch.functions.timefmt import minute_label, text_minute_label

#: Report file headers, in column order.
CATALOG_HEADERS = ("Título", "Precio (£)", "Rating", "Disponibilidad", "Última actualización")
HISTORY_HEADERS = ("Título", "Precio (£)", "Disponibilidad", "Fecha (UTC)")
#: Minimum display widths of the report columns, in column order.
CATALOG_WIDTH_FLOORS = (35, 12, 8, 15, 20)
HISTORY_WIDTH_FLOORS = (35, 12, 15, 20)
#: Widest a report column is ever shown.
MAX_WIDTH = 60


def catalog_report(catalog: DataFrame) -> DataFrame:
    """entry_id, titulo, precio (two-decimal double), rating, disponibilidad, ultima_actualizacion (text)."""
    return catalog.select(
        "entry_id",
        F.col("title").alias("titulo"),
        round_price("current_price").alias("precio"),
        "rating",
        F.col("availability").alias("disponibilidad"),
        text_minute_label("last_updated_text").alias("ultima_actualizacion"),
    )


def history_report(history: DataFrame) -> DataFrame:
    """titulo, precio (two-decimal double), disponibilidad, fecha (text) of every snapshot in a full history."""
    return history.select(
        F.col("title").alias("titulo"),
        round_price("price").alias("precio"),
        F.col("availability").alias("disponibilidad"),
        text_minute_label("observed_text").alias("fecha"),
    )


def _shown_length(report: DataFrame, name: str) -> Column:
    """Length of a cell as shown; NULL for cells that don't count (NULL, empty text, zero)."""
    kind = report.schema[name].dataType
    if isinstance(kind, StringType):
        return F.when(F.length(name) > 0, F.length(name))
    shown = F.call_function("format_number", name, F.lit("0.0################")) if isinstance(kind, DoubleType) else F.col(name).cast("string")
    return F.when(F.col(name) != 0, F.length(shown))


def column_widths(report: DataFrame, headers: tuple[str, ...] = CATALOG_HEADERS, floors: tuple[int, ...] = CATALOG_WIDTH_FLOORS) -> DataFrame:
    """Display width per report column: min(max(floor, longest text) + 2, 60).

    The longest text counts the header and every cell, skipping NULLs, empty
    texts and zero numbers; numbers are measured in their shortest decimal
    form. ``headers`` name the report's columns in order. One aggregation pass
    over the report, then one row per column.
    """
    longest = report.agg(*[F.max(_shown_length(report, name)).alias(f"c{i}") for i, name in enumerate(report.columns)])
    rows = F.array(*[
        F.struct(
            F.lit(header).alias("header"),
            F.least(
                F.greatest(F.lit(floor), F.lit(len(header)), F.coalesce(F.col(f"c{i}"), F.lit(0))) + F.lit(2),
                F.lit(MAX_WIDTH),
            ).cast("int").alias("width"),
        )
        for i, (header, floor) in enumerate(zip(headers, floors, strict=True))
    ])
    return longest.select(F.inline(rows))


def catalog_csv_rows(catalog: DataFrame) -> DataFrame:
    """Catalogue rows as the CSV file shows them (all text but the rating)."""
    return catalog.select(
        "title",
        "entry_id",
        F.col("title").alias(CATALOG_HEADERS[0]),
        two_decimals_text("current_price").alias(CATALOG_HEADERS[1]),
        F.col("rating").alias(CATALOG_HEADERS[2]),
        F.col("availability").alias(CATALOG_HEADERS[3]),
        minute_label("last_updated").alias(CATALOG_HEADERS[4]),
    )
