"""Instants: parsing the store's ISO-8601 text and writing labels.

The store keeps run stamps as ISO-8601 text in UTC, either
``2024-08-01T06:00:59+00:00`` or, with a fraction, ``...59.500000+00:00``.
Labels are written in the session time zone, which jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions._col import as_col

#: Minute label used by listings, charts and CSV files.
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
#: Day label used for "first seen" lines.
DAY_FORMAT = "yyyy-MM-dd"
#: Stamp used in export file names.
FILE_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def parse_iso_stamp(text) -> Column:
    """ISO-8601 text (with or without fraction and offset) to a timestamp; NULL if unreadable."""
    return as_col(text).try_cast("timestamp")


def iso_stamp_text(ts) -> Column:
    """Write an instant as the store does: seconds, ``.ffffff`` only when non-zero, ``+00:00``."""
    ts = as_col(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def minute_label(ts) -> Column:
    """``yyyy-MM-dd HH:mm``; seconds are cut, never rounded."""
    return F.date_format(as_col(ts), MINUTE_FORMAT)


def day_label(ts) -> Column:
    return F.date_format(as_col(ts), DAY_FORMAT)


def file_stamp(ts) -> Column:
    return F.date_format(as_col(ts), FILE_STAMP_FORMAT)


def text_minute_label(text) -> Column:
    """Minute label cut from stored ISO text: its first 16 characters with ``T`` as a space."""
    return F.replace(F.substring(as_col(text), 1, 16), F.lit("T"), F.lit(" "))


def truncate_to_minute(ts) -> Column:
    return F.date_trunc("minute", as_col(ts))
