"""Prices: two-decimal rounding and pound text.

Reports round a price to two decimals on its exact binary value with ties to
even, as Python's ``round(x, 2)`` and ``'%.2f'`` do: 2.675 is stored as
2.67499999... and gives 2.67, while 0.125 is exact and gives 0.12. Spark's
``round`` and ``bround`` first turn the double into its shortest decimal
string and so give 2.68; ``format_number`` with a ``0.00`` pattern rounds the
binary value and matches, and it adds no grouping separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions._col import as_col

POUND = "£"
MISSING = "N/D"


def two_decimals_text(x) -> Column:
    """Price as text with exactly two decimals and no grouping; NULL stays NULL."""
    return F.call_function("format_number", as_col(x).cast("double"), F.lit("0.00"))


def round_price(x) -> Column:
    """The double nearest to ``x`` rounded to two decimals (half to even on the binary value)."""
    return two_decimals_text(x).try_cast("double")


def format_money(x) -> Column:
    """``£12.50``, or ``N/D`` when there is no price."""
    return F.coalesce(F.concat(F.lit(POUND), two_decimals_text(x)), F.lit(MISSING))


def price_difference(new, previous) -> Column:
    """Signed, unrounded difference ``new - previous``."""
    return as_col(new) - as_col(previous)
