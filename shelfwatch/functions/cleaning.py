"""Typing of raw product-card fields into observation columns.

The rules follow what the monitor has always stored:

* title: the anchor's ``title`` attribute when present, even if empty and
  without trimming, else the visible anchor text;
* price: every character other than ASCII ``0-9`` and ``.`` is dropped and the
  rest read as a decimal number, so ``-£5.00`` is 5.0 and ``12,50 €`` is 1250.0;
  a remainder without digits or with two dots does not parse;
* availability: the node text, or ``Unknown`` when the node is absent;
* rating: the first class among ``One`` .. ``Five`` (case-sensitive), else 0;
* link: the href with every ``../`` removed under the catalogue prefix, or
  ``N/D`` when the href is missing or empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions._col import as_col

#: Star-rating class words, in rating order (One = 1 ... Five = 5).
RATING_WORDS = ("One", "Two", "Three", "Four", "Five")

#: Catalogue prefix put in front of card links.
DEFAULT_LINK_PREFIX = "https://books.example.test/catalogue/"

UNKNOWN_AVAILABILITY = "Unknown"
MISSING_LINK = "N/D"

_DECIMAL_PATTERN = r"^[0-9]*\.?[0-9]*$"


def clean_title(title_attr="title_attr", anchor_text="anchor_text") -> Column:
    return F.coalesce(as_col(title_attr), as_col(anchor_text))


def price_digits(price_text="price_text") -> Column:
    """The ASCII digits and dots of a price text, in order."""
    return F.regexp_replace(as_col(price_text), r"[^0-9.]", "")


def price_parses(price_text="price_text") -> Column:
    """True when the digits-and-dots remainder is a decimal number; NULL text is NULL."""
    digits = price_digits(price_text)
    return digits.rlike(_DECIMAL_PATTERN) & digits.rlike("[0-9]")


def clean_price(price_text="price_text") -> Column:
    """Parsed price, or NULL when the text is NULL or does not parse."""
    digits = price_digits(price_text)
    return F.when(price_parses(price_text), digits.try_cast("double"))


def clean_availability(availability_text="availability_text") -> Column:
    return F.coalesce(as_col(availability_text), F.lit(UNKNOWN_AVAILABILITY))


def clean_rating(rating_classes="rating_classes") -> Column:
    """Rating 1-5 from the first class word found in the list, else 0."""
    words = F.array(*[F.lit(w) for w in RATING_WORDS])
    positions = F.transform(as_col(rating_classes), lambda c: F.array_position(words, c).cast("int"))
    found = F.filter(positions, lambda p: p > 0)
    return F.coalesce(F.get(found, 0), F.lit(0))


def clean_link(href="href", prefix: str = DEFAULT_LINK_PREFIX) -> Column:
    h = as_col(href)
    return F.when(F.length(h) > 0, F.concat(F.lit(prefix), F.replace(h, F.lit("../"), F.lit("")))).otherwise(
        F.lit(MISSING_LINK)
    )


def is_titled(title="title") -> Column:
    """A title is usable when it is not NULL and not empty; whitespace-only counts."""
    return F.coalesce(F.length(as_col(title)) > 0, F.lit(False))
