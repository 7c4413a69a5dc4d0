"""Small hand-built inputs with known answers.

The three runs below are made up for the tests: all on 2024-01-15 UTC, at
00:00:00, 06:00:59.5 and 12:00:00, with NULL links.
"""

from __future__ import annotations

import datetime as dt

from shelfwatch.schemas import BOOK_SNAPSHOTS

RUN1 = dt.datetime(2024, 1, 15, 0, 0, 0)
RUN2 = dt.datetime(2024, 1, 15, 6, 0, 59, 500000)
RUN3 = dt.datetime(2024, 1, 15, 12, 0, 0)
RUN4 = dt.datetime(2024, 1, 15, 18, 0, 0)
LANDED = dt.datetime(2024, 1, 16)

THREE_RUNS = [
    (RUN1, 1, "Alpha", 10.00, "In stock", 3),
    (RUN1, 2, "Beta", 20.00, "In stock", 5),
    (RUN1, 3, "alpha", 30.00, "In stock", 1),
    (RUN1, 4, "Émile", 5.00, "Unknown", 0),
    (RUN2, 1, "Alpha", 12.50, "In stock", 4),
    (RUN2, 2, "Beta", 25.00, "In stock", 5),
    (RUN2, 3, "alpha", 25.00, "Out of stock", 1),
    (RUN2, 4, "", 9.00, "In stock", 2),
    (RUN3, 1, "Alpha", 14.00, "In stock", 4),
    (RUN3, 2, "Beta", 25.00, "In stock", 5),
    (RUN3, 3, "Zeta", 5.00, None, 2),
]

TIE_RUN = [(RUN4, 1, "Alpha", 14.00, "In stock", 4), (RUN4, 2, "Alpha", 16.00, "In stock", 4)]
BAD_RUN = [(RUN4, 1, "Beta", 1.00, "In stock", 5), (RUN4, 2, "Omega", None, "In stock", 1)]
UNTITLED_RUN = [(RUN4, 1, None, None, "In stock", 1)]


def feed(spark, rows):
    full = [(t, s, title, price, avail, rating, None, LANDED) for (t, s, title, price, avail, rating) in rows]
    return spark.createDataFrame(full, BOOK_SNAPSHOTS)
