"""Join a derived table whose size is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint_dir

#: Rows up to which a checkpointed side is broadcast; rows are a few dozen bytes.
BROADCAST_ROWS = 200_000


def measured(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` and mark it for broadcast only if it has at most ``max_rows`` rows.

    Beyond that it is joined by a shuffle, which adaptive execution splits when
    a key is skewed. The checkpoint is in the shared folder, so the count and
    the join see the same rows and nothing is recomputed when an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= max_rows else stored
