"""Joining with small reference tables behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables (activity codes and the like) up to this many rows are
# broadcast; larger ones fall back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def join_reference(df: DataFrame, reference: DataFrame, on, how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``reference`` to ``df``, broadcasting it only when it is proven small.

    The check counts at most ``limit + 1`` rows of the reference table, so it
    stays cheap even when the table turns out large.
    """
    small = reference.limit(limit + 1).count() <= limit
    return df.join(F.broadcast(reference) if small else reference, on, how)
