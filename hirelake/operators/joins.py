"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Hint a broadcast when the side is known to hold at most ``max_rows``
    rows; beyond that the planner keeps a shuffled join, with AQE handling
    skewed keys."""
    return F.broadcast(df) if n_rows <= max_rows else df
