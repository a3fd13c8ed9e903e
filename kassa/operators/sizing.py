"""Broadcast only what is proven small.

A broadcast hint is attached only after counting the rows of a side whose size is
expected to be bounded (dimension tables, per-pair rates, per-partition offsets).
When the count exceeds the bound the side is left to the planner, which shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
