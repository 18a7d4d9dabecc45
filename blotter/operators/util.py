"""Small shared helpers for plans: checked broadcasts and null-safe filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after counting it under ``max_rows``.

    The count is one cheap job on a dimension-sized input; past the bound the
    frame is returned as is and the join falls back to a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def keep_unless(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where the predicate is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
