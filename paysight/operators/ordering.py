"""Deterministic ordering with an optional limit.

Every ordered report states where NULLs go and ends with tie-breakers, so equal sort keys
never make the first k rows depend on partitioning. ``orderBy`` followed by ``limit`` plans
as a per-task top-k (``TakeOrderedAndProject``): each task keeps k rows, then k rows per
task are merged, so no task sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc(name: str) -> Column:
    """Descending with NULLs last (a NULL is not a large value)."""
    return F.col(name).desc_nulls_last()


def asc(name: str) -> Column:
    """Ascending with NULLs last."""
    return F.col(name).asc_nulls_last()


def ordered(df: DataFrame, keys: list[Column], k: int | None = None) -> DataFrame:
    """``df`` sorted by ``keys`` (which should end with a unique tie-breaker), first ``k`` rows."""
    out = df.orderBy(*keys)
    return out.limit(k) if k is not None else out
