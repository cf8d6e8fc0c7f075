"""Row numbers over a whole table, without one task that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.components import stored

# ``monotonically_increasing_id`` holds the partition above this many bits and the row below.
ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column], name: str, folder: str) -> DataFrame:
    """``rows`` with their position in ``order``, from 1, as column ``name``.

    The rows are sorted in ranges, one per task, and stored below ``folder``; each range then
    starts where those before it end. Rows that tie in ``order`` get different numbers. An
    empty table stays empty.
    """
    ranges = stored(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), f"{folder}/{name}")
    part, row = F.shiftright(name, ROW_BITS), F.col(name).bitwiseAND((1 << ROW_BITS) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (  # one row per range
        ranges.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    return (
        ranges.join(F.broadcast(starts), part == F.col("part"))
        .select(*rows.columns, (F.col("start") + row + 1).alias(name))
    )
