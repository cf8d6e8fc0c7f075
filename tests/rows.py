"""Small hand-made payment tables for edge cases. All values are made up for the tests."""

from __future__ import annotations

from paysight.schema import COLUMN_NAMES, transaction_schema


def tx_frame(spark, rows: list[dict]):
    """A payment table from partial rows; missing columns are NULL."""
    full = [tuple(r.get(c) for c in COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(full, transaction_schema())
