"""Running fraud reports over streamed payments.

Each is a streaming aggregation in complete mode: its state is one row per group (per
hour of day, per category, per calendar hour), not per payment. No watermark is set,
because late payments, even months late, must still count in their group; the state of
the calendar-hour counts therefore grows by one row per hour of payment time. Every
micro-batch stores the full result as a snapshot; the newest snapshot is the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions import time as t
from paysight.functions.rates import fraud_count, rate_pct
from paysight.schema import TIME
from paysight.streaming.sources import latest_snapshot, run_available, write_snapshot


def _rates(stream: DataFrame, *keys: Column) -> DataFrame:
    grouped = stream.groupBy(*keys) if keys else stream.groupBy()
    agg = grouped.agg(F.count(F.lit(1)).alias("total"), fraud_count().alias("fraud_count"))
    names = [k for k in agg.columns if k not in ("total", "fraud_count")]
    return agg.select(*names, "total", "fraud_count", rate_pct("fraud_count", "total").alias("fraud_rate_pct"))


def fraud_kpis(stream: DataFrame) -> DataFrame:
    """Running total, fraud count and fraud rate."""
    return _rates(stream)


def hourly_fraud_rate(stream: DataFrame) -> DataFrame:
    """Running fraud rate per hour of day (a NULL time is its own group)."""
    return _rates(stream, t.hour_of_day().alias("hour_of_day"))


def category_fraud_rate(stream: DataFrame) -> DataFrame:
    """Running fraud rate per exact category text."""
    return _rates(stream, F.col("category"))


def hour_start(ts: str = TIME) -> Column:
    """The calendar hour of a wall-clock time, built from its fields (no zone involved)."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_window_counts(stream: DataFrame) -> DataFrame:
    """Payments and fraud payments per calendar hour; NULL times left out."""
    return (
        stream.where(F.col(TIME).isNotNull())
        .groupBy(hour_start().alias("window_start"))
        .agg(F.count(F.lit(1)).alias("total"), fraud_count().alias("fraud_count"))
    )


def run_report(spark: SparkSession, report: DataFrame, folder: str) -> DataFrame:
    """Run a streaming report over all available input and return its latest snapshot."""
    run_available(report, write_snapshot(f"{folder}/snapshots"), f"{folder}/checkpoint", "complete")
    return latest_snapshot(spark, f"{folder}/snapshots")
