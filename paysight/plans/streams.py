"""Streaming jobs over a data folder: its payment table or feed is read as a stream of files.

Each job runs its query over everything available (``availableNow``), with its checkpoint
and outputs in ``target``, and returns the final result. A later run with the same ``target`` goes
on where the last one stopped; without one a fresh run folder of the workspace is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.settings import new_run_folder
from paysight.sources.tables import PAYMENT_FEED, TRANSACTIONS
from paysight.streaming import loads, reports, spikes
from paysight.streaming.sources import payment_stream, table_glob


def _report(spark: SparkSession, data_dir: str, job: str, build, target: str | None) -> DataFrame:
    stream = payment_stream(spark, table_glob(data_dir, TRANSACTIONS))
    return reports.run_report(spark, build(stream), target or new_run_folder(spark, job))


def stream_fraud_kpis(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Headline figures kept up to date as payment files stream in."""
    return _report(spark, data_dir, "stream_fraud_kpis", reports.fraud_kpis, target)


def stream_hourly_fraud_rate(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fraud rate per hour of day kept up to date as payment files stream in."""
    return _report(spark, data_dir, "stream_hourly_fraud_rate", reports.hourly_fraud_rate, target)


def stream_category_fraud_rate(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fraud rate per category kept up to date as payment files stream in."""
    return _report(spark, data_dir, "stream_category_fraud_rate", reports.category_fraud_rate, target)


def stream_hourly_window_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Payments and fraud per calendar hour, late payments counted in their own hour."""
    return _report(spark, data_dir, "stream_hourly_window_counts", reports.hourly_window_counts, target)


def stream_payment_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Received payment files loaded as they arrive, once per file name, surviving restarts."""
    folder = target or new_run_folder(spark, "stream_payment_load")
    # The data folder's feed table is finished, so all receptions are decided at the end.
    return loads.load_stream(spark, table_glob(data_dir, PAYMENT_FEED), folder, complete=True)


def stream_spending_spikes(spark: SparkSession, data_dir: str, factor: float = 5, target: str | None = None) -> DataFrame:
    """All spending spikes kept current as payments stream in, late payments in time order."""
    folder = target or new_run_folder(spark, "stream_spending_spikes")
    return spikes.spike_stream(spark, table_glob(data_dir, TRANSACTIONS), folder, factor)
