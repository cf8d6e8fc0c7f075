"""Dashboard refreshes and the whole analysis and exploration jobs.

A dashboard page is a set of tables replaced together: all of them are computed from one
pass over the payment table, written into a new version and made current at once
(see ``paysight.sources.store``), so a viewer never sees headline figures from one
refresh next to a chart from another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paysight.operators import cards, distribution, reports
from paysight.settings import as_of_date, new_run_folder, workspace
from paysight.sources import loading
from paysight.sources.store import VersionedTables
from paysight.sources.tables import PAYMENT_FEED, read_table, read_transactions


def refresh_overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the overview page; returns its headline row."""
    page = VersionedTables(spark, f"{workspace(spark)}/dashboards/overview")
    page.commit(reports.overview_page(read_transactions(spark, data_dir)))
    return page.read("headline")


def refresh_deep_dive_dashboard(
    spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Refresh the deep-dive page; returns its amount statistics by label."""
    page = VersionedTables(spark, f"{workspace(spark)}/dashboards/deep_dive")
    page.commit(reports.deep_dive_page(read_transactions(spark, data_dir), as_of_date(spark, as_of)))
    return page.read("amount_stats_by_label")


def _summary(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """One row per stored table of a run: its name and row count (read from Parquet)."""
    counts = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in names]
    return spark.createDataFrame(counts, "table string, rows long")


def run_fraud_sql_analysis(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Load the received payment files, check the counts and store every fraud report.

    The reports cover the data folder's payment table and the payments of all fully valid received
    files, which the run stores. The files of the table are listed once, so all reports agree when
    files are added meanwhile. Returns each stored table with its row count.
    """
    folder = new_run_folder(spark, "run_fraud_sql_analysis")
    loaded, _ = loading.load_files(read_table(spark, data_dir, PAYMENT_FEED), f"{folder}/load", f"{folder}/payments")
    tx = read_transactions(spark, data_dir).unionByName(loaded)
    day = as_of_date(spark, as_of)
    tables = {
        "check_loaded_counts": reports.check_loaded_counts(tx),
        "fraud_payments": reports.fraud_payments(tx),
        "fraud_rate_by_category": reports.fraud_rate_by_category(tx),
        "fraud_rate_by_age_group": reports.fraud_rate_by_age_group(tx, day),
        "location_diff_by_label": reports.location_diff_by_label(tx),
        "distance_by_label": reports.distance_by_label(tx),
        "volume_by_hour": reports.volume_by_hour(tx),
        "fraud_count_by_hour": reports.fraud_count_by_hour(tx),
        "fraud_rate_by_hour": reports.fraud_rate_by_hour(tx),
        "top_cards": cards.top_cards(tx),
        "card_activity_rank": cards.card_activity_rank(tx),
        "card_history": cards.card_history(tx, cards.busiest_card(tx).first()["cc_num"]),
        "previous_amounts": cards.previous_amounts(tx),
        "spending_spikes": cards.spending_spikes(tx),
        "amount_stats_by_label": reports.amount_stats_by_label(tx),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return _summary(spark, folder, list(tables))


def explore_fraud_patterns(spark: SparkSession, data_dir: str, cap: float = 2000) -> DataFrame:
    """Exploration: the projected rows, hourly and category rate series and box-plot figures.

    The projection is written once and every figure is computed from it. Returns each
    stored table with its row count.
    """
    folder = new_run_folder(spark, "explore_fraud_patterns")
    reports.exploration_rows(read_transactions(spark, data_dir)).write.parquet(f"{folder}/exploration_rows")
    rows = spark.read.parquet(f"{folder}/exploration_rows")
    tables = {
        "hourly_rate_series": reports.rate_series(rows, "hour_of_day").orderBy("hour_of_day"),
        "category_rate_series": reports.category_rate_series(rows),
        "amount_box_stats": distribution.amount_box_stats(rows, cap),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return _summary(spark, folder, ["exploration_rows", *tables])
