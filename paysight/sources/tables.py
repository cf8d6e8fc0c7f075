"""Reading the stored tables of a data folder.

A data folder holds one Parquet data set per table, named ``<table>.parquet``. Reads are
lazy: Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.schema import conform

TRANSACTIONS = "card_transactions"
PAYMENT_FEED = "payment_feed"
SQL_REQUESTS = "sql_requests"
MODEL_SCORES = "model_scores"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment table with its 23 declared columns and types, in table order."""
    return conform(read_table(spark, data_dir, TRANSACTIONS))
