"""Load, merge and export jobs for the stored payment table.

Each job takes an optional ``target`` folder that holds its stored payment table, so later runs
append to it, resume it or merge into it. Without one the table starts empty in a fresh run folder
of the workspace (or, for the merge, as the data folder's payment table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.schema import COLUMN_NAMES
from paysight.settings import new_run_folder
from paysight.sources import loading
from paysight.sources.csv_files import read_payment_csv
from paysight.sources.store import VersionedTables, append_rows, read_rows
from paysight.sources.tables import PAYMENT_FEED, read_table, read_transactions


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYMENT_FEED)


def validate_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record line's verdict; staging and quarantine tables are written alongside."""
    folder = new_run_folder(spark, "validate_payment_lines")
    staged, quarantined, _ = loading.stage(_feed(spark, data_dir), folder, with_status=False)
    return loading.checked_lines(staged, quarantined)


def load_payment_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rows of every fully valid reception, appended to the stored payment table."""
    folder = new_run_folder(spark, "load_payment_files")
    rows, _ = loading.load_files(_feed(spark, data_dir), folder, f"{target or folder}/payments")
    return rows


def resume_payment_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each file name loaded once, from its earliest loadable reception."""
    folder = new_run_folder(spark, "resume_payment_load")
    return loading.resume_load(_feed(spark, data_dir), folder, f"{target or folder}/payments")


def merge_payment_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The payment table with fed records upserted by payment id, stored as its next version."""
    folder = new_run_folder(spark, "merge_payment_feed")
    table = VersionedTables(spark, f"{target or folder}/payments")
    # Until a merged version exists, the stored table is the data folder's payment table.
    stored = table.read("rows") if table.current() else read_transactions(spark, data_dir)
    staged, _, _ = loading.stage(_feed(spark, data_dir), f"{folder}/feed", with_status=False)
    table.commit({"rows": loading.merge_records(stored, staged)})
    return table.read("rows").select(*COLUMN_NAMES)


def export_transactions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the payment table to the target table and return the target's rows."""
    target = f"{target or new_run_folder(spark, 'export_transactions')}/payments"
    append_rows(read_transactions(spark, data_dir), target)
    return read_rows(spark, target)


def load_payment_csv(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Append the payment records of the CSV files at ``path``; any bad record stops the whole load."""
    target = f"{target or new_run_folder(spark, 'load_payment_csv')}/payments"
    append_rows(read_payment_csv(spark, path, multi_line=True).select(*COLUMN_NAMES), target)
    return read_rows(spark, target)
