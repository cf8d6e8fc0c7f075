"""Loading received payment files into the stored payment table, and merging corrections.

Each step parses the feed once and writes it as a *staging* table (typed valid records) and a
*quarantine* table (invalid lines with their reason), two parts of one output, then decides per reception from a
small per-reception status table, so no file is ever held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.schema import COLUMN_NAMES
from paysight.settings import broadcast_if_small, store_lookup
from paysight.sources import feed as fd
from paysight.sources.store import append_rows, exists, read_rows, write_once


def stage(feed: DataFrame, folder: str, with_status: bool = True) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Parse and check every line once; write staging, quarantine and reception status.

    Returns (staged valid records, quarantined lines, reception status), read back from
    ``folder`` so that later steps never parse again. Without ``with_status`` the
    per-reception status is neither written nor returned.
    """
    spark = feed.sparkSession
    table = F.when(F.col("line_no") == 1, "headers").when(F.col("is_valid"), "staging").otherwise("quarantine")
    checked = fd.check_records(feed, include_headers=True).withColumn("table", table)
    write_once(checked, f"{folder}/lines", ["table"])
    lines = spark.read.schema(checked.schema).parquet(f"{folder}/lines")
    staged = lines.where("table = 'staging'").select("line_id", *fd.RECEPTION, "line_no", *COLUMN_NAMES)
    quarantined = lines.where("table = 'quarantine'").select("line_id", *fd.RECEPTION, "line_no", "reason")
    status = store_lookup(fd.reception_status(lines)) if with_status else None
    return staged, quarantined, status


def validate_lines(feed: DataFrame) -> DataFrame:
    """line_id, file_name, line_no, is_valid and reason for every record line."""
    return fd.check_records(feed).select("line_id", "file_name", "line_no", "is_valid", "reason")


def checked_lines(staged: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The verdict of every record line, from the tables that ``stage`` returns."""
    columns = ["line_id", "file_name", "line_no"]
    valid = staged.select(*columns, F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason"))
    return valid.unionByName(quarantined.select(*columns, F.lit(False).alias("is_valid"), "reason"))


def load_files(feed: DataFrame, folder: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Append every record of every fully valid reception to ``target``.

    A reception with any invalid record (an empty line included) loads nothing; it is
    reported with its first bad line. Returns (loaded rows, rejected receptions).
    """
    staged, _, status = stage(feed, folder)
    loadable = broadcast_if_small(fd.loadable_receptions(status).select(*fd.RECEPTION))
    rows = staged.join(loadable, fd.RECEPTION, "left_semi").select(*COLUMN_NAMES)
    append_rows(rows, target)
    rejected = status.where(F.col("first_bad_line").isNotNull())
    append_rows(rejected, f"{folder}/rejected_receptions")
    return read_rows(feed.sparkSession, target), rejected


def _loaded_names(spark: SparkSession, target: str) -> DataFrame:
    if not exists(spark, target):
        return spark.createDataFrame([], "source_file string")
    return read_rows(spark, target).select("source_file").distinct()


def resume_load(feed: DataFrame, folder: str, target: str) -> DataFrame:
    """Load each file name at most once, from its earliest loadable reception.

    ``target`` keeps the file name and reception time with every row, written in the same
    append as the rows, so a stopped load restarted any number of times skips the names
    already stored and ends with the same table. Returns the 23 columns of ``target``.
    """
    spark = feed.sparkSession
    staged, _, status = stage(feed, folder)
    done = broadcast_if_small(_loaded_names(spark, target).withColumnRenamed("source_file", "file_name"))
    pending = fd.loadable_receptions(status).join(done, "file_name", "left_anti")
    chosen = broadcast_if_small(fd.earliest_per_file(pending).select(*fd.RECEPTION))
    rows = staged.join(chosen, fd.RECEPTION, "left_semi").select(
        *COLUMN_NAMES, F.col("file_name").alias("source_file"), "received_at")
    append_rows(rows, target)
    return read_rows(spark, target).select(*COLUMN_NAMES)


def latest_records(staged: DataFrame) -> DataFrame:
    """One record per payment id among valid fed records: the latest reception, then the last line.

    A partial aggregate (``max_by``), so repeats of one id never meet in one task.
    """
    latest = F.max_by(F.struct(*COLUMN_NAMES), F.struct("received_at", "line_no"))
    return staged.where(F.col("trans_num").isNotNull()).groupBy("trans_num").agg(latest.alias("_r")).select("_r.*")


def merge_records(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert by payment id: every stored row of a fed id is replaced by that id's winner.

    Applying the merge twice with the same feed gives the same table. The winners are stored first,
    and the stored table is only shuffled where their ids are too many to send to every task.
    """
    winners = store_lookup(latest_records(staged))
    kept = stored.join(broadcast_if_small(winners.select("trans_num")), "trans_num", "left_anti")
    return kept.select(*COLUMN_NAMES).unionByName(winners.select(*COLUMN_NAMES))
