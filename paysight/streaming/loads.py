"""Continuous, exactly-once-per-file-name loading of received payment files.

The lines of one reception may be split over micro-batches. Each micro-batch therefore only
stages its lines (parsed and checked once, stored durably per epoch), and receptions are decided
once they are complete. For a feed that is known to be whole (a finished file, a table) that is
at the end, so the order in which its files arrive doesn't matter: pass ``complete=True``. In a
live feed a reception counts as complete when a line with a later reception time has been seen;
lines that arrive for one already decided are reported in ``late_lines``.

Deciding takes the pending receptions in reception-time order: those with any invalid
record go to the quarantine table with their first bad line; of the loadable ones, the
earliest reception of each file name not yet stored is appended to the payment table
together with its file name and reception time. Loaded and quarantined receptions are
read back from those tables, so replaying a batch or restarting the query any number of
times never decides a reception twice, never loads a name twice, and deletes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.schema import COLUMN_NAMES
from paysight.settings import broadcast_if_small
from paysight.sources import feed as fd
from paysight.sources.store import append_rows, exists, read_rows, write_once
from paysight.streaming.sources import feed_stream, run_available

STATUS_COLUMNS = [*fd.RECEPTION, "records", "first_bad_line"]


def _decided(spark: SparkSession, folder: str) -> DataFrame:
    """Receptions already loaded or quarantined."""
    parts = []
    if exists(spark, f"{folder}/payments"):
        parts.append(read_rows(spark, f"{folder}/payments").select(
            F.col("source_file").alias("file_name"), "received_at"))
    if exists(spark, f"{folder}/quarantine"):
        parts.append(read_rows(spark, f"{folder}/quarantine").select(*fd.RECEPTION))
    if not parts:
        return spark.createDataFrame([], "file_name string, received_at timestamp_ntz")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def decide(spark: SparkSession, folder: str, before=None) -> None:
    """Decide all staged receptions that aren't decided yet, or those received before ``before``."""
    if not exists(spark, f"{folder}/lines"):
        return
    lines = spark.read.parquet(f"{folder}/lines").drop("epoch")
    if before is not None:
        lines = lines.where(F.col("received_at") < F.lit(before))
    pending = fd.reception_status(lines).join(
        broadcast_if_small(_decided(spark, folder)), fd.RECEPTION, "left_anti")
    pending = broadcast_if_small(pending.select(*STATUS_COLUMNS))
    if pending.count() == 0:
        return
    rejected = pending.where(F.col("first_bad_line").isNotNull())
    append_rows(rejected, f"{folder}/quarantine")

    target = f"{folder}/payments"
    names = pending.select("file_name").distinct()
    loaded = (
        read_rows(spark, target).select(F.col("source_file").alias("file_name"))
        .join(broadcast_if_small(names), "file_name", "left_semi").distinct()
        if exists(spark, target) else spark.createDataFrame([], "file_name string")
    )
    chosen = fd.earliest_per_file(
        fd.loadable_receptions(pending).join(broadcast_if_small(loaded), "file_name", "left_anti")
    ).select(*fd.RECEPTION)
    rows = (
        lines.where(F.col("line_no") > 1)
        .join(broadcast_if_small(chosen), fd.RECEPTION, "left_semi")
        .select(*COLUMN_NAMES, F.col("file_name").alias("source_file"), "received_at")
    )
    append_rows(rows, target)


def _newest(spark: SparkSession, folder: str):
    return spark.read.parquet(f"{folder}/lines").agg(F.max("received_at")).first()[0]


def load_stream(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                complete: bool = False) -> DataFrame:
    """Run the load over all feed files available under ``source``; returns the stored rows.

    With ``complete`` the input is known to be whole: its lines are staged as they come and
    every reception is decided at the end.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        path = f"{folder}/lines/epoch={epoch:09d}"
        if complete:
            write_once(fd.check_records(batch, include_headers=True), path)
            return
        if not exists(spark, path):
            late = batch.join(broadcast_if_small(_decided(spark, folder)), fd.RECEPTION, "left_semi")
            write_once(late, f"{folder}/late_lines/epoch={epoch:09d}")
        write_once(fd.check_records(batch, include_headers=True), path)
        decide(spark, folder, before=_newest(spark, folder))

    run_available(feed_stream(spark, source, files_per_batch), handle, f"{folder}/checkpoint")
    if complete:
        decide(spark, folder)
    target = f"{folder}/payments"
    if not exists(spark, target):
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in fd.TRANSACTION_COLUMNS))
    return read_rows(spark, target).select(*COLUMN_NAMES)
