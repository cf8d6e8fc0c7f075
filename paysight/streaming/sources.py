"""Streaming reads of the stored tables and a durable snapshot sink.

Streams read Parquet files as they arrive in a folder (or match a glob), with the fixed
schema, a bounded amount of data per micro-batch, and progress kept in a checkpoint
folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.schema import transaction_schema
from paysight.sources.store import write_once

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the stored table ``name`` of a data folder."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


# Amount of new files that one micro-batch takes when no number of files is given.
BATCH_BYTES = 16 << 30


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def payment_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments arriving as Parquet files under ``source`` (a folder or a glob)."""
    return _stream(spark, source, transaction_schema(), files_per_batch)


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Received feed lines arriving as Parquet files under ``source``."""
    return _stream(spark, source, FEED_SCHEMA, files_per_batch)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handle(batch, epoch)``, then stop.

    ``handle`` must be idempotent per epoch: after a failure Spark replays the last epoch
    (``paysight.sources.store.write_once`` makes a write idempotent).
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_snapshot(folder: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that stores each epoch's complete result as ``folder/epoch=<n>``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        write_once(batch, f"{folder}/epoch={epoch:09d}")

    return handle


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete snapshot written by ``write_snapshot``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(
        s.getPath().getName() for s in fs.listStatus(path)
        if s.getPath().getName().startswith("epoch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{s.getPath().getName()}/_SUCCESS"))
    )
    if not done:
        raise FileNotFoundError(f"no snapshot in {folder}")
    return spark.read.parquet(f"{folder}/{done[-1]}")

