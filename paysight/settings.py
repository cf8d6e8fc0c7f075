"""Job settings read from the Spark session: the storage folder and the run date.

Jobs that store tables (splits, models, dashboards, loaded payments) write below a
*workspace* folder. It is taken, in this order, from the session setting
``spark.paysight.workspace`` (set with ``--conf`` like any Spark setting), or a
``paysight`` folder inside the cluster's shared ``spark.checkpoint.dir``. Only a local-mode session with neither set gets a fresh
temporary folder, which is also made its checkpoint folder; on a cluster that case is
an error, because a machine-local folder is not visible to executors.

Reports by holder age depend on the run date. It is the ``as_of`` argument when given,
else the session setting ``spark.paysight.as_of``, else the environment variable
``PAYSIGHT_AS_OF``, else the current date.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.paysight.workspace"
AS_OF_CONF = "spark.paysight.as_of"
AS_OF_ENV = "PAYSIGHT_AS_OF"

# Stored (compressed) size up to which a derived lookup table is broadcast to every task.
BROADCAST_BYTE_LIMIT = 16 << 20


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, created under a local temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysight-checkpoint-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables that jobs store."""
    configured = _conf(spark, WORKSPACE_CONF)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/paysight"
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, empty folder for one run of ``job`` inside the workspace."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def as_of_date(spark: SparkSession | None, as_of: str | dt.date | None = None) -> Column:
    """The run date as a DATE column, following the order described above."""
    value = as_of
    if value is None and spark is not None:
        value = _conf(spark, AS_OF_CONF)
    if value is None:
        value = os.environ.get(AS_OF_ENV) or None
    if value is None:
        return F.current_date()
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("date")


def store_lookup(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh run folder and read back.

    Later steps then read the small result instead of computing it again. Nothing is cached, so
    the next call sees the data as it is by then.
    """
    path = new_run_folder(df.sparkSession, "lookups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored_bytes(df: DataFrame) -> int:
    jvm, total = df.sparkSession.sparkContext._jvm, 0
    for file in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(file)
        fs = path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
        total += fs.getFileStatus(path).getLen()
    return total


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast a derived lookup table only after checking its stored size.

    Beyond ``max_bytes`` it is returned as is and joins on it shuffle both sides, with adaptive
    execution splitting skewed partitions.
    """
    return sized_broadcast(df, max_bytes)[0]


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, int]:
    """``broadcast_if_small`` that also returns the table's row count."""
    df = store_lookup(df)
    return (F.broadcast(df) if _stored_bytes(df) <= max_bytes else df), df.count()
