"""Stored tables that are replaced as a whole: numbered versions with a commit marker.

A table (or a set of tables refreshed together) lives in a folder of versions
``v=000001``, ``v=000002``, ... . A version is written completely, then marked with a
``_COMMITTED`` file; readers use the newest marked version. Replacing a table is therefore
all-or-nothing, also for a table that is read while its next version is computed, and a
run that stops half-way leaves the previous version current. File-system calls go
through Hadoop's ``FileSystem``, so the same code works on local disks, HDFS or object
stores.

Single outputs and appends are written in full under a hidden name and then renamed, so
they too appear as a whole or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _write_whole(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet under a name that readers skip, then give it the name ``path`` in one step.

    A write that stops at any point leaves nothing at ``path``. This relies on a file system that
    renames folders in one step, as HDFS and local disks do.
    """
    parent, _, name = path.rpartition("/")
    hidden = f"{parent}/_{name.replace('=', '-')}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(hidden)
    fs, source = _fs_path(df.sparkSession, hidden)
    if exists(df.sparkSession, path) or not fs.rename(source, _fs_path(df.sparkSession, path)[1]):
        raise FileExistsError(f"{path} can't be written: it exists, or {hidden} can't be renamed")


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet to ``path`` unless it is already there.

    Makes a step idempotent when it is repeated (a replayed micro-batch, a restarted job)
    without ever deleting anything: what is at ``path`` is always complete.
    """
    path = path.rstrip("/")
    if not exists(df.sparkSession, path):
        _write_whole(df, path, partition_by)


def append_rows(df: DataFrame, target: str) -> None:
    """Add all rows of ``df`` to the table in ``target``, or none if the write stops before its end."""
    _write_whole(df, f"{target.rstrip('/')}/rows-{uuid.uuid4().hex}")


def read_rows(spark: SparkSession, target: str) -> DataFrame:
    """The table in ``target``: all appends, and files that lie in the folder itself."""
    return spark.read.option("recursiveFileLookup", True).parquet(target)


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_dir(self, n: int) -> str:
        return f"{self.root}/v={n:06d}"

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if self._fs.exists(self._Path(f"{self.root}/{name}/{MARKER}")):
                    found.append(int(name[2:]))
        return sorted(found)

    def _next(self) -> int:
        root = self._Path(self.root)
        taken = [0]
        if self._fs.exists(root):
            taken += [int(s.getPath().getName()[2:]) for s in self._fs.listStatus(root)
                      if s.getPath().getName().startswith("v=")]
        return max(taken) + 1

    def current(self) -> str | None:
        versions = self.versions()
        return self._version_dir(versions[-1]) if versions else None

    def read(self, name: str) -> DataFrame:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no committed version in {self.root}")
        return self.spark.read.parquet(f"{current}/{name}")

    def commit(self, tables: dict[str, DataFrame]) -> str:
        """Write all ``tables`` into a new version and make it current in one step."""
        folder = self._version_dir(self._next())
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        self._fs.create(self._Path(f"{folder}/{MARKER}"), False).close()
        return folder
