"""CSV records of files of any size, each file read by many tasks.

A quoted field can hold line breaks, so a task that starts in the middle of a file can't tell
whether its first line begins a record. It can count quotes, though: a line begins a record if the
number of quotes before it is even. Every task counts the quotes of its byte range, the ranges'
counts are summed in file order, and only lines that belong to a record of several lines are then
put together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.settings import broadcast_if_small

# Far above the longest valid record. A longer one has a quote that is never closed.
MAX_RECORD_CHARS = 100_000

_LINES = "file string, block long, line long, inside boolean, odd boolean, text string"


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in reading order, with their number in the byte range and the parity of quotes before them."""
    at, line, quotes = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, blocks = batch.column("file"), batch.column("block").to_numpy()
        counts = pc.count_substring(batch.column("text"), '"').to_numpy(zero_copy_only=False).astype(np.int64)
        other = (np.diff(files.dictionary_encode().indices.to_numpy()) != 0) | (np.diff(blocks) != 0)
        starts = [0, *(np.flatnonzero(other) + 1), len(files)]
        numbers, before = np.zeros(len(files), np.int64), np.zeros(len(files), np.int64)
        for a, b in zip(starts[:-1], starts[1:]):
            if at != (here := (files[a].as_py(), int(blocks[a]))):
                at, line, quotes = here, 0, 0
            total = np.cumsum(counts[a:b])
            numbers[a:b] = line + np.arange(b - a)
            before[a:b] = quotes + total - counts[a:b]
            line, quotes = line + b - a, quotes + int(total[-1])
        yield pa.RecordBatch.from_arrays(
            [files, batch.column("block"), pa.array(numbers), pa.array(before % 2 == 1), pa.array(counts % 2 == 1),
             batch.column("text")],
            ["file", "block", "line", "inside", "odd", "text"],
        )


def read_csv_records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The text of every record in the CSV files at ``path`` as ``record``, headers and blank lines left out.

    The first record of each file is its header. Line breaks inside quotes stay as they are, and a
    carriage return that ends a record is removed. A quote that is never closed raises
    ``ValueError``. The lines are stored below ``folder`` first, so that all steps see the same
    byte ranges.
    """
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text")
    )
    read.mapInArrow(_counted, _LINES).write.parquet(f"{folder}/lines")
    lines = spark.read.schema(_LINES).parquet(f"{folder}/lines")

    # One row per byte range: whether it starts inside quotes.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.count_if("odd").alias("n"))
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) % 2 == 1).alias("open"))
    lines = lines.join(broadcast_if_small(blocks), ["file", "block"]).withColumn("inside", F.col("inside") != F.col("open"))

    header = (F.col("start.block") == 0) & (F.col("start.line") == 0)
    place = F.struct("block", "line")
    single = lines.where("NOT inside AND NOT odd").select(place.alias("start"), "text").where(~header)
    return single.select("text").union(_long_records(lines.where("inside OR odd"), place).where(~header).select("text")).select(
        F.regexp_replace("text", r"\r\z", "").alias("record")
    ).where("record != ''")


def _long_records(pieces: DataFrame, place) -> DataFrame:
    """``start`` and ``text`` of the records that have several lines."""
    until = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.withColumn("begin", F.when(~F.col("inside"), place))
    # A record can begin in an earlier byte range.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.groupBy("file", "block").agg(F.max("begin").alias("last"))
    carried = carried.select("file", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    start = F.coalesce(F.last("begin", ignorenulls=True).over(until), F.col("carried"))
    pieces = pieces.join(broadcast_if_small(carried), ["file", "block"]).withColumn("start", start)

    longest = pieces.groupBy("file", "start").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n")).first()[0]
    if (longest or 0) > MAX_RECORD_CHARS:
        raise ValueError(f"a CSV record has {longest} characters; a quote is probably never closed")
    lines = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    return pieces.groupBy("file", "start").agg(F.array_join(F.transform(lines, lambda line: line["text"]), "\n").alias("text"))
