"""Token ids as ORC files, ordered by document.

ORC stores the ids of a column with integer run-length encoding, in stripes that tasks read
in parallel. Row indexes and a Bloom filter on ``doc_id`` let a reader skip the stripes and
row groups that can't hold the documents it wants.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices
from paysight.llm.token_counts import PieceEncoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def token_batches(
    batches: Iterable[pa.RecordBatch], encoder: PieceEncoder, end_id: int | None, part: int
) -> Iterator[pa.RecordBatch]:
    """The rows of one file, see ``write_token_files``, encoded a few MB of text at a time.

    The ids, their places and the texts' pieces take many times the memory of the texts.
    """
    skipped = 0
    for batch in byte_slices(batches):
        ids, starts = encoder.ids(pc.fill_null(batch.column("text"), ""))
        if end_id is not None:
            ids, starts = np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
        sizes, tokens = np.diff(starts), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view("<i4")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([part] * len(sizes), pa.int32()),
             pa.array(skipped + starts[:-1]), pa.array(sizes), tokens],
            ["doc_id", "part", "skipped", "n_tokens", "tokens"],
        )
        skipped += len(ids)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None) -> None:
    """Encode every text and write its ids to ORC files in ``path``, in ascending ``doc_id`` order.

    Columns: doc_id; part, the number of the file's task, ascending with doc_id; skipped, the
    ids of that part before this document; n_tokens; and tokens. ``end_id``, if given, ends each
    document. A null or empty text has only the end id. Repeated rows are all written, ties in
    the order of their texts. An empty table gives files without rows.
    """

    def encoded(batches):
        return token_batches(batches, _encoder(tokenizer_path), end_id, TaskContext.get().partitionId())

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encoded, "doc_id long, part int, skipped long, n_tokens long, tokens array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored documents, or only those of ``doc_ids``, found by indexes and Bloom filters."""
    stored = spark.read.schema("doc_id long, part int, skipped long, n_tokens long, tokens array<int>").orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The CRC is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def summed(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("skipped"),
                 pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "skipped", "n_tokens", "ids_crc32"],
            )

    stored = read_token_files(spark, path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (  # one row per file
        stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    return (
        stored.mapInArrow(summed, "doc_id long, part int, skipped long, n_tokens long, ids_crc32 long")
        .join(parts, "part")
        .select("doc_id", (F.col("base") + F.col("skipped")).alias("start"), "n_tokens", "ids_crc32")
    )
