"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand over about ``SLICE_BYTES`` at a time, unless the session has a limit of its own.

    By default a batch holds up to 10,000 whole texts, which every task then keeps several times:
    in the JVM, in its Python worker and on the way back.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(SLICE_BYTES))


def byte_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``limit`` bytes of ``column``.

    A task's memory then depends on bytes, not on how many long texts share a batch. A text
    over the limit is a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """The texts in lists of about ``limit`` bytes of UTF-8."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) if text.isascii() else len(text.encode())
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word of the texts, and where each text's words begin.

    Words are runs of characters other than ASCII white space; with ``lower``, A-Z count as
    a-z. Text ``i`` owns ``codes[starts[i]:starts[i + 1]]``. A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = words.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    counted = np.concatenate([[0], np.cumsum(real)])
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
    coded = flat.dictionary_encode()
    values = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = pd.util.hash_array(values.astype(object), categorize=False) if len(values) else np.zeros(0, np.uint64)
    codes = codes[coded.indices.to_numpy(zero_copy_only=False)[real]] if len(flat) else codes
    return codes, counted[np.concatenate([[0], ends])].astype(np.int64)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit code for each ordered pair of codes."""
    with np.errstate(over="ignore"):
        x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        return x * np.uint64(0x94D049BB133111EB) ^ (x >> np.uint64(32))


def sequence_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for every run of ``n`` consecutive codes, by repeated doubling."""
    out, done, power, span = None, 0, codes, 1
    while n:
        if n & 1:
            if out is None:
                out, done = power, span
            else:
                size = max(0, len(codes) - done - span + 1)
                out, done = mixed(out[:size], power[done : done + size]), done + span
        n >>= 1
        if n:
            size = max(0, len(power) - span)
            power, span = mixed(power[:size], power[span : span + size]), span * 2
    return out


def filter_by_text(docs: DataFrame, chosen: Callable[[pa.Array], np.ndarray], limit: int = SLICE_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text is chosen; all columns stay as they are.

    ``chosen`` gives one boolean for each of the texts it gets, about ``limit`` bytes at a time.
    """
    limit_batches(docs.sparkSession)
    boxed = docs.select(F.struct("*").alias("row"))

    def filtered(batches):
        for batch in batches:
            rows = batch.column("row")
            texts = pa.RecordBatch.from_arrays([rows, rows.field("text").cast(pa.string())], ["row", "text"])
            for part in byte_slices([texts], limit=limit):
                yield part.filter(pa.array(chosen(part.column("text")), pa.bool_())).select(["row"])

    return boxed.mapInArrow(filtered, boxed.schema).select("row.*")
