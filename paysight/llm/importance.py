"""Resample a corpus towards a target: draw the texts whose words are those of the target.

Words fall into buckets by checksum. A bucket's gain is the logarithm of how much more often the
target uses it than the corpus; a text's weight is the mean gain of its words. Gumbel noise on
the weights makes the highest scores a weighted draw without replacement.

Weights are whole-number sums, taken bit by bit. A text's counts per bucket become planes, one per
binary digit, with one bit for every bucket; the gains become planes too. Two planes have as many
bits in common as their product of powers of two counts, so a weight is a sum of bit counts.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices
from paysight.llm.components import stored
from paysight.llm.decontamination import NORMAL
from paysight.llm.numbering import numbered

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Texts whose planes are held at once; each takes about 1 KB a plane.
PLANE_ROWS = 2048


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All normalised words, and for each the text that it belongs to."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = texts.buffers()[2].slice(ends[0], ends[-1] - ends[0]).to_pybytes().translate(NORMAL) if ends[-1] > ends[0] else b""
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(data))
    split = pc.ascii_split_whitespace(plain)
    words, owners = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "")
    return words.filter(real), owners[real.to_numpy(zero_copy_only=False)].astype(np.int64)


def feature_buckets(texts: pa.Array, max_words: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each run of 1 to ``max_words`` words, text by text, and words and runs per text."""
    words, owners = _words(texts)
    found, of = [], []
    for n in range(1, max_words + 1):
        size = max(0, len(words) - n + 1)
        runs = words if n == 1 else pc.binary_join_element_wise(*(words.slice(i, size) for i in range(n)), " ")
        coded = runs.dictionary_encode()
        sums = np.array([zlib.crc32(run.encode()) % buckets for run in coded.dictionary.to_pylist()], np.uint16)
        inside = owners[n - 1 :] == owners[:size]
        found.append(sums[coded.indices.to_numpy()[inside]] if size else np.zeros(0, np.uint16))
        of.append(owners[:size][inside])
    of_all = np.concatenate(of)
    order = np.argsort(of_all, kind="stable") if max_words > 1 else slice(None)
    count = lambda of: np.bincount(of, minlength=len(texts))
    return np.concatenate(found)[order], count(owners), count(of_all)


def count_planes(owners: np.ndarray, found: np.ndarray, rows: int, buckets: int) -> list[np.ndarray]:
    """Plane ``j`` holds digit ``j`` of each text's count of each bucket, one row of bits per text."""
    wide = -(-buckets // 64)
    keys, counts = np.unique(owners * (wide * 64) + found, return_counts=True)
    planes = []
    for digit in range(int(counts.max(initial=0)).bit_length()):
        on = keys[counts >> digit & 1 == 1]
        at, bits = on // 64, np.uint64(1) << (on % 64).astype(np.uint64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        plane = np.zeros(rows * wide, np.uint64)
        if len(on):
            plane[at[starts]] = np.bitwise_or.reduceat(bits, starts)
        planes.append(plane.reshape(rows, wide))
    return planes


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains' binary digits with their values; the highest one is negative, as in two's complement."""
    planes, size = [], int(np.abs(gains).max(initial=0)).bit_length() + 1
    for k in range(size):
        on = np.flatnonzero(gains >> k & 1)
        if len(on):
            planes.append((-(1 << k) if k == size - 1 else 1 << k, count_planes(np.zeros_like(on), on, 1, len(gains))[0][0]))
    return planes


def gain_sums(owners: np.ndarray, found: np.ndarray, rows: int, gains: np.ndarray) -> np.ndarray:
    """The exact sum of gains over each text's features."""
    sums, digits = np.zeros(rows, np.int64), gain_planes(gains)
    for j, plane in enumerate(count_planes(owners, found, rows, len(gains))):
        for value, gain in digits:
            sums += (value << j) * np.bitwise_count(plane & gain).sum(1, dtype=np.int64)
    return sums


def _features(docs: DataFrame, max_words: int, buckets: int, folder: str) -> DataFrame:
    """doc_id, n_words, n_features and the features' buckets, two bytes each, as a stored table."""

    def coded(batches):
        for batch in byte_slices(batches):
            found, words, sizes = feature_buckets(batch.column("text"), max_words, buckets)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * 2
            packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(found.astype("<u2"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()), packed],
                ["doc_id", "n_words", "n_features", "features"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(coded, "doc_id long, n_words long, n_features long, features binary"), folder)


def _totals(features: DataFrame, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def counted(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in batch.column("features"):
                counts += np.bincount(np.frombuffer(part.as_buffer(), "<u2"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    sums = features.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, sums.collect()))  # one row per bucket
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """``1000 * ln`` of how much likelier each bucket is in the target, each count raised by one; rounded down."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)
    ], np.int64)


def _mean_gains(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of a text's features, rounded down."""

    def weighed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PLANE_ROWS):
                part = batch.slice(at, PLANE_ROWS)
                sizes = part.column("n_features").to_numpy()
                found = np.frombuffer(b"".join(part.column("features").to_pylist()), "<u2").astype(np.int64)
                sums = gain_sums(np.repeat(np.arange(len(sizes)), sizes), found, len(sizes), gains)
                weights = pa.array(sums // np.maximum(sizes, 1))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "n_words", "n_features")), weights], ["doc_id", "n_words", "n_features", "weight"]
                )

    return features.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def score_likeness(
    docs: DataFrame, target: DataFrame, folder: str, max_words: int = 1, min_words: int = MIN_WORDS,
    percent: int = PERCENT, seed: int = SEED, buckets: int = BUCKETS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_features, weight, score and rank.

    Features are runs of 1 to ``max_words`` normalised words; ``buckets`` is at most 65,536.
    ``percent`` of the texts with ``min_words`` or more are drawn, those with the highest scores,
    ties to the smaller doc_id; ``rank`` counts them from 1 and is null for the rest. A null or
    empty text has weight 0 and is drawn only if ``min_words`` is 0. Repeated rows have equal
    scores and a rank each. An empty table gives an empty result; with an empty target, rare
    words count most. Intermediate tables are stored below ``folder``.
    """
    features = _features(docs, max_words, buckets, f"{folder}/features")
    wanted = _features(target.select(F.lit(0).alias("doc_id"), "text"), max_words, buckets, f"{folder}/target")
    gains = bucket_gains(_totals(features, buckets), _totals(wanted, buckets))

    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = _mean_gains(features, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    able = F.col("n_words") >= min_words
    scored = stored(scored, f"{folder}/scores")
    drawn = scored.where(able).count() * percent // 100
    order = [F.desc(able), F.desc("score"), F.asc("doc_id"), F.desc("n_features")]
    return numbered(scored, order, "rank", folder).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def draw_alike(docs: DataFrame, target: DataFrame, folder: str, **options) -> DataFrame:
    """The rows of ``docs`` that ``score_likeness`` draws, with all their columns.

    Rows that share a doc_id come together as soon as one of them is drawn.
    """
    drawn = score_likeness(docs, target, folder, **options).where("rank IS NOT NULL").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)
