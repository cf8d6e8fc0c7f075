"""Text quality from graded ratings, by ordinal cumulative-link regression.

Rated documents have grades 0, 1, 2, ... The chance of a grade above k is the logistic function
of ``score - threshold[k]``: all grades share one weight per text feature, and only the ordered
thresholds tell them apart. Features are the frequencies of one to three neighbouring bytes,
hashed to a fixed number of bins, and the share of words that repeat the word before them, so
any language and any text length will do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices, filter_by_text, word_codes

BINS = 4096
MAX_RATED = 5000
STEPS = 200
PENALTY = 1e-2
# Repeated words are one feature beside thousands; a larger scale lets it count.
REPEAT_SCALE = 8
# Text rated at once; its features take some forty times as much.
RATED_BYTES = 1 << 20


def _grams(data: np.ndarray) -> list[np.ndarray]:
    """The bin of the one, two and three bytes from each position on."""
    codes, out = np.zeros(len(data), np.uint32), []
    for n in range(3):
        codes = codes[: len(data) - n] * np.uint32(256) + data[n:]
        out.append(((codes + np.uint32(n + 1)) * np.uint32(2654435761)) >> np.uint32(20))
    return out


def repeated_words(texts: pa.Array) -> np.ndarray:
    """For each text, the share of its words that equal the word before them."""
    codes, starts = word_codes(texts)
    same = np.concatenate([[0], np.cumsum(np.diff(codes, prepend=~codes[:1]) == 0)])
    return np.diff(same[starts]) / np.maximum(1, np.diff(starts))


def frequencies(text: str | None) -> np.ndarray:
    """Share of each bin in the text's byte groups, then its share of repeated words.

    All zero for a null or empty text.
    """
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    counts = sum(np.bincount(bins, minlength=BINS) for bins in _grams(data))
    return np.append(counts / max(1, len(data)), repeated_words(pa.array([text], pa.string()))).astype(np.float32)


@dataclass
class OrdinalModel:
    """Weights per feature, an offset, and the ordered thresholds between grades."""

    weights: np.ndarray
    offset: float
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The texts' positions on the scale of the thresholds."""
        values = pc.fill_null(texts, "").cast(pa.large_binary())
        data = np.frombuffer(b"".join(values.to_pylist()), np.uint8).astype(np.uint32)
        ends = np.cumsum([0, *pc.binary_length(values).to_numpy()])
        total = np.zeros(len(texts))
        for n, bins in enumerate(_grams(data)):
            sums = np.concatenate([[0], np.cumsum(self.weights[bins])])
            last = np.maximum(ends[1:] - n, ends[:-1])
            total += sums[np.minimum(last, len(bins))] - sums[np.minimum(ends[:-1], len(bins))]
        return total / np.maximum(1, np.diff(ends)) + self.weights[-1] * repeated_words(texts) + self.offset

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Per text and threshold, the probability of a grade above it."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = STEPS) -> OrdinalModel | None:
    """Fit by full-batch gradient steps. None if fewer than two grades occur."""
    top = int(grades.max()) if len(grades) else 0
    if len(np.unique(grades)) < 2:
        return None
    mean, spread = features.mean(0), features.std(0) + 1e-4
    spread[-1] /= REPEAT_SCALE
    x = ((features - mean) / spread).astype(np.float32)
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    cuts = -np.log(share / (1 - share))
    # The first threshold and the logarithms of the gaps to the next: so they stay in order.
    values = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.diff(cuts).clip(1e-2))])
    m, v = np.zeros_like(values), np.zeros_like(values)
    low, high = grades[:, None] == np.arange(top), grades[:, None] == np.arange(1, top + 1)
    for step in range(1, steps + 1):
        w, first, gaps = values[: x.shape[1]], values[x.shape[1]], np.exp(values[x.shape[1] + 1 :])
        cuts = first + np.concatenate([[0], np.cumsum(gaps)])
        p = 1 / (1 + np.exp(np.clip(cuts - (x @ w.astype(np.float32)).astype(np.float64)[:, None], -500, 500)))
        # P(grade = k) = above[k - 1] - above[k], with 1 and 0 at the ends.
        above = np.concatenate([np.ones((len(x), 1)), p, np.zeros((len(x), 1))], 1)
        own = np.take_along_axis(above, grades[:, None], 1) - np.take_along_axis(above, grades[:, None] + 1, 1)
        slope = p * (1 - p) * (high.astype(float) - low) / own.clip(1e-12)
        by_cut = -slope.mean(0)
        grad = np.concatenate([
            -(slope.sum(1).astype(np.float32) @ x) / len(x) + PENALTY * w,
            [-by_cut.sum()],
            -np.cumsum(by_cut[::-1])[::-1][1:] * gaps,
        ])
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        values -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    w = values[: x.shape[1]] / spread
    cuts = values[x.shape[1]] + np.concatenate([[0], np.cumsum(np.exp(values[x.shape[1] + 1 :]))])
    return OrdinalModel(w, float(-(mean @ w)), cuts)


def train_quality(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel | None:
    """Fit on at most ``max_rated`` rated documents, chosen by a hash of their ids.

    ``ratings`` has doc_id and grade, a whole number from 0; other grades and nulls don't count.
    """
    rated = (
        ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("int")).where("grade >= 0")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    )

    def measured(batches):
        for batch in byte_slices(batches):
            rows = [frequencies(text).astype(np.float16).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(rows, pa.binary())], ["grade", "features"])

    rows = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(rated), "doc_id").select("text", "grade").mapInArrow(measured, "grade int, features binary").toArrow()
    )
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float16).reshape(-1, BINS + 1)
    return fit_ordinal(features.astype(np.float32), rows.column("grade").to_numpy().astype(np.int64))


def _good(above: np.ndarray, min_grade: int) -> np.ndarray:
    return above[:, min_grade - 1] if min_grade <= above.shape[1] else np.zeros(len(above))


def rate_quality(docs: DataFrame, model: OrdinalModel | None, min_grade: int = 1) -> DataFrame:
    """One row per row of ``docs``: doc_id, expected_grade and p_good.

    ``p_good`` is the probability of ``min_grade`` or more. A null or empty text is rated by the
    offset alone. Without a model, as when nothing is rated, both are null. Repeated rows are
    rated each; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if model is None:
        return texts.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("p_good"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rated(batches):
        for batch in byte_slices(batches, limit=RATED_BYTES):
            above = shared.value.above(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(1)), pa.array(_good(above, min_grade))],
                ["doc_id", "expected_grade", "p_good"],
            )

    return texts.mapInArrow(rated, "doc_id long, expected_grade double, p_good double")


def select_good(docs: DataFrame, model: OrdinalModel | None, min_p: float, min_grade: int = 1) -> DataFrame:
    """The rows of ``docs`` whose text has ``min_grade`` or more with probability ``min_p``.

    All columns stay. A null or empty text is rated by the offset alone. Without a model every row stays.
    """
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_by_text(
        docs, lambda texts: _good(shared.value.above(shared.value.scores(texts)), min_grade) >= min_p, RATED_BYTES
    )
