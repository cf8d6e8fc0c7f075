"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Documents are labelled as a whole, so the tokens' labels are derived first: a token counts as
toxic in a toxic document if its word, or a beginning or ending of it, is common in toxic
documents and all but absent from others. The field is trained on these labelled tokens.
Forward and backward passes over a whole text give each token's probability of being toxic;
their sum, calibrated on the labelled documents, is the document's score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.batches import byte_slices, mixed

BITS = 20
MAX_LABELLED = 2000
TRAIN_TOKENS = 64
MAX_STRETCHES = 6000
# Small enough for a slice's arrays to stay in the processor's cache.
SLICE_BYTES = 1 << 19
STEPS = 60
TOKEN_RE = re.compile("[A-Za-z\x80-\U0010ffff]+")
# Byte to byte: ASCII letters in lower case, bytes of other characters as they are, the rest 0.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 0 for c in bytes(range(256)).lower())
LOW_BYTES = np.array([256**k - 1 for k in range(9)], np.uint64)


def token_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each token, one row each, and where each text's tokens begin.

    A token is a run of letters. Its features are the whole of it, its beginnings of 2 to 5 bytes
    and its last 3, in lower case. Long words are told apart by length and 8 bytes at either end.
    """
    values = pc.fill_null(texts, "").cast(pa.large_binary())
    data = b" ".join([b" " * 7, *values.to_pylist(), b" " * 8]).translate(LETTERS)
    edges = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) > 0))
    begin, end = edges[::2] + 1, edges[1::2] + 1
    size = end - begin
    # The 8 bytes from each position on as one number, the first byte lowest.
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    head, last = eight[begin] & LOW_BYTES[np.minimum(size, 8)], eight[end - 8]
    tail = last >> (64 - 8 * np.minimum(size, 8)).astype(np.uint64)
    parts = [
        mixed(mixed(head, tail), size.astype(np.uint64)), *(head & LOW_BYTES[k] for k in (2, 3, 4, 5)),
        last >> (64 - 8 * np.minimum(size, 3)).astype(np.uint64),
    ]
    features = [(mixed(part, np.full(1, kind, np.uint64)) >> np.uint64(64 - BITS)).astype(np.int32) for kind, part in enumerate(parts)]
    ends = 8 + np.cumsum(np.concatenate([[0], pc.binary_length(values).to_numpy() + 1]))
    return np.stack(features, 1), np.searchsorted(begin, ends)


def carried(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """All values of ``r = (a * r + b) / (c * r + d)``, each from the one before it.

    Two steps in a row are again a step of this form. So the sequence is cut into blocks, the
    steps of each are joined into one, and once the blocks' first values are known, all blocks
    advance side by side. The time doesn't depend on how long any one text is.
    """
    n = len(a)
    width = int(np.sqrt(n) / 8) + 1
    padded = [np.concatenate([x, np.full(-n % width, fill)]) for x, fill in zip((a, b, c, d), (1.0, 0.0, 0.0, 1.0))]
    steps = np.ascontiguousarray(np.stack(padded).reshape(4, -1, width).transpose(2, 0, 1))
    whole = np.repeat([[1.0], [0.0], [0.0], [1.0]], steps.shape[2], 1)
    for a, b, c, d in steps:
        whole = np.concatenate([a * whole[:2] + b * whole[2:], c * whole[:2] + d * whole[2:]])
        whole /= whole.sum(0)
    r = [0.0]
    for a, b, c, d in whole.T[:-1].tolist():
        r.append((a * r[-1] + b) / (c * r[-1] + d))
    r, out = np.array(r[: steps.shape[2]]), np.empty((width, steps.shape[2]))
    for k, (a, b, c, d) in enumerate(steps):
        r = out[k] = (a * r + b) / (c * r + d)
    return out.T.ravel()[:n]


def marginals(odds: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability that each token is toxic, given the whole text.

    ``odds`` are the tokens' own odds, ``steps[a, b]`` the weight of label b after label a. The
    forward and the backward pass carry the odds so far from token to token, over all texts at
    once; at a text's first and last token they begin anew.
    """
    filled = np.diff(starts) > 0
    first, last = np.zeros(len(odds), bool), np.zeros(len(odds), bool)
    first[starts[:-1][filled]] = True
    last[starts[1:][filled] - 1] = True
    ahead = carried(*(np.where(first, x, y) for x, y in (
        (0, odds * steps[1, 1]), (odds, odds * steps[0, 1]), (0, steps[1, 0]), (1, steps[0, 0]))))
    after = np.append(odds[1:], 1)
    behind = carried(*(np.where(last, x, y)[::-1] for x, y in (
        (0, after * steps[1, 1]), (1, steps[1, 0]), (0, after * steps[0, 1]), (1, steps[0, 0]))))[::-1]
    both = ahead * behind
    return both / (1 + both)


@dataclass
class ToxicityModel:
    """Weights per hashed feature, label transitions, and the calibration of document scores."""

    weights: np.ndarray
    steps: np.ndarray
    calibration: np.ndarray

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, and where each text's tokens begin."""
        features, starts = token_features(texts)
        own = np.exp(np.clip(self.weights[features].sum(1) + self.weights[-1], -30, 30))
        return marginals(own, starts, self.steps), starts

    def scores(self, p: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(document_features(p, starts) @ self.calibration, -500, 500)))


def document_features(p: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A constant, the logarithm of the expected number of toxic tokens, and that of the length.

    Tokens that are hardly toxic don't add up, however many there are.
    """
    total = np.diff(np.concatenate([[0], np.cumsum(np.where(p > 0.3, p, 0))])[starts])
    return np.stack([np.ones(len(total)), np.log(total.clip(0) + 0.1), np.log1p(np.diff(starts))], 1)


def token_labels(features: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels of all tokens, from how many toxic and other documents share their features."""
    doc = np.repeat(np.arange(len(toxic)), np.diff(starts))
    counts = np.zeros((2, 1 << BITS))
    for column in features.T:
        pairs = np.unique(doc * (1 << BITS) + column)
        hit = toxic[pairs >> BITS]
        for label in (0, 1):
            counts[label] += np.bincount(pairs[hit == label] & ((1 << BITS) - 1), minlength=1 << BITS)
    n = np.bincount(toxic, minlength=2)
    marked = (counts[1] >= max(3, 0.02 * n[1])) & ((counts[1] + 0.5) / (n[1] + 1) > 20 * (counts[0] + 0.5) / (n[0] + 1))
    return (marked[features].any(1) & (toxic[doc] == 1)).astype(np.int64)


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel | None:
    """Fit the field and the calibration on labelled texts. None unless both labels occur."""
    toxic = np.array(toxic, np.int64)
    if len(np.unique(toxic)) < 2:
        return None
    features, starts = token_features(pa.array(texts, pa.string()))
    labels = token_labels(features, starts, toxic)
    # Training sequences: at most MAX_STRETCHES stretches of neighbouring tokens, evenly spread, a
    # third of them with toxic tokens.
    cuts = np.unique(np.concatenate([np.arange(a, b, TRAIN_TOKENS) for a, b in zip(starts[:-1], starts[1:]) if b > a] + [[len(features)]]).astype(np.int64))
    hits = np.diff(np.concatenate([[0], np.cumsum(labels)])[cuts]) > 0
    marked, other = np.flatnonzero(hits), np.flatnonzero(~hits)
    marked = marked[:: -(-3 * len(marked) // MAX_STRETCHES) or 1]
    pick = np.sort(np.concatenate([marked, other[:: -(-len(other) // max(1, 2 * len(marked))) or 1]]))
    at = np.concatenate([np.arange(cuts[k], cuts[k + 1]) for k in pick])
    runs = np.concatenate([[0], np.cumsum(np.diff(cuts)[pick])])
    x, y = features[at], labels[at]
    inner = np.ones(len(at), bool)
    inner[runs[:-1]] = False
    after = np.flatnonzero(inner)
    seen = np.bincount(2 * y[after - 1] + y[after], minlength=4).reshape(2, 2)
    w, square, steps = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-6), np.ones((2, 2))
    w[-1] = -2
    for _ in range(STEPS):
        own = np.exp(np.clip(w[x].sum(1) + w[-1], -30, 30))
        p = marginals(own, runs, steps)
        error = (p - y) / len(pick)
        grad = np.bincount(x.ravel(), np.repeat(error, x.shape[1]), minlength=len(w)) + 1e-5 * w
        grad[-1] = error.sum()
        square += grad**2
        w -= 0.3 * grad / np.sqrt(square)
        pairs = np.stack([1 - p, p])
        expected = pairs[:, after - 1] @ pairs[:, after].T
        steps *= ((seen + 1) / (expected + 1)) ** 0.1
        steps /= steps[0, 0]
    model = ToxicityModel(w, steps, np.zeros(3))
    slices = byte_slices([pa.record_batch({"text": pa.array(texts, pa.string())})], limit=SLICE_BYTES)
    scored = np.concatenate([document_features(*model.tag(part.column("text"))) for part in slices])
    c = np.zeros(3)
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(scored @ c, -30, 30)))
        hessian = (scored * (q * (1 - q))[:, None]).T @ scored + 0.01 * np.eye(3)
        c += np.linalg.solve(hessian, scored.T @ (toxic - q) - 0.01 * c)
    model.calibration = c
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel | None:
    """Fit on at most ``max_labelled`` documents of each label, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic, 0 or 1; other values and nulls don't count. A text that several
    documents share counts once, as toxic if any of them is.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    sample = known.where("toxic = 1").orderBy(*order).limit(max_labelled).union(known.where("toxic = 0").orderBy(*order).limit(max_labelled))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    rows = rows.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).toArrow().sort_by("doc_id")
    return fit_toxicity(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, min_token_p: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and spans.

    ``spans`` are the ranges of tokens more likely toxic than ``min_token_p``, in characters, end
    exclusive. A null or empty text has the score of a text without toxic tokens. Without a
    model, as when only one label occurs, scores are 0. Repeated rows are scored each; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in byte_slices(batches, limit=SLICE_BYTES):
            texts, model = batch.column("text"), shared.value
            scores, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
            if model is not None:
                p, starts = model.tag(texts)
                scores = model.scores(p, starts)
                for i in np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(p > min_token_p)])[starts])):
                    where = [m.span() for m in TOKEN_RE.finditer(texts[int(i)].as_py())]
                    spans[i] = [list(where[k]) for k in np.flatnonzero(p[starts[i] : starts[i + 1]] > min_token_p) if k < len(where)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(spans, pa.list_(pa.list_(pa.int64())))], ["doc_id", "score", "spans"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, score double, spans array<array<long>>"
    )
