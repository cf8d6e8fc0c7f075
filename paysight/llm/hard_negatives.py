"""Hard negatives: for an anchor and a vector of its label, the most alike vectors of other labels.

Negatives as alike as the positive are often positives without the label, so only scores inside a
range below the positive's count. Every anchor meets every vector: both are dealt to blocks, and
each pair of blocks is one group of a shuffle, so no task and no broadcast holds all of either.

Scores are exact inner products of whole numbers, several in one multiplication. Components are
raised until none is negative, those of several vectors go side by side into fields of one wide
integer, and the fields of the sum hold a score each. The integers are kept in doubles, which are
exact up to 53 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.components import stored
from paysight.llm.vector_search import _matrix

ANCHOR_BLOCK = 8192
VECTOR_BLOCK = 4096
# Scores held at once by one task.
MAX_SCORES = 1 << 20
WIDE_BITS = 53
NONE = np.iinfo(np.int64).min


def packed_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``left`` with every row of ``right``."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    low, least = int(left.min()), int(right.min())
    raised, others = left - low, right - least
    bits = (int(raised.max()) * left.shape[1] * int(others.max())).bit_length() + 1
    fields = WIDE_BITS // bits
    if not fields:  # too large for a double: integers of any length
        return (left.astype(object) @ right.T.astype(object)).astype(np.int64)
    others = np.concatenate([others, np.zeros((-len(others) % fields, others.shape[1]), np.int64)])
    packed = sum(others[f::fields] << f * bits for f in range(fields))
    sums = (raised.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    out = np.stack([sums >> f * bits & (1 << bits) - 1 for f in range(fields)], axis=2).reshape(len(left), -1)[:, : len(right)]
    # What raising the components has added.
    return out + least * left.sum(1)[:, None] + low * right.sum(1) - left.shape[1] * low * least


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row, ties to the first column; ``NONE`` is left out."""
    least = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.full(len(scores), NONE)
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > NONE))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], columns[first]


def _columns(*tables: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of each block, all vectors with equally many components."""
    vectors = [table.column("vector").combine_chunks() for table in tables]
    width = max(pc.max(pc.list_value_length(v)).as_py() for v in vectors)
    return [
        (table.column("vec_id").to_numpy(), table.column("label").to_numpy(), _matrix(v, width).astype(np.int64))
        for table, v in zip(tables, vectors)
    ]


def _meet(anchors: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, pa.Table], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``search`` finds in every pair of a block of anchors and a block of vectors, both by id."""

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = search(left.sort_by("vec_id"), right.sort_by("vec_id")) if len(left) and len(right) else []
        names = [column.split()[0] for column in schema.split(", ")]
        columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, np.int64)] * len(names)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names)

    across, down = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (vectors, VECTOR_BLOCK)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", own(across).alias("a"), every(down).alias("b"))
    right = vectors.select("*", own(down).alias("b"), every(across).alias("a"))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(searched, schema)


def mine_hard_negatives(
    items: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``items`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; scores are inner
    products and stay below 2**56. An anchor's positives are the ``positives`` other items of its
    label with the highest scores. For each of them come the ``negatives`` highest items of other
    labels that score ``low`` to ``high`` percent of the positive. Ties go to the smaller vec_id;
    where there are fewer items, there are fewer rows. Items with a null label, id or vector take no
    part. Rows that share a vec_id are one item, the one with the smallest label and vector. Missing
    components at the end count as 0. Intermediate tables are stored below ``folder``.
    """
    usable = items.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).alias("item")
    )
    vectors = stored(usable.groupBy("vec_id").agg(F.min("item").alias("item")).select("vec_id", "item.*"), f"{folder}/vectors")
    anchors = vectors.where(is_anchor)

    def alike(left: pa.Table, right: pa.Table) -> list[tuple]:
        out: list[tuple] = []
        (own, of, queries), (ids, labels, rows) = _columns(left, right)
        for label in np.unique(of):
            mine, same = np.flatnonzero(of == label), np.flatnonzero(labels == label)
            step = max(1, MAX_SCORES // max(1, len(same)))
            for some in (mine[at : at + step] for at in range(0, len(mine), step) if len(same)):
                scores = packed_products(queries[some], rows[same])
                scores[own[some][:, None] == ids[same]] = NONE
                a, b = highest(scores, positives)
                out.append((own[some][a], ids[same][b], scores[a, b]))
        return out

    def hard(left: pa.Table, right: pa.Table) -> list[tuple]:
        out: list[tuple] = []
        (own, of, queries), (ids, labels, rows) = _columns(left, right)
        wanted = left.column("positives").to_pylist()
        step = max(1, MAX_SCORES // len(ids))
        for at in range(0, len(own), step):
            scores = packed_products(queries[at : at + step], rows)
            for i, row in enumerate(scores, at):
                asked = np.array([p["positive_score"] for p in wanted[i]])
                near = np.flatnonzero((100 * row >= low * asked.min()) & (100 * row <= high * asked.max()) & (labels != of[i]))
                near = near[np.argsort(-row[near], kind="stable")]
                found = row[near]
                for positive, score, first in zip(wanted[i], asked, np.searchsorted(-100 * found, -high * asked)):
                    some = slice(first, first + negatives)
                    fit = near[some][100 * found[some] >= low * score]
                    full = lambda value: np.full(len(fit), value, np.int64)
                    out.append((full(own[i]), full(positive["positive_id"]), ids[fit], full(score), row[fit]))
        return out

    first = lambda keys, score, item: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), item))
    found = _meet(anchors, vectors, alike, "anchor_id long, positive_id long, positive_score long")
    found = found.withColumn("rank", first(["anchor_id"], "positive_score", "positive_id")).where(F.col("rank") <= positives)
    found = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(found, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), f"{folder}/positives")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _meet(asked, vectors, hard, schema).withColumn("rank", first(["anchor_id", "positive_id"], "negative_score", "negative_id"))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

