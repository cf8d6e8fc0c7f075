"""Exact top-k search by inner product, with pivot tables to skip candidates.

Distances to a few pivots are computed once per vector and stored with it. By the triangle inequality, a query
and a candidate are at least as far apart as their distances to any pivot differ, and the
inner product follows from the distance and the norms. The largest difference over all pivots
so gives an upper bound of the score. Candidates are evaluated in order of that bound until
the next one can't reach the k-th best score found.

Queries and candidates are dealt to blocks, and each pair of blocks is one group of a shuffle, so
no task, no broadcast and no driver holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.components import stored

QUERY_BLOCK = 4096
VECTOR_BLOCK = 8192
PIVOTS = 24
# Pivots are picked among this many vectors. Any choice gives exact results.
PIVOT_SAMPLE = 4096
# Candidates evaluated at first; each further step takes twice as many.
STEP = 256


def whole_numbers(embedding: str = "embedding", scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, and null for vectors with a missing or non-finite one."""
    vector = F.col(embedding).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` columns; shorter ones end with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    row, column = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[column < width], column[column < width]] = flat[column < width]
    return out


def pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each the farthest from those chosen before it."""
    chosen = [int(np.argmax((vectors**2).sum(1)))]
    nearest = pivot_table(vectors, vectors[chosen])[:, 0]
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, pivot_table(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of different ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores))
    if len(set(ids[order[:k]].tolist())) < min(k, len(order)):
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return scores[order[:k]], ids[order[:k]]


class Block:
    """Vectors with their ids, squared lengths and pivot distances, one row of ``table`` per pivot."""

    def __init__(self, rows: pa.Table, width: int):
        self.ids = rows.column("vec_id").to_numpy()
        self.vectors = _matrix(rows.column("vector").combine_chunks(), width)
        distances = rows.column("distances").combine_chunks().flatten().to_numpy()
        self.table = np.ascontiguousarray(distances.reshape(len(rows), -1).T)
        self.squares = (self.vectors**2).sum(1)

    def nearest(self, own: int, query: np.ndarray, distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best candidates of this block for one query, up to its exact stop."""
        apart = np.zeros(len(self.ids))
        for row, distance in zip(self.table, distances):
            np.maximum(apart, np.abs(row - distance), out=apart)
        # The margin covers rounding; scores are whole numbers.
        squares = self.squares + query @ query
        bounds = (squares - apart**2) / 2 + 0.5 + 1e-9 * squares
        left = np.flatnonzero(self.ids != own)
        left = left[np.argsort(-bounds[left])]
        scores, found, at, step = np.zeros(0), np.zeros(0, np.int64), 0, STEP
        while at < len(left) and (len(scores) < k or bounds[left[at]] >= scores[-1]):
            near = left[at : at + step]
            reached = self.vectors[near] @ query
            if len(scores) == k:
                good = reached >= scores[-1]
                near, reached = near[good], reached[good]
            if len(near):
                scores, found = best_of(np.concatenate([scores, reached]), np.concatenate([found, self.ids[near]]), k)
            at, step = at + step, 2 * step
        return scores, found


def _with_distances(vectors: DataFrame, pivots: np.ndarray, path: str) -> DataFrame:
    """The vectors with their distance to every pivot, stored at ``path``."""

    def measured(batches):
        for batch in batches:
            table = pivot_table(_matrix(batch.column("vector"), pivots.shape[1]), pivots)
            ends = pa.array(np.arange(len(table) + 1) * len(pivots), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(table.ravel()))], ["vec_id", "vector", "distances"]
            )

    return stored(vectors.mapInArrow(measured, "vec_id long, vector array<double>, distances array<double>"), path)


def _pivots(vectors: DataFrame, width: int, n: int) -> np.ndarray:
    """``n`` pivots, picked by one task from a sample of ``PIVOT_SAMPLE`` vectors."""

    def picked(batches):
        batches = [_matrix(batch.column("vector"), width) for batch in batches]
        if sum(map(len, batches)):
            yield pa.RecordBatch.from_arrays([pa.array(list(choose_pivots(np.concatenate(batches), n)))], ["vector"])

    sample = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(PIVOT_SAMPLE).select("vector")
    return np.array([row.vector for row in sample.mapInArrow(picked, "vector array<double>").collect()])


def top_k(
    queries: DataFrame, vectors: DataFrame, folder: str, k: int = 5,
    query_block: int = QUERY_BLOCK, vector_block: int = VECTOR_BLOCK, pivots: int = PIVOTS,
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose inner products
    stay below 2**53. Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id; fewer rows where there are fewer candidates. A candidate with the query's own id is
    left out, null ids and vectors take no part, and missing components at the end count as 0.
    Without queries or candidates the result is empty.

    Rows that share a vec_id, in either table, are one item: it has one set of ranks as a query
    and takes one rank as a candidate. Where their vectors differ, the highest score counts.

    Both tables are stored below ``folder`` with their distances to ``pivots`` pivots. Blocks of
    about ``query_block`` queries meet blocks of about ``vector_block`` candidates, and each pair
    of blocks returns ``k`` rows per query.
    """
    spark = vectors.sparkSession
    # Equal rows are dropped here, and different vectors of one id are dealt to different blocks.
    usable = lambda df: df.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    ).distinct()
    asked, candidates = usable(queries), usable(vectors)
    width = asked.union(candidates).agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, width)
    chosen = _pivots(asked.union(candidates), width, pivots)
    asked = _with_distances(asked, chosen, f"{folder}/queries")
    candidates = _with_distances(candidates, chosen, f"{folder}/vectors")

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if len(left) and len(right):
            block, own = Block(right, width), Block(left, width)
            for query_id, query, distances in zip(own.ids, own.vectors, own.table.T):
                scores, found = block.nearest(query_id, query, distances, k)
                parts.append((np.full(len(found), query_id), found, scores.astype(np.int64)))
        columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    across, down = (max(1, -(-df.count() // size)) for df, size in ((asked, query_block), (candidates, vector_block)))
    own = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("*", own(across).alias("a"), every(down).alias("b"))
    right = candidates.select("*", own(down).alias("b"), every(across).alias("a"))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(searched, "query_id long, vec_id long, score long")
    # Dealt by query alone, which serves both the highest score of a pair and the ranks.
    pairs = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
