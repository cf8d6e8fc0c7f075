"""Exact, seeded, stratified train/test split that does not depend on partitioning.

The test set has ``ceil(test_size * n)`` rows. Class c gets ``floor(n_test * n_c / n)``
places and the leftover places go one each to the classes with the largest fractional
parts (the positive class first on a tie).

Rows are put in a fixed order per class by a seeded hash of their content, and the first
``quota`` rows of each class are the test rows. Ranking a whole class in one window would
move nearly every row into one task, so the order is taken as (bucket, hash, content)
with the bucket derived from the hash:

1. Count rows per (class, bucket): a small table of classes x buckets.
2. A running sum over that table locates, per class, the bucket where the quota ends.
3. A window partitioned by (class, bucket) ranks rows inside their bucket; a row is a
   test row when its bucket's offset plus its rank is within the class quota. Buckets
   spread every class over many tasks, so no task holds a whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.operators.features import FEATURES
from paysight.settings import broadcast_if_small

DEFAULT_BUCKETS = 4096
DEFAULT_ROWS_PER_BUCKET = 1_000_000


def class_quotas(counts: dict[float, int], test_size: float) -> dict[float, int]:
    """Test places per class by largest remainder; ties favour the larger label."""
    n = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_size)) * n)
    base = {c: (n_test * k) // n for c, k in counts.items()} if n else {}
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-((n_test * counts[c]) % n), -c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(
    rows: DataFrame, test_size: float = 0.2, seed: int = 42, buckets: int = DEFAULT_BUCKETS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``rows`` plus a boolean ``is_test`` column. ``rows`` needs ``trans_num`` and ``label``.

    The number of buckets grows with the largest class (about ``rows_per_bucket`` rows per
    bucket, at least ``buckets``), so a bucket stays a task-sized sort at any data size.
    """
    counts = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_size)
    n_buckets = max(buckets, math.ceil(max(counts.values(), default=0) / rows_per_bucket))
    content = [F.col("trans_num"), *[F.col(f) for f in FEATURES if f in rows.columns]]
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *content, F.col("label"))).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(n_buckets))
    )
    per_bucket = keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_k"))

    quota = None
    for label, q in quotas.items():
        quota = F.when(F.col("label") == label, F.lit(q)) if quota is None else quota.when(F.col("label") == label, F.lit(q))
    before = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "label", "_b", F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_before"),
        (quota if quota is not None else F.lit(0)).alias("_quota"),
    )
    offsets = broadcast_if_small(offsets)

    order = [F.col("_h"), *content]
    rank = F.row_number().over(Window.partitionBy("label", "_b").orderBy(*order))
    return (
        keyed.join(offsets, ["label", "_b"])
        .withColumn("is_test", (F.col("_before") + rank) <= F.col("_quota"))
        .drop("_h", "_b", "_before", "_quota")
    )
