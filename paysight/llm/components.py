"""Connected components of a graph given by its edges, as repeated DataFrame joins.

Each round hangs every node below the smallest neighbour it knows of, first among its larger
neighbours, then among its smaller ones. Edges never grow in number, long chains halve from
round to round, and the rounds end when nothing changes. Every round is stored, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _round(edges: DataFrame) -> DataFrame:
    """From and to edges (node, low) with ``low`` below ``node``."""
    both = edges.union(edges.select("low", "node")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), "low").distinct()
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    small = large.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return small.where("node > low").union(least.select("node", "least")).distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node that has an edge; a component is named by its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeats and loops don't matter.
    Rounds are stored below ``folder``.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges, before, n = stored(edges.distinct(), f"{folder}/round=0"), None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, n = now, n + 1
        edges = stored(_round(edges), f"{folder}/round={n}")
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")
