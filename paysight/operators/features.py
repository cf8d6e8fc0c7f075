"""Model features: category codes, the seven features, scaling and class weights."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import geo
from paysight.functions import time as t
from paysight.settings import broadcast_if_small

# The model's inputs, in this order.
FEATURES = ["hour_of_day", "age", "distance_miles", "category_encoded", "gender_encoded", "amt", "city_pop"]
UNKNOWN_CODE = -1


def encode_categories(tx: DataFrame) -> DataFrame:
    """Lookup table of category codes: 0-based position in code-point order, NULL as -1.

    Built from the distinct categories (a partial aggregate); only that small table is
    ordered to number it.
    """
    distinct = tx.select("category").where(F.col("category").isNotNull()).distinct()
    numbered = distinct.select(
        "category", (F.row_number().over(Window.orderBy("category")) - 1).cast("int").alias("category_encoded")
    )
    has_null = tx.where(F.col("category").isNull()).select(
        F.lit(None).cast("string").alias("category"), F.lit(UNKNOWN_CODE).alias("category_encoded")
    ).limit(1)
    return numbered.unionByName(has_null)


def gender_code(gender: str | Column = "gender") -> Column:
    """0 for exactly 'M', 1 for exactly 'F', otherwise NULL."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g == "M", 0).when(g == "F", 1).cast("int")


def build_features(tx: DataFrame, codes: DataFrame, as_of: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, trans_num, the seven features and the label for every payment, repeats included.

    Categories missing from ``codes`` (or NULL) get -1. The code table has one row per
    category and is broadcast after a size check.
    """
    lookup = broadcast_if_small(codes.where(F.col("category").isNotNull()).select(
        F.col("category").alias("_category"), "category_encoded"))
    joined = tx.join(lookup, tx["category"] == lookup["_category"], "left")
    return joined.select(
        *keep, "trans_num",
        t.hour_of_day().alias("hour_of_day"),
        t.age_feature("dob", as_of).alias("age"),
        geo.haversine_miles().alias("distance_miles"),
        F.coalesce(F.col("category_encoded"), F.lit(UNKNOWN_CODE)).cast("int").alias("category_encoded"),
        gender_code().alias("gender_encoded"),
        F.col("amt").cast("double").alias("amt"),
        F.col("city_pop").cast("int").alias("city_pop"),
        F.when(F.col("is_fraud"), 1.0).when(~F.col("is_fraud"), 0.0).alias("label"),
    )


def has_features() -> Column:
    """True when the seven features are all present."""
    return reduce(and_, (F.col(f).isNotNull() for f in FEATURES))


def complete_condition() -> Column:
    """True when the seven features and the label are all present."""
    return F.col("label").isNotNull() & has_features()


def scaling_stats(split: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over training rows (a zero deviation is 1).

    Fourteen numbers reach the driver; they are the scaler's state.
    """
    train = split.where(~F.col("is_test"))
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    row = train.agg(*aggs).first()
    stats = {}
    for f in FEATURES:
        std = row[f"{f}__std"]
        stats[f] = (row[f"{f}__mean"], std if std else 1.0)
    return stats


def stats_frame(spark, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame(
        [(f, m, s) for f, (m, s) in stats.items()], "feature string, mean double, deviation double"
    )


def standardize(split: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Each feature as (value - mean) / deviation, train and test rows alike."""
    return split.select(
        "trans_num", "is_test", "label",
        *[((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for f, (m, s) in stats.items()],
    )


def class_counts(train: DataFrame) -> dict[float, int]:
    """Rows per label."""
    return {r.label: r.n for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weights(train: DataFrame) -> DataFrame:
    """Weight n / (2 n_c) per row of class c; each class's weights sum to n / 2."""
    counts = class_counts(train)
    n = sum(counts.values())
    w = None
    for label, n_c in counts.items():
        expr = F.lit(n / (2.0 * n_c))
        w = F.when(F.col("label") == label, expr) if w is None else w.when(F.col("label") == label, expr)
    return train.withColumn("weight", w if w is not None else F.lit(None).cast("double"))


def positive_weight(train: DataFrame) -> DataFrame:
    """Fraud rows weigh n_negative / n_positive, legitimate rows 1."""
    counts = class_counts(train)
    ratio = counts.get(0.0, 0) / counts[1.0] if counts.get(1.0) else 1.0
    return train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(float(ratio))).otherwise(F.lit(1.0)))
