"""How well single features separate fraud, and how far their values have moved.

Both compare distributions of values. Payments are first counted per distinct value; what lies
below a value is then a running sum over those counts, in two levels so that no task sorts all
values of a feature: over ranges of values, and within each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.operators.features import FEATURES
from paysight.operators.metrics import value_bucket
from paysight.operators.sequence import previous_amounts, spike_condition
from paysight.settings import broadcast_if_small, store_lookup

SPIKE = "is_spike"
# Codes and flags, whose order means nothing.
CODES = ["category_encoded", "gender_encoded"]
GROUPED_BY_VALUE = ["hour_of_day", *CODES, SPIKE]
STRENGTH_GROUPS = 10


def _long(rows: DataFrame, keep: list[str], name: str) -> DataFrame:
    """``keep``, feature name and value as a double, one row per payment and feature."""
    return rows.select(*keep, *(F.col(f).cast("double").alias(f) for f in FEATURES)).unpivot(keep, FEATURES, name, "value")


def _with_below(counts: DataFrame, by: list[str], count: str) -> DataFrame:
    """``counts`` (one row per value within ``by``) with ``<count>_below``, summed over smaller values."""
    counts = counts.withColumn("bucket", value_bucket(F.col("value")))
    below = lambda keys, order: F.coalesce(
        F.sum(count).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = counts.groupBy(*by, "bucket").agg(F.sum(count).alias(count)).select(*by, "bucket", below(by, "bucket").alias("carried"))
    return (
        counts.join(broadcast_if_small(buckets), [*by, "bucket"])
        .withColumn(f"{count}_below", F.col("carried") + below([*by, "bucket"], "value")).drop("bucket", "carried")
    )


def _at_most_one(share: Column) -> Column:
    """``share`` without what rounding adds beyond 1; NULL stays NULL."""
    return F.when(share > 1, 1.0).otherwise(share)


def fraud_signal_strength(tx: DataFrame, features: DataFrame) -> DataFrame:
    """signal, n_payments and strength of the seven features and of spending spikes, strongest first.

    Strength is Cramér's V between the signal's groups and the label: 0 if fraud is equally frequent
    in all groups, 1 if the groups tell it exactly. Codes, hours and spikes are grouped by value,
    other features into tenths of the payments; equal values stay together. Payments without the
    value or a label are left out; strength is NULL if the rest lack one of the two labels.
    """
    spikes = previous_amounts(tx).select(
        F.col("is_fraud").cast("double").alias("label"), F.lit(SPIKE).alias("signal"), spike_condition().cast("double").alias("value"))
    values = _long(features, ["label"], "signal").union(spikes).where("label IS NOT NULL AND value IS NOT NULL")
    counts = store_lookup(values.groupBy("signal", (F.col("value") + 0.0).alias("value")).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1.0).alias("n_fraud")))
    totals = counts.groupBy("signal").agg(F.sum("n").alias("n_payments"), F.sum("n_fraud").alias("all_fraud"))
    by_value = F.col("signal").isin(GROUPED_BY_VALUE)
    tenth = F.floor(STRENGTH_GROUPS * F.col("n_below") / F.col("n_payments")).cast("double")
    groups = (
        _with_below(counts, ["signal"], "n").join(F.broadcast(totals), "signal")  # eight rows
        .groupBy("signal", "n_payments", "all_fraud", F.when(by_value, F.col("value")).otherwise(tenth).alias("group"))
        .agg(F.sum("n").alias("n"), F.sum("n_fraud").alias("n_fraud"))
    )
    surplus = lambda seen, labelled: F.try_divide(
        F.pow(seen - F.col("n") * labelled / F.col("n_payments"), F.lit(2)), F.col("n") * labelled / F.col("n_payments"))
    honest = F.col("n_payments") - F.col("all_fraud")
    chi_square = F.sum(surplus(F.col("n_fraud"), F.col("all_fraud")) + surplus(F.col("n") - F.col("n_fraud"), honest))
    found = groups.groupBy("signal").agg(
        F.max("n_payments").alias("n_payments"), _at_most_one(F.sqrt(chi_square / F.max("n_payments"))).alias("strength"))
    every = tx.sparkSession.createDataFrame([(name,) for name in [*FEATURES, SPIKE]], "signal string")
    return every.join(found, "signal", "left").select(
        "signal", F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"), "strength",
    ).orderBy(F.desc_nulls_last("strength"), "signal")


def feature_drift(known: DataFrame, received: DataFrame) -> DataFrame:
    """month, feature, n_payments, n_missing and drift of ``received`` payments against ``known`` ones.

    Both hold the seven features, ``received`` also its ``month``. Drift compares the shares of
    values: for codes, the share that would have to change its code; for other features, the
    largest distance between the two cumulative distributions. 0 means no change, 1 no overlap. It is
    NULL where a side has no values.
    """
    by = ["month", "feature"]
    count = lambda rows, keys: rows.groupBy(*keys, (F.col("value") + 0.0).alias("value")).agg(F.count("*").alias("n"))
    new = store_lookup(count(_long(received, ["month"], "feature"), by))
    sizes = new.groupBy(*by).agg(
        F.sum("n").alias("n_payments"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"))
    present = new.where("value IS NOT NULL")
    old = count(_long(known, [], "feature").where("value IS NOT NULL"), ["feature"])
    # Received values that aren't known count 0, so that every received value has its place among the known ones.
    places = old.union(present.select("feature", "value", F.lit(0).cast("long"))).groupBy("feature", "value").agg(F.sum("n").alias("old"))
    places = store_lookup(places)
    old_total = places.groupBy("feature").agg(F.sum("old").alias("old_total"))
    compared = (
        _with_below(present, by, "n").join(_with_below(places, ["feature"], "old"), ["feature", "value"])
        .join(F.broadcast(old_total), "feature")  # one row per feature
        .join(sizes, by)
    )
    new_total = F.col("n_payments") - F.col("n_missing")
    gap = lambda n, old: F.try_divide(n, new_total) - F.try_divide(old, F.col("old_total"))
    # Between two received values only the known side grows, so the distance is largest at a value or just below one.
    furthest = F.greatest(F.abs(gap(F.col("n_below"), F.col("old_below"))), F.abs(gap(F.col("n_below") + F.col("n"), F.col("old_below") + F.col("old"))))
    surplus = F.greatest(gap(F.col("n"), F.col("old")), F.when(F.col("old_total") > 0, F.lit(0.0)))
    drift = compared.groupBy(*by).agg(F.when(F.col("feature").isin(CODES), F.sum(surplus)).otherwise(F.max(furthest)).alias("drift"))
    return sizes.join(drift, by, "left").select(*by, "n_payments", "n_missing", _at_most_one(F.col("drift")).alias("drift"))
