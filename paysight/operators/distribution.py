"""Amount distributions: exact box-plot figures, their outliers and approximate quantiles.

Exact quartiles are taken from a histogram of distinct amounts per label rather than from
the payments: the histogram is a partial aggregate, so a label holding most payments does
not hold them in one task, and amounts below a cap have a bounded number of distinct
values (whole cents). Cumulative counts over that histogram locate the order statistics.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.settings import broadcast_if_small, store_lookup

LABEL = "is_fraud"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _kept(tx: DataFrame, cap: float | Decimal) -> DataFrame:
    return tx.where(
        F.col("amt").isNotNull() & (F.col("amt") < F.lit(Decimal(str(cap)))) & F.col(LABEL).isNotNull()
    )


def _histogram(kept: DataFrame) -> DataFrame:
    return kept.groupBy(LABEL, "amt").agg(F.count(F.lit(1)).alias("_c"))


def amount_box_stats(tx: DataFrame, cap: float | Decimal = 2000) -> DataFrame:
    """n, quartiles (linear interpolation at p*(n-1)) and whiskers of amounts below ``cap``.

    whisker_low is the smaller of q1 and the smallest amount at or above q1 - 1.5 IQR;
    whisker_high the larger of q3 and the largest amount at or below q3 + 1.5 IQR.
    """
    # Distinct amounts below the cap are whole cents, so the histogram is bounded; it is
    # stored once because both the quartiles and the whiskers read it.
    hist = store_lookup(_histogram(_kept(tx, cap)))
    running = Window.partitionBy(LABEL).orderBy("amt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        LABEL, "amt", "_c",
        F.sum("_c").over(Window.partitionBy(LABEL)).alias("_n"),
        F.sum("_c").over(running).alias("_end"),
    ).withColumn("_start", F.col("_end") - F.col("_c"))

    aggs = [F.first("_n").alias("n")]
    for name, p in QUARTILES.items():
        pos = F.col("_n").cast("double") - 1
        for side, fn in (("lo", F.floor), ("hi", F.ceil)):
            idx = fn(pos * F.lit(p))
            aggs.append(
                F.max(F.when((F.col("_start") <= idx) & (idx < F.col("_end")), F.col("amt").cast("double")))
                .alias(f"_{name}_{side}")
            )
    per_label = ranked.groupBy(LABEL).agg(*aggs)
    quart = [LABEL, F.col("n").cast("long").alias("n")]
    for name, p in QUARTILES.items():
        pos = (F.col("n").cast("double") - 1) * F.lit(p)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        quart.append((lo + frac * (hi - lo)).alias(name))
    # One row per label (at most three): computed once, then broadcast.
    quartiles = broadcast_if_small(per_label.select(*quart).withColumn("_iqr", F.col("q3") - F.col("q1")))

    fenced = hist.join(quartiles, LABEL).groupBy(LABEL).agg(
        F.min(F.when(F.col("amt").cast("double") >= F.col("q1") - 1.5 * F.col("_iqr"), F.col("amt").cast("double")))
        .alias("_low"),
        F.max(F.when(F.col("amt").cast("double") <= F.col("q3") + 1.5 * F.col("_iqr"), F.col("amt").cast("double")))
        .alias("_high"),
    )
    return quartiles.join(fenced, LABEL).select(
        LABEL, "n", "q1", "median", "q3",
        F.least(F.col("q1"), F.col("_low")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_high")).alias("whisker_high"),
    )


def amount_outliers(tx: DataFrame, cap: float | Decimal = 2000) -> DataFrame:
    """Payments below ``cap`` drawn beyond the whiskers of their label's box."""
    box = F.broadcast(amount_box_stats(tx, cap).select(LABEL, "whisker_low", "whisker_high"))
    amt = F.col("amt").cast("double")
    return (
        _kept(tx, cap)
        .select("trans_num", LABEL, "amt")
        .join(box, LABEL)
        .where((amt < F.col("whisker_low")) | (amt > F.col("whisker_high")))
        .select("trans_num", LABEL, "amt")
    )


def approx_amount_quartiles(tx: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartiles per label at rank error n / ``accuracy``, with no cap on amounts."""
    kept = tx.where(F.col("amt").isNotNull() & F.col(LABEL).isNotNull())
    q = F.percentile_approx("amt", [0.25, 0.5, 0.75], accuracy)
    return kept.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        LABEL, "n",
        F.col("_q")[0].cast("decimal(10,2)").alias("q1"),
        F.col("_q")[1].cast("decimal(10,2)").alias("median"),
        F.col("_q")[2].cast("decimal(10,2)").alias("q3"),
    )


def approx_median_amount_by_category(tx: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Median amount per category at rank error n / ``accuracy``."""
    return (
        tx.where(F.col("amt").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("amt", 0.5, accuracy).cast("decimal(10,2)").alias("median_amount"),
        )
    )


def approx_distinct_cards_by_category(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct cards per category (HyperLogLog++ sketches).

    The estimate is kept within its known bounds: at least 1, at most the group's rows.
    """
    return tx.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("cc_num", rsd).alias("_estimate"),
    ).select("category", "n_rows", F.greatest(F.lit(1), F.least("_estimate", "n_rows")).alias("approx_cards"))
