"""Fraud reports over the payment table.

Every report is a grouped aggregate: Spark plans it as a partial aggregate in each task and
a final one after shuffling the (small) partial results, so a key holding a large share of
the rows costs no more than any other key. Counts include repeated rows and NULL labels;
a NULL group key is a group of its own.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import geo
from paysight.functions import time as t
from paysight.functions.rates import fraud_count, mean_amount, pct_share, rate_pct, scaled_mean
from paysight.operators.ordering import asc, desc, ordered
from paysight.schema import TIME
from paysight.settings import store_lookup

LABEL = "is_fraud"


def _rate_columns() -> list[Column]:
    return [F.count(F.lit(1)).alias("total"), fraud_count().alias("fraud_count")]


def fraud_rate_by(tx: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows, fraud rows and the rounded fraud percentage per group of ``keys``.

    Columns: the keys, ``total``, ``fraud_count`` and ``fraud_rate_pct`` (exact, rounded
    half away from zero to 2 decimals). With no keys, one row over the whole table.
    """
    grouped = tx.groupBy(*keys) if keys else tx.groupBy()
    return grouped.agg(*_rate_columns()).withColumn("fraud_rate_pct", rate_pct("fraud_count", "total"))


def summed_rates(counts: DataFrame, *keys: str) -> DataFrame:
    """``fraud_rate_by`` from finer groups that already have ``total`` and ``fraud_count``."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "fraud_count")]
    return counts.groupBy(*keys).agg(*sums).withColumn("fraud_rate_pct", rate_pct("fraud_count", "total"))


def overview_page(tx: DataFrame) -> dict[str, DataFrame]:
    """Headline figures and the fraud rates by category and by hour, all from one pass over ``tx``."""
    counts = store_lookup(tx.groupBy("category", t.hour_of_day().alias("hour_of_day")).agg(*_rate_columns()))
    return {
        "headline": summed_rates(counts),
        "fraud_rate_by_category": _highest_rate_first(summed_rates(counts, "category"), "category"),
        "fraud_rate_by_hour": _highest_rate_first(summed_rates(counts, "hour_of_day"), "hour_of_day"),
    }


def deep_dive_page(tx: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """Amounts by label and the fraud rates by gender and by age band, all from one pass over ``tx``."""
    counts = store_lookup(
        tx.groupBy(LABEL, "gender", t.age_group("dob", as_of).alias("age_group")).agg(
            *_rate_columns(), F.sum("amt").alias("amount"), F.count("amt").alias("amounts"),
            F.min("amt").alias("min_amount"), F.max("amt").alias("max_amount"),
        )
    )
    amounts = counts.groupBy(LABEL).agg(
        scaled_mean(F.sum("amount").cast("decimal(20,2)"), F.sum("amounts"), 2, 2, 12).alias("avg_amount"),
        F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"),
    )
    return {
        "amount_stats_by_label": amounts,
        "fraud_rate_by_gender": _highest_rate_first(summed_rates(counts, "gender"), "gender"),
        "fraud_rate_by_age_group": _highest_rate_first(summed_rates(counts, "age_group"), "age_group"),
    }


def _highest_rate_first(df: DataFrame, key: str) -> DataFrame:
    return ordered(df, [desc("fraud_rate_pct"), asc(key)])


def check_loaded_counts(tx: DataFrame) -> DataFrame:
    """All stored rows and the fraud rows: the check after a load."""
    return tx.agg(*_rate_columns())


def overview_kpis(tx: DataFrame) -> DataFrame:
    """Headline figures: payments, fraud payments and fraud rate."""
    return fraud_rate_by(tx)


def fraud_rate_by_category(tx: DataFrame) -> DataFrame:
    """Fraud rate per exact category text, highest first."""
    return _highest_rate_first(fraud_rate_by(tx, "category"), "category")


def fraud_rate_by_gender(tx: DataFrame) -> DataFrame:
    """Fraud rate per exact gender value, highest first."""
    return _highest_rate_first(fraud_rate_by(tx, "gender"), "gender")


def fraud_rate_by_state(tx: DataFrame) -> DataFrame:
    """Fraud rate per holder state, highest first."""
    return _highest_rate_first(fraud_rate_by(tx, "state"), "state")


def fraud_rate_by_age_group(tx: DataFrame, as_of: Column) -> DataFrame:
    """Fraud rate per age band of completed years on ``as_of``, highest first."""
    banded = tx.select(t.age_group("dob", as_of).alias("age_group"), LABEL)
    return _highest_rate_first(fraud_rate_by(banded, "age_group"), "age_group")


def fraud_rate_by_age_group_and_gender(tx: DataFrame, as_of: Column) -> DataFrame:
    """Fraud rate per (age band, gender)."""
    banded = tx.select(t.age_group("dob", as_of).alias("age_group"), "gender", LABEL)
    return fraud_rate_by(banded, "age_group", "gender").orderBy(
        F.col("age_group").asc_nulls_last(), F.col("gender").asc_nulls_last()
    )


def volume_by_hour(tx: DataFrame) -> DataFrame:
    """Payments per wall-clock hour of day, in hour order; a NULL time is its own group."""
    return (
        tx.groupBy(t.hour_of_day().alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("hour_of_day").asc_nulls_last())
    )


def fraud_count_by_hour(tx: DataFrame) -> DataFrame:
    """Payments and fraud payments per hour of day, in hour order."""
    return tx.groupBy(t.hour_of_day().alias("hour_of_day")).agg(*_rate_columns()).orderBy(
        F.col("hour_of_day").asc_nulls_last()
    )


def fraud_rate_by_hour(tx: DataFrame) -> DataFrame:
    """Fraud rate per hour of day, highest rate first."""
    hours = tx.select(t.hour_of_day().alias("hour_of_day"), LABEL)
    return _highest_rate_first(fraud_rate_by(hours, "hour_of_day"), "hour_of_day")


def fraud_rate_by_category_and_hour(tx: DataFrame) -> DataFrame:
    """Fraud rate per (category, hour of day)."""
    keyed = tx.select("category", t.hour_of_day().alias("hour_of_day"), LABEL)
    return fraud_rate_by(keyed, "category", "hour_of_day").orderBy(
        F.col("category").asc_nulls_last(), F.col("hour_of_day").asc_nulls_last()
    )


def fraud_rate_by_weekday_and_hour(tx: DataFrame) -> DataFrame:
    """Fraud rate per (day of week 1 Monday to 7 Sunday, hour of day); NULL times left out."""
    keyed = tx.where(F.col(TIME).isNotNull()).select(
        t.weekday().alias("weekday"), t.hour_of_day().alias("hour_of_day"), LABEL
    )
    return fraud_rate_by(keyed, "weekday", "hour_of_day").orderBy("weekday", "hour_of_day")


def fraud_rate_by_merchant(tx: DataFrame) -> DataFrame:
    """Fraud rate and fraud amount per exact merchant name."""
    fraud_amt = F.coalesce(F.sum(F.when(F.col(LABEL), F.col("amt"))), F.lit(0).cast("decimal(20,2)"))
    return (
        tx.groupBy("merchant")
        .agg(*_rate_columns(), fraud_amt.cast("decimal(20,2)").alias("fraud_amount"))
        .select("merchant", "total", "fraud_count", rate_pct("fraud_count", "total").alias("fraud_rate_pct"),
                "fraud_amount")
    )


def monthly_fraud_trend(tx: DataFrame) -> DataFrame:
    """Payments, fraud and amounts per calendar month; NULL times left out."""
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        tx.where(F.col(TIME).isNotNull())
        .groupBy(t.month_start().alias("month"))
        .agg(
            *_rate_columns(),
            F.coalesce(F.sum("amt"), zero).cast("decimal(20,2)").alias("total_amount"),
            F.coalesce(F.sum(F.when(F.col(LABEL), F.col("amt"))), zero).cast("decimal(20,2)").alias("fraud_amount"),
        )
        .select("month", "total", "fraud_count", rate_pct("fraud_count", "total").alias("fraud_rate_pct"),
                "total_amount", "fraud_amount")
        .orderBy("month")
    )


def fraud_amount_by_category(tx: DataFrame) -> DataFrame:
    """Fraud losses per category and their share of all fraud losses.

    The share divides by the sum over the per-category result, one row per category, so
    the window that forms the total runs over that small aggregate, not over payments.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    per_category = tx.groupBy("category").agg(
        fraud_count().alias("fraud_count"),
        F.coalesce(F.sum(F.when(F.col(LABEL), F.col("amt"))), zero).cast("decimal(20,2)").alias("fraud_amount"),
    )
    overall = F.sum("fraud_amount").over(Window.partitionBy())
    return per_category.select(
        "category", "fraud_count", "fraud_amount",
        pct_share(F.col("fraud_amount"), overall, 2).alias("share_pct"),
    ).orderBy(F.col("fraud_amount").desc(), F.col("category").asc_nulls_last())


def amount_band_low(amount: str = "amt") -> Column:
    """Lower edge of an amount's band: 0 below 1 dollar, else the largest power of two <= amount.

    The logarithm only proposes the exponent; exact comparisons with powers of two decide
    it, so an amount that is exactly a power of two is never put one band too low.
    Negative amounts (refunds) and NULL amounts have no lower edge.
    """
    a = F.col(amount).cast("double")
    k = F.floor(F.log2(a))
    k = F.when(F.pow(F.lit(2.0), k) > a, k - 1).when(F.pow(F.lit(2.0), k + 1) <= a, k + 1).otherwise(k)
    return F.when(a >= 1, F.pow(F.lit(2.0), k)).when(a >= 0, F.lit(0.0)).cast("decimal(12,2)")


def fraud_rate_by_amount_band(tx: DataFrame) -> DataFrame:
    """Fraud rate per amount band: [0, 1), [1, 2), [2, 4), [4, 8), ... dollars.

    Refunds (negative amounts) form one band with ``band_low`` NULL and ``band_high`` 0;
    NULL amounts form a band with both edges NULL.
    """
    low = amount_band_low()
    high = (
        F.when(F.col("amt") < 0, F.lit(0))
        .when(F.col("amt") < 1, F.lit(1))
        .otherwise(low * 2)
        .cast("decimal(12,2)")
    )
    banded = tx.select(low.alias("band_low"), high.alias("band_high"), LABEL)
    return fraud_rate_by(banded, "band_low", "band_high").orderBy(
        F.col("band_high").asc_nulls_last(), F.col("band_low").asc_nulls_first()
    )


def fraud_rate_by_distance_band(tx: DataFrame, band_miles: int = 10) -> DataFrame:
    """Fraud rate per band of home-to-merchant haversine distance, ``band_miles`` wide.

    ``band_start`` is the band's lower edge in whole miles; payments with a missing
    coordinate form a band with ``band_start`` NULL.
    """
    start = (F.floor(geo.haversine_miles() / F.lit(band_miles)) * F.lit(band_miles)).cast("int")
    banded = tx.select(start.alias("band_start"), LABEL)
    return fraud_rate_by(banded, "band_start").orderBy(F.col("band_start").asc_nulls_last())


def amount_stats_by_label(tx: DataFrame) -> DataFrame:
    """Mean (exact, rounded once to cents), smallest and largest amount per label."""
    return tx.groupBy(LABEL).agg(
        mean_amount().alias("avg_amount"),
        F.min("amt").alias("min_amount"),
        F.max("amt").alias("max_amount"),
    )


def avg_amount_by_label(tx: DataFrame) -> DataFrame:
    """Mean amount per label, exact and rounded once to cents."""
    return tx.groupBy(LABEL).agg(mean_amount().alias("avg_amount"))


def location_diff_by_label(tx: DataFrame) -> DataFrame:
    """Mean |dlat| + |dlong| per label, exact, rounded once to 4 decimals."""
    offset = geo.location_diff()
    return tx.groupBy(LABEL).agg(
        scaled_mean(F.sum(offset), F.count(offset), 6, 4, 14).alias("avg_location_diff")
    )


def distance_by_label(tx: DataFrame) -> DataFrame:
    """Mean law-of-cosines distance in miles per label, rounded to 2 decimals."""
    return tx.groupBy(LABEL).agg(F.round(F.avg(geo.cosine_miles()), 2).alias("avg_distance_miles"))


def distance_by_category(tx: DataFrame) -> DataFrame:
    """Mean haversine distance per (category, label), with the number of measured rows."""
    dist = geo.haversine_miles()
    return tx.groupBy("category", LABEL).agg(
        F.count(dist).alias("n"), F.round(F.avg(dist), 2).alias("avg_distance_miles")
    )


def rate_series(rows: DataFrame, key: str) -> DataFrame:
    """Unrounded fraud percentage per value of ``key``, over rows with a key and a label.

    The chart series: rows without a label are left out of the share, unlike the rounded
    reports, which count them as not fraud.
    """
    kept = rows.where(F.col(key).isNotNull() & F.col(LABEL).isNotNull())
    return kept.groupBy(key).agg((F.lit(100.0) * fraud_count() / F.count(F.lit(1))).alias("fraud_rate_pct"))


def hourly_rate_series(tx: DataFrame) -> DataFrame:
    """Unrounded fraud percentage per hour, over rows with a time and a label, in hour order."""
    return rate_series(exploration_rows(tx), "hour_of_day").orderBy("hour_of_day")


def category_rate_series(tx: DataFrame) -> DataFrame:
    """Unrounded fraud percentage per category, over rows with a category and a label."""
    return rate_series(tx, "category").orderBy(F.col("fraud_rate_pct").desc(), F.col("category").asc())


def top_fraud_categories(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the highest rounded fraud rate."""
    rates = fraud_rate_by(tx, "category").select("category", "fraud_rate_pct")
    return ordered(rates, [desc("fraud_rate_pct"), asc("category")], k)


def fraud_payments(tx: DataFrame) -> DataFrame:
    """Every payment labelled as fraud, unchanged."""
    return tx.where(F.col(LABEL))


def payments_below_cap(tx: DataFrame, cap: float = 2000) -> DataFrame:
    """Payments with an amount strictly below ``cap``; the filter reaches the Parquet scan."""
    return tx.where(F.col("amt") < F.lit(Decimal(str(cap))))


def exploration_rows(tx: DataFrame) -> DataFrame:
    """Category, amount, label and hour of day per payment."""
    return tx.select("category", "amt", LABEL, t.hour_of_day().alias("hour_of_day"))


def payment_distances(tx: DataFrame) -> DataFrame:
    """Per payment: offset in degrees and distances by the cosine law and the haversine formula."""
    return tx.select(
        "trans_num",
        geo.location_diff().alias("location_diff"),
        geo.cosine_miles().alias("cosine_miles"),
        geo.haversine_miles().alias("haversine_miles"),
    )


def payment_ages(tx: DataFrame, as_of: Column) -> DataFrame:
    """Per payment: age in completed years, its band, and the model's day-based age."""
    return tx.select(
        "trans_num",
        "dob",
        t.age_years("dob", as_of).alias("age_years"),
        t.age_group("dob", as_of).alias("age_group"),
        t.age_feature("dob", as_of).alias("age_feature"),
    )
