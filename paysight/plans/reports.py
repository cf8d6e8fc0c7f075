"""Report jobs: each reads the payment table of a data folder and returns one report.

The functions take ``(spark, data_dir)`` plus the report's parameters with their defaults,
so they can be scheduled as they are.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from paysight.operators import bursts, cards, distribution, exposure, history, holders, locations, quality, reports
from paysight.settings import as_of_date, new_run_folder
from paysight.sources.tables import TRANSACTIONS, read_table, read_transactions


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir)


def check_loaded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored payments and the fraud payments: the check after a load."""
    return reports.check_loaded_counts(_tx(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: payments, fraud payments and the fraud rate."""
    return reports.overview_kpis(_tx(spark, data_dir))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per merchant category, highest first."""
    return reports.fraud_rate_by_category(_tx(spark, data_dir))


def fraud_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per holder gender value, highest first."""
    return reports.fraud_rate_by_gender(_tx(spark, data_dir))


def fraud_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per holder state, highest first."""
    return reports.fraud_rate_by_state(_tx(spark, data_dir))


def fraud_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and fraud amount per merchant name."""
    return reports.fraud_rate_by_merchant(_tx(spark, data_dir))


def fraud_rate_by_age_group(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Fraud rate per holder age band on the run date, highest first."""
    return reports.fraud_rate_by_age_group(_tx(spark, data_dir), as_of_date(spark, as_of))


def fraud_rate_by_age_group_and_gender(
    spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Fraud rate per holder age band and gender."""
    return reports.fraud_rate_by_age_group_and_gender(_tx(spark, data_dir), as_of_date(spark, as_of))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per hour of day, in hour order."""
    return reports.volume_by_hour(_tx(spark, data_dir))


def fraud_count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and fraud payments per hour of day, in hour order."""
    return reports.fraud_count_by_hour(_tx(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per hour of day, highest first."""
    return reports.fraud_rate_by_hour(_tx(spark, data_dir))


def fraud_rate_by_category_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per merchant category and hour of day."""
    return reports.fraud_rate_by_category_and_hour(_tx(spark, data_dir))


def fraud_rate_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per day of week and hour of day."""
    return reports.fraud_rate_by_weekday_and_hour(_tx(spark, data_dir))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, fraud payments, fraud rate and amounts per calendar month."""
    return reports.monthly_fraud_trend(_tx(spark, data_dir))


def fraud_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud losses per category and their share of all fraud losses."""
    return reports.fraud_amount_by_category(_tx(spark, data_dir))


def amount_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, smallest and largest amount for fraud and legitimate payments."""
    return reports.amount_stats_by_label(_tx(spark, data_dir))


def avg_amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount of fraud and legitimate payments."""
    return reports.avg_amount_by_label(_tx(spark, data_dir))


def location_diff_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean home-to-merchant offset in degrees per label."""
    return reports.location_diff_by_label(_tx(spark, data_dir))


def distance_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean law-of-cosines distance in miles from home to merchant per label."""
    return reports.distance_by_label(_tx(spark, data_dir))


def distance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean haversine distance from home to merchant per category and label."""
    return reports.distance_by_category(_tx(spark, data_dir))


def hourly_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded fraud percentage per hour of day, for the hourly chart."""
    return reports.hourly_rate_series(_tx(spark, data_dir))


def category_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded fraud percentage per category, highest first, for the category chart."""
    return reports.category_rate_series(_tx(spark, data_dir))


def top_fraud_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k categories with the highest rounded fraud rate."""
    return reports.top_fraud_categories(_tx(spark, data_dir), k)


def fraud_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payments labelled as fraud."""
    return reports.fraud_payments(_tx(spark, data_dir))


def payments_below_cap(spark: SparkSession, data_dir: str, cap: float | Decimal = 2000) -> DataFrame:
    """Payments with an amount strictly below ``cap``, as used for the amount chart."""
    return reports.payments_below_cap(_tx(spark, data_dir), cap)


def exploration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, amount, label and hour of day of every payment."""
    return reports.exploration_rows(_tx(spark, data_dir))


def payment_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: offset in degrees and distances by the cosine law and the haversine formula."""
    return reports.payment_distances(_tx(spark, data_dir))


def payment_ages(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Per payment: holder age in completed years, its band and the model's day-based age."""
    return reports.payment_ages(_tx(spark, data_dir), as_of_date(spark, as_of))


def top_cards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k cards with the most payments."""
    return cards.top_cards(_tx(spark, data_dir), k)


def busiest_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card with the most payments."""
    return cards.busiest_card(_tx(spark, data_dir))


def card_activity_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most active cards with fraud counts and their rank among all cards."""
    return cards.card_activity_rank(_tx(spark, data_dir), k)


def top_cards_by_fraud_amount(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k cards with the largest total fraud amount."""
    return cards.top_cards_by_fraud_amount(_tx(spark, data_dir), k)


def card_history(spark: SparkSession, data_dir: str, cc_num: int | None = None, k: int = 20) -> DataFrame:
    """One card's first payments; without ``cc_num``, the card with the most payments."""
    tx = _tx(spark, data_dir)
    if cc_num is None:
        cc_num = cards.busiest_card(tx).first()["cc_num"]
    return cards.card_history(tx, cc_num, k)


def previous_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the amount of the same card's previous payment."""
    return cards.previous_amounts(_tx(spark, data_dir))


def spending_spikes(spark: SparkSession, data_dir: str, factor: float = 5, k: int = 20) -> DataFrame:
    """The k largest payments above ``factor`` times the card's previous payment."""
    return cards.spending_spikes(_tx(spark, data_dir), factor, k)


def card_profiles(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Per card: payments, fraud, spend, first and last payment time and spending spikes."""
    return cards.card_profiles(_tx(spark, data_dir), factor)


def spike_fraud_share(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """How often spending spikes are fraud, next to the overall fraud rate."""
    return cards.spike_fraud_share(_tx(spark, data_dir), factor)


def amount_box_stats(spark: SparkSession, data_dir: str, cap: float = 2000) -> DataFrame:
    """Box-plot figures of amounts below ``cap`` for fraud and legitimate payments."""
    return distribution.amount_box_stats(_tx(spark, data_dir), cap)


def amount_outliers(spark: SparkSession, data_dir: str, cap: float = 2000) -> DataFrame:
    """The payments drawn beyond the whiskers of the amount box plot."""
    return distribution.amount_outliers(_tx(spark, data_dir), cap)


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles per label, without a cap, at bounded rank error."""
    return distribution.approx_amount_quartiles(_tx(spark, data_dir))


def approx_median_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median amount per category."""
    return distribution.approx_median_amount_by_category(_tx(spark, data_dir))


def approx_distinct_cards_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct cards per category."""
    return distribution.approx_distinct_cards_by_category(_tx(spark, data_dir))


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment table without exact repeats."""
    return quality.deduplicate_transactions(_tx(spark, data_dir))


def duplicate_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids stored more than once, their versions and whether their labels disagree."""
    return quality.duplicate_payment_report(_tx(spark, data_dir))


def card_holder_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose holder fields disagree across payments."""
    return quality.card_holder_conflicts(_tx(spark, data_dir))


def list_transaction_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment table's column names and types as stored, in table order."""
    return quality.list_transaction_columns(read_table(spark, data_dir, TRANSACTIONS))


def fraud_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per power-of-two dollar band of the amount."""
    return reports.fraud_rate_by_amount_band(_tx(spark, data_dir))


def card_burst_report(spark: SparkSession, data_dir: str, gap_seconds: int = 600, min_payments: int = 3) -> DataFrame:
    """Runs of at least ``min_payments`` payments on a card, each within ``gap_seconds`` of the last."""
    return bursts.card_bursts(_tx(spark, data_dir), gap_seconds, min_payments)


def fraud_rate_by_distance_band(spark: SparkSession, data_dir: str, band_miles: int = 10) -> DataFrame:
    """Fraud rate per band of home-to-merchant distance, ``band_miles`` wide."""
    return reports.fraud_rate_by_distance_band(_tx(spark, data_dir), band_miles)


def merchant_location_outliers(spark: SparkSession, data_dir: str, factor: float = locations.DEFAULT_FACTOR,
                               min_miles: float = locations.DEFAULT_MIN_MILES) -> DataFrame:
    """Payments whose merchant is far from the card's usual merchant area."""
    return locations.merchant_location_outliers(_tx(spark, data_dir), factor, min_miles)


def build_card_holders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The card-holder table, one row per card, written to ``target`` or a fresh folder."""
    path = f"{target or new_run_folder(spark, 'build_card_holders')}/card_holders"
    holders.build_card_holders(_tx(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants and months where many cards paid that suffered fraud later."""
    return exposure.common_purchase_points(_tx(spark, data_dir))


def burst_features(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Per payment, the size and duration so far of its card's current burst of payments."""
    return bursts.burst_features(_tx(spark, data_dir), gap_minutes)


def payment_history_features(spark: SparkSession, data_dir: str, days: int = history.HISTORY_DAYS,
                             label_delay: int = history.LABEL_DELAY_DAYS) -> DataFrame:
    """Per payment, what was known beforehand of its card's spending and its merchant's fraud."""
    return history.payment_history_features(_tx(spark, data_dir), days, label_delay)
