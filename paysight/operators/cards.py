"""Per-card reports: activity ranking, one card's history, spending spikes and profiles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.rates import fraud_count, rate_pct
from paysight.operators.ordering import asc, desc, ordered
from paysight.operators.sequence import (
    DEFAULT_ROWS_PER_SEGMENT, payment_order, previous_amounts, spike_condition,
)
from paysight.schema import TIME


def for_card(tx: DataFrame, cc_num: int) -> DataFrame:
    """One card's payments; the equality filter reaches the Parquet scan (row-group statistics)."""
    return tx.where(F.col("cc_num") == F.lit(cc_num))


def _card_counts(tx: DataFrame) -> DataFrame:
    return tx.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("total_transactions"), fraud_count().alias("fraud_count")
    )


def top_cards(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k cards with the most payments; ties go to the smaller card number.

    Plans as a per-task top-k over the card counts, so only k rows per task meet.
    """
    counts = tx.groupBy("cc_num").agg(F.count(F.lit(1)).alias("total_transactions"))
    return ordered(counts, [desc("total_transactions"), asc("cc_num")], k)


def busiest_card(tx: DataFrame) -> DataFrame:
    """The single card with the most payments."""
    return top_cards(tx, 1)


def card_activity_rank(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k most active cards with fraud counts and their activity rank among all cards.

    The rank is taken over the k rows after the top-k: every card with a strictly larger
    count is itself among them, so the rank equals the rank over all cards, without
    moving every card into one task.
    """
    top = ordered(_card_counts(tx), [desc("total_transactions"), asc("cc_num")], k)
    rank = F.rank().over(Window.orderBy(F.col("total_transactions").desc())).cast("int")
    return top.select("cc_num", "total_transactions", "fraud_count", rank.alias("rank_by_activity")).orderBy(
        "rank_by_activity", "cc_num"
    )


def top_cards_by_fraud_amount(tx: DataFrame, k: int = 1) -> DataFrame:
    """Cards with the largest exact sum of fraud amounts."""
    sums = (
        tx.where(F.col("is_fraud") & F.col("amt").isNotNull())
        .groupBy("cc_num")
        .agg(F.sum("amt").cast("decimal(20,2)").alias("fraud_amount"))
    )
    return ordered(sums, [desc("fraud_amount"), asc("cc_num")], k)


def card_history(tx: DataFrame, cc_num: int, k: int = 20) -> DataFrame:
    """One card's first k payments in payment order, each with the amount before it.

    The card filter reaches the Parquet scan. Only the first k payments are sorted out
    (a top-k); the previous amount of each is the one before it among those k.
    """
    first_k = ordered(for_card(tx, cc_num).select("cc_num", TIME, "trans_num", "amt", "is_fraud"), payment_order(), k)
    w = Window.orderBy(*payment_order())
    return (
        first_k.withColumn("prev_amt", F.lag("amt").over(w))
        .orderBy(*payment_order())
        .select("cc_num", TIME, "amt", "prev_amt")
    )


def spending_spikes(
    tx: DataFrame, factor: float | Decimal = 5, k: int = 20, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """The k largest payments above ``factor`` times the card's previous payment, by amount."""
    spikes = previous_amounts(tx, rows_per_segment).where(spike_condition(factor))
    return ordered(spikes, [desc("amt"), asc("cc_num"), asc(TIME), asc("prev_amt"), asc("is_fraud")], k)


def all_spending_spikes(
    tx: DataFrame, factor: float | Decimal = 5, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """Every spike, with no limit."""
    return previous_amounts(tx, rows_per_segment).where(spike_condition(factor))


def card_profiles(
    tx: DataFrame, factor: float | Decimal = 5, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """Per card: payments, fraud, spend, first and last payment time and spike count."""
    return previous_amounts(tx, rows_per_segment).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("n_payments"),
        fraud_count().alias("fraud_count"),
        F.sum("amt").cast("decimal(20,2)").alias("total_amount"),
        F.min(TIME).alias("first_payment"),
        F.max(TIME).alias("last_payment"),
        F.count_if(spike_condition(factor)).alias("n_spikes"),
    )


def spike_fraud_share(
    tx: DataFrame, factor: float | Decimal = 5, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """Share of fraud among all spikes, next to the overall fraud rate, in one pass."""
    spike = spike_condition(factor)
    agg = previous_amounts(tx, rows_per_segment).agg(
        F.count_if(spike).alias("n_spikes"),
        F.count_if(spike & F.col("is_fraud")).alias("fraud_spikes"),
        F.count(F.lit(1)).alias("_rows"),
        fraud_count().alias("_fraud_rows"),
    )
    return agg.select(
        "n_spikes", "fraud_spikes",
        rate_pct("fraud_spikes", "n_spikes").alias("spike_fraud_rate_pct"),
        rate_pct("_fraud_rows", "_rows").alias("overall_fraud_rate_pct"),
    )
