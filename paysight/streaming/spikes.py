"""Spending spikes flagged as payments stream in, in payment-time order even for late rows.

A new payment changes the previous amount of the payment after it, so a card's spikes
from its earliest new payment onward may change; everything before stays as it was. Each
micro-batch (epoch) therefore:

1. stores its payments durably (``seen/epoch=<n>``, the per-card history),
2. records, per card it touched, the position of its earliest new payment (``touched``),
3. re-sorts only each touched card's *tail* from that position onward, together with the
   one stored payment just before it, using the skew-safe previous-amount operator, and
   stores the tail's spikes (``spikes``). For a card whose new payments all follow its
   last stored one, the tail is the new payments and the payment before it comes from a
   small per-card state of last payments (``last``); only cards with a late payment read
   their stored history (a ``max_by`` aggregate finds the payment before, no sort).

A spike stored at an epoch stays valid until a later epoch touches its card at or before
its position; the current set keeps exactly those. Every write is keyed by the epoch and
skipped when already complete, so a replayed batch or a restarted query neither loses
nor doubles anything, and nothing is ever deleted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.operators.sequence import DEFAULT_ROWS_PER_SEGMENT, order_key, previous_amounts, spike_condition
from paysight.schema import TIME
from paysight.settings import broadcast_if_small
from paysight.sources.store import exists, write_once
from paysight.streaming.sources import payment_stream, run_available

STATE_COLUMNS = ["cc_num", TIME, "trans_num", "amt", "is_fraud"]
OUTPUT_COLUMNS = ["cc_num", TIME, "amt", "is_fraud", "prev_amt"]


def _tag(epoch: int) -> str:
    return f"epoch={epoch:09d}"


def _last_rows(spark: SparkSession, folder: str, epoch: int, cards: DataFrame, like: DataFrame) -> DataFrame:
    """The last stored payment (in payment order) of each of ``cards`` before ``epoch``."""
    if not exists(spark, f"{folder}/last"):
        return like.limit(0).select(*STATE_COLUMNS).withColumn("_last_key", order_key())
    return (
        spark.read.parquet(f"{folder}/last").where(F.col("epoch") < epoch)
        .join(cards.select("cc_num"), "cc_num", "left_semi")
        .groupBy("cc_num")
        .agg(F.max_by(F.struct(*STATE_COLUMNS), order_key()).alias("_r"))
        .select("_r.*")
        .withColumn("_last_key", order_key())
    )


def update_spikes(spark: SparkSession, batch: DataFrame, epoch: int, folder: str,
                  factor: float | Decimal = 5, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT) -> None:
    """Fold one micro-batch of payments into the stored history and spike set.

    Cards whose new payments all come after their last stored one (the usual case) need
    only that last payment, kept in a small per-card state (``last``); only cards that
    received a late payment read their stored history from the late payment onward.
    """
    tag = _tag(epoch)
    write_once(batch.select(*STATE_COLUMNS), f"{folder}/seen/{tag}")
    new = spark.read.parquet(f"{folder}/seen/{tag}")
    write_once(new.groupBy("cc_num").agg(F.min(order_key()).alias("from_key")), f"{folder}/touched/{tag}")
    starts = broadcast_if_small(spark.read.parquet(f"{folder}/touched/{tag}"))
    last = broadcast_if_small(_last_rows(spark, folder, epoch, starts, new))

    cards = starts.join(last.select("cc_num", "_last_key"), "cc_num", "left")
    in_order = broadcast_if_small(
        cards.where(F.col("_last_key").isNull() | (F.col("from_key") > F.col("_last_key"))).select("cc_num"))
    late = broadcast_if_small(
        cards.where(F.col("_last_key").isNotNull() & (F.col("from_key") <= F.col("_last_key")))
        .select("cc_num", "from_key"))

    fresh = new.join(in_order, "cc_num", "left_semi").select(*STATE_COLUMNS, F.lit(True).alias("_tail"))
    fresh_before = last.join(in_order, "cc_num", "left_semi").select(*STATE_COLUMNS, F.lit(False).alias("_tail"))
    history = spark.read.parquet(f"{folder}/seen").where(F.col("epoch") <= epoch).drop("epoch").join(late, "cc_num")
    tail = history.where(order_key() >= F.col("from_key")).select(*STATE_COLUMNS, F.lit(True).alias("_tail"))
    before = (
        history.where(order_key() < F.col("from_key"))
        .groupBy("cc_num")
        .agg(F.max_by(F.struct(*STATE_COLUMNS), order_key()).alias("_r"))
        .select("_r.*", F.lit(False).alias("_tail"))
    )
    parts = fresh.unionByName(fresh_before).unionByName(tail).unionByName(before)
    recomputed = previous_amounts(parts, rows_per_segment, extra=("trans_num", "_tail"))
    write_once(recomputed.where(F.col("_tail") & spike_condition(factor)).select(*OUTPUT_COLUMNS, "trans_num"),
               f"{folder}/spikes/{tag}")

    # Per-card state: the last payment of every touched card after this batch.
    latest = (
        last.select(*STATE_COLUMNS).unionByName(new.select(*STATE_COLUMNS))
        .groupBy("cc_num")
        .agg(F.max_by(F.struct(*STATE_COLUMNS), order_key()).alias("_r"))
        .select("_r.*")
    )
    write_once(latest, f"{folder}/last/{tag}")


def current_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored spikes not yet superseded by a later epoch that touched their card before them."""
    touched = spark.read.parquet(f"{folder}/touched")
    later = Window.partitionBy("cc_num").orderBy(F.col("epoch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cover = touched.select("cc_num", "epoch", F.min("from_key").over(later).alias("_later_from"))
    spikes = spark.read.parquet(f"{folder}/spikes")
    return (
        spikes.join(cover, ["cc_num", "epoch"])
        .where(F.col("_later_from").isNull() | (order_key() < F.col("_later_from")))
        .select(*OUTPUT_COLUMNS)
    )


def spike_stream(spark: SparkSession, source: str, folder: str, factor: float | Decimal = 5,
                 files_per_batch: int | None = None, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Run over all payment files available under ``source``; returns the current spike set."""

    def handle(batch: DataFrame, epoch: int) -> None:
        update_spikes(spark, batch, epoch, folder, factor, rows_per_segment)

    run_available(payment_stream(spark, source, files_per_batch), handle, f"{folder}/checkpoint")
    return current_spikes(spark, folder)
