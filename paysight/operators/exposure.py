"""Where stolen card data may come from, what the models would have caught, and what to review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.rates import pct_share, rate_pct
from paysight.functions.time import month_start
from paysight.schema import TIME
from paysight.settings import broadcast_if_small


def common_purchase_points(tx: DataFrame) -> DataFrame:
    """merchant, month, n_cards, n_hit_cards and hit_pct: how many of the cards suffered fraud later.

    Only payments before a card's first fraud count. Cards whose fraud has no time are left out,
    as are payments without a merchant or a time.
    """
    first = broadcast_if_small(  # cards with fraud only
        tx.where("is_fraud").groupBy("cc_num").agg(F.min(TIME).alias("first_fraud")).withColumn("hit", F.lit(True))
    )
    paid = tx.where(F.col("merchant").isNotNull() & F.col(TIME).isNotNull()).join(first, "cc_num", "left")
    before = paid.where(F.col("hit").isNull() | (F.col(TIME) < F.col("first_fraud")))
    cards = before.groupBy("merchant", month_start().alias("month"), "cc_num").agg(F.max("hit").alias("hit"))
    counts = cards.groupBy("merchant", "month").agg(F.count("*").alias("n_cards"), F.count_if("hit").alias("n_hit_cards"))
    return counts.withColumn("hit_pct", rate_pct("n_hit_cards", "n_cards"))


def fraud_loss_caught(scores: DataFrame, tx: DataFrame) -> DataFrame:
    """Per model of the score log: payments, fraud amount, the part of it that was flagged, false alarms.

    A payment is flagged if any of its predictions is 1, and fraud if any of its stored rows is;
    it counts once, with its largest amount. Both tables are reduced to one row per payment before
    they meet, so repeats change nothing.
    """
    flags = (
        scores.where("prediction IS NOT NULL").repartition("trans_num")
        .groupBy("trans_num", "model_name").agg(F.max(F.col("prediction") == 1.0).alias("flagged"))
    )
    payments = tx.groupBy("trans_num").agg(
        F.coalesce(F.max("is_fraud"), F.lit(False)).alias("fraud"), F.coalesce(F.max("amt"), F.lit(0)).cast("decimal(10,2)").alias("amount")
    )
    total = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")
    sums = flags.join(payments, "trans_num").groupBy("model_name").agg(
        F.count("*").alias("n_payments"),
        total(F.col("fraud")).alias("fraud_amount"),
        total(F.col("fraud") & F.col("flagged")).alias("caught_amount"),
        F.count_if(F.col("flagged") & ~F.col("fraud")).alias("false_alarms"),
    )
    share = pct_share(F.col("caught_amount"), F.col("fraud_amount"), 2)
    return sums.select("model_name", "n_payments", "fraud_amount", "caught_amount", share.alias("caught_pct"), "false_alarms")


def fraud_review_cases(scores: DataFrame, tx: DataFrame, model_name: str) -> DataFrame:
    """cc_num, n_payments, amount_at_risk and the payments that ``model_name`` flagged, one case per card.

    A payment is flagged if any of its predictions is 1 and has its highest score, its earliest time
    and its largest amount; repeated rows change nothing. The most suspicious payments come first. A
    case holds all flagged payments of its card, as the review needs them together.
    """
    valid = F.when(F.col("score").between(0, 1), F.col("score") + 0.0)
    flagged = (
        scores.where(F.col("model_name") == model_name).groupBy("trans_num")
        .agg(F.max(F.col("prediction") == 1.0).alias("flagged"), F.max(valid).alias("score"))
        .where("flagged").select("trans_num", "score")
    )
    payments = tx.select("cc_num", "trans_num", TIME, "amt").join(broadcast_if_small(flagged), "trans_num")
    payments = payments.groupBy("cc_num", "trans_num", "score").agg(F.min(TIME).alias("time"), F.max("amt").alias("amt"))
    # Missing scores last, then the highest first.
    rank = (F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("order"))
    ranked = F.sort_array(F.collect_list(F.struct(*rank, "trans_num", "score", "time", "amt")))
    return payments.groupBy("cc_num").agg(
        F.count("*").alias("n_payments"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(20,2)").alias("amount_at_risk"),
        F.transform(ranked, lambda p: F.struct(p["trans_num"].alias("trans_num"), p["score"].alias("score"),
                                               p["time"].alias("time"), p["amt"].alias("amt"))).alias("payments"),
    )
