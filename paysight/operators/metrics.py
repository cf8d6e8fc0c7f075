"""Classification metrics of scored payments, per model, as DataFrames.

The input has one row per scored payment with ``label`` and ``prediction`` (0.0 or 1.0)
and a fraud ``score``; ``by`` names the model column(s). Everything is a grouped
aggregate except the exact ROC AUC, described at ``roc_auc``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.settings import broadcast_if_small, store_lookup

_CELLS = [(0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp")]


def _binary(c: str) -> Column:
    return F.col(c).isin(0.0, 1.0)


def _cell_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    kept = scored.where(_binary("label") & _binary("prediction"))
    return kept.groupBy(*by).agg(
        *[F.count_if((F.col("label") == lab) & (F.col("prediction") == pred)).alias(name) for lab, pred, name in _CELLS]
    )


def confusion_matrix(scored: DataFrame, by: list[str]) -> DataFrame:
    """Four (label, prediction) cell counts per model, zeros included."""
    cells = F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(name).alias("n"))
        for lab, pred, name in _CELLS
    ])
    return _cell_counts(scored, by).select(*by, F.inline(cells))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, with 0/0 (any division by zero) counted as 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def classification_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per model: classes '0' and '1', 'accuracy', 'macro avg' and 'weighted avg'."""
    tn, fp, fn, tp = (F.col(n) for n in ("tn", "fp", "fn", "tp"))
    base = _cell_counts(scored, by).select(
        *by,
        _ratio(tn, tn + fn).alias("p0"), _ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"), _ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        _ratio(tp + tn, tn + fp + fn + tp).alias("acc"), (tn + fp + fn + tp).alias("total"),
    ).withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1_", _f1(F.col("p1"), F.col("r1")))

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    c = F.col

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * c("s0") + b * c("s1"), c("total"))

    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1_"), c("s1")),
        row("accuracy", F.lit(None), F.lit(None), c("acc"), c("total")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1_")) / 2, c("total")),
        row("weighted avg", weighted(c("p0"), c("p1")), weighted(c("r0"), c("r1")),
            weighted(c("f0"), c("f1_")), c("total")),
    )
    return base.select(*by, F.inline(rows))


def accuracy(scored: DataFrame, by: list[str]) -> DataFrame:
    """Rows with a label and a prediction, and the share where they agree, per model."""
    kept = scored.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def value_bucket(s: Column) -> Column:
    """An order-preserving bucket of a number: 1/1024 of a binary order of magnitude.

    Buckets are narrow where scores crowd (near 0 for most legitimate payments), so no
    bucket holds a large share of the distinct scores; probabilities in [1e-9, 1] use at
    most about 31,000 buckets per model.
    """
    return (
        F.when(s > 0, F.floor(F.log2(s) * 1024))
        .when(s == 0, F.lit(-10_000_000))
        .otherwise(F.lit(-20_000_000) + F.floor(-F.log2(-s) * 1024))
        .cast("long")
    )


def roc_auc(scored: DataFrame, by: list[str]) -> DataFrame:
    """Exact area under the ROC curve per model; tied scores count one half.

    AUC is the share of (positive, negative) pairs where the positive scores higher. It is
    computed from per-score counts of positives and negatives, without sorting all rows in
    one task: scores fall into order-preserving buckets, negatives below a bucket come
    from a running sum over the small per-bucket table, and negatives below a score within
    its bucket from a window partitioned by (model, bucket). ``-0.0`` counts as ``0.0``.
    """
    kept = scored.where(_binary("label") & F.col("score").isNotNull())
    hist = (
        kept.select(*by, (F.col("score") + F.lit(0.0)).alias("_s"), (F.col("label") == 1.0).alias("_pos"))
        .groupBy(*by, "_s")
        .agg(F.count_if("_pos").alias("_p"), F.count_if(~F.col("_pos")).alias("_q"))
        .withColumn("_b", value_bucket(F.col("_s")))
    )
    # Stored once: the buckets and the pairs must come from the same counts.
    hist = store_lookup(hist)
    lower = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        hist.groupBy(*by, "_b")
        .agg(F.sum("_q").alias("_bq"))
        .select(*by, "_b", F.coalesce(F.sum("_bq").over(lower), F.lit(0)).alias("_below_bucket"))
    )
    buckets = broadcast_if_small(buckets)
    within = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    wide = "decimal(38,0)"
    pairs = (
        hist.join(buckets, [*by, "_b"])
        .withColumn("_below", F.col("_below_bucket") + F.coalesce(F.sum("_q").over(within), F.lit(0)))
        .groupBy(*by)
        .agg(
            F.sum("_p").cast("long").alias("n_pos"),
            F.sum("_q").cast("long").alias("n_neg"),
            # Twice the count of won pairs plus tied pairs, exact.
            F.sum(F.lit(2).cast(wide) * F.col("_p").cast(wide) * F.col("_below").cast(wide)
                  + F.col("_p").cast(wide) * F.col("_q").cast(wide)).alias("_twice"),
        )
    )
    auc = F.col("_twice").cast("double") / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    return pairs.select(
        *by, "n_pos", "n_neg", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), auc).alias("roc_auc")
    )


def compare_models(scored: DataFrame, by: list[str]) -> DataFrame:
    """Fraud-class precision, recall and F1 with the ROC AUC, per model, best AUC first."""
    fraud = classification_report(scored, by).where(F.col("class") == "1").select(*by, "precision", "recall", "f1")
    auc = roc_auc(scored, by).select(*by, "roc_auc")
    return fraud.join(auc, by, "full").orderBy(F.col("roc_auc").desc_nulls_last(), *[F.col(b).asc() for b in by])


THRESHOLDS = 100


def threshold_report(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per model and threshold 0.00 to 0.99: flagged, caught, precision, recall and f1.

    A row is flagged if its score lies above the threshold. Rows are counted once by the number
    of thresholds below their score; summing those counts from the top gives every threshold.
    """
    kept = scored.where(_binary("label") & F.col("score").between(0, 1))
    # Multiplying by 100 can be off by one step, so the nearest thresholds are compared exactly.
    sure = F.greatest(F.floor(F.col("score") * THRESHOLDS) - 1, F.lit(0))
    near = [(((sure + k).cast("double") / THRESHOLDS) < F.col("score")).cast("int") for k in range(3)]
    passed = F.least(sure + near[0] + near[1] + near[2], F.lit(THRESHOLDS))
    counts = kept.groupBy(*by, passed.cast("int").alias("step")).agg(
        F.count("*").alias("flagged"), F.count_if(F.col("label") == 1.0).alias("caught"))
    every = counts.select(*by).distinct().select(
        *by, F.explode(F.sequence(F.lit(1), F.lit(THRESHOLDS))).alias("step"), F.lit(0).alias("flagged"), F.lit(0).alias("caught"))
    from_top = Window.partitionBy(*by).orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.union(every).groupBy(*by, "step").agg(F.sum("flagged").alias("flagged"), F.sum("caught").alias("caught")).select(
        *by, "step", *(F.sum(c).over(from_top).alias(c) for c in ("flagged", "caught")),
        F.sum("caught").over(Window.partitionBy(*by)).alias("positives"))
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    flagged, caught, positives = F.col("flagged"), F.col("caught"), F.col("positives")
    return sums.where("step > 0").select(
        *by, ((F.col("step") - 1) / THRESHOLDS).cast("decimal(3,2)").alias("threshold"), "flagged", "caught",
        share(caught, flagged).alias("precision"), share(caught, positives).alias("recall"),
        share(2 * caught, flagged + positives).alias("f1"),
    )
