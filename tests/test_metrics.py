"""Metrics on hand-made scores, and the bucketed exact AUC against a brute-force pair count."""

from __future__ import annotations

import random

from paysight.operators import metrics


def _scored(spark, pos, neg, threshold=0.5):
    rows = [("m", 1.0, 1.0 if s > threshold else 0.0, s) for s in pos]
    rows += [("m", 0.0, 1.0 if s > threshold else 0.0, s) for s in neg]
    return spark.createDataFrame(rows, "model string, label double, prediction double, score double")


def test_confusion_report_accuracy_and_auc(spark):
    df = _scored(spark, [0.9, 0.6, 0.4], [0.6, 0.5, 0.3, 0.2, 0.1])
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(df, ["model"]).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 1, (1.0, 0.0): 1, (1.0, 1.0): 2}
    report = {r["class"]: r for r in metrics.classification_report(df, ["model"]).collect()}
    assert abs(report["1"].precision - 2 / 3) < 1e-12 and abs(report["1"].recall - 2 / 3) < 1e-12
    assert abs(report["1"].f1 - 2 / 3) < 1e-12 and report["1"].support == 3
    assert report["accuracy"].precision is None and report["accuracy"].f1 == 0.75
    assert metrics.accuracy(df, ["model"]).first().accuracy == 0.75
    assert abs(metrics.roc_auc(df, ["model"]).first().roc_auc - 5 / 6) < 1e-12


def test_no_positive_prediction_gives_zero_precision(spark):
    df = _scored(spark, [0.2, 0.1], [0.3, 0.05], threshold=0.9)
    report = {r["class"]: r for r in metrics.classification_report(df, ["model"]).collect()}
    assert report["1"].precision == 0.0 and report["1"].f1 == 0.0


def test_auc_needs_both_classes_and_treats_negative_zero_as_zero(spark):
    one_class = _scored(spark, [0.3, 0.7], [])
    assert metrics.roc_auc(one_class, ["model"]).first().roc_auc is None
    signed = _scored(spark, [0.0], [-0.0])
    assert metrics.roc_auc(signed, ["model"]).first().roc_auc == 0.5


def test_bucketed_auc_equals_pair_count_with_many_ties(spark):
    rng = random.Random(7)
    values = [0.0, 1e-9, 3e-7, 0.01, 0.25, 0.5, 0.5000001, 0.99, 1.0]
    pos = [rng.choice(values) if rng.random() < 0.5 else round(rng.random(), 2) for _ in range(300)]
    neg = [rng.choice(values) if rng.random() < 0.5 else round(rng.random() ** 3, 2) for _ in range(900)]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = metrics.roc_auc(_scored(spark, pos, neg), ["model"]).first()
    assert (got.n_pos, got.n_neg) == (300, 900)
    assert abs(got.roc_auc - won / (300 * 900)) < 1e-12
