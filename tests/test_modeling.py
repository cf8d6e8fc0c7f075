"""Features, split, weights, scaling and models: exact counts, laws and an independent solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysight.operators import features as fx
from paysight.operators import metrics, models
from paysight.operators.split import class_quotas, stratified_split
from paysight.plans import modeling
from paysight.plans.modeling import ModelingRun, score_payments_of, train_and_compare_models
from paysight.sources.loading import validate_lines
from paysight.sources.tables import read_table
from tests.conftest import data_dir


def test_quotas_follow_largest_remainder():
    assert class_quotas({0.0: 90, 1.0: 10}, 0.2) == {0.0: 18, 1.0: 2}
    assert class_quotas({0.0: 7, 1.0: 3}, 0.25) == {0.0: 2, 1.0: 1}
    assert class_quotas({0.0: 1, 1.0: 1}, 0.5) == {0.0: 0, 1.0: 1}


def _rows(spark, n_neg, n_pos):
    data = [(f"t{i}", 0.0, i % 24, float(i)) for i in range(n_neg)]
    data += [(f"p{i}", 1.0, 23, 900.0 + i) for i in range(n_pos)]
    return spark.createDataFrame(data, "trans_num string, label double, hour_of_day int, amt double")


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = _rows(spark, 900, 100)
    a = stratified_split(rows.repartition(3), buckets=16)
    b = stratified_split(rows.repartition(11), buckets=16)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {(r.label, r.is_test): r.n for r in a.groupBy("label", "is_test").agg(F.count("*").alias("n")).collect()}
    assert counts[(0.0, True)] == 180 and counts[(1.0, True)] == 20
    assert counts[(0.0, False)] == 720 and counts[(1.0, False)] == 80


def test_weights(spark):
    train = _rows(spark, 90, 10)
    balanced = {r.label: (r.w, r.s) for r in fx.balanced_weights(train).groupBy("label").agg(
        F.first("weight").alias("w"), F.sum("weight").alias("s")).collect()}
    assert abs(balanced[0.0][0] - 100 / 180) < 1e-12 and balanced[1.0][0] == 5.0
    assert abs(balanced[0.0][1] - 50) < 1e-9 and abs(balanced[1.0][1] - 50) < 1e-9
    positive = {r.label: r.weight for r in fx.positive_weight(train).select("label", "weight").distinct().collect()}
    assert positive == {0.0: 1.0, 1.0: 9.0}


def test_scaling_uses_training_rows_only(spark):
    rows = [(f"r{i}", False, 0.0, *([v] * 7)) for i, v in enumerate([1.0, 2.0, 3.0])]
    rows.append(("test", True, 1.0, *([100.0] * 7)))
    cols = "trans_num string, is_test boolean, label double, " + ", ".join(f"{f} double" for f in fx.FEATURES)
    split = spark.createDataFrame(rows, cols).withColumn("city_pop", F.lit(5.0))
    stats = fx.scaling_stats(split)
    got = fx.standardize(split, stats).orderBy("trans_num").collect()
    assert [round(r.amt, 4) for r in got[:3]] == [-1.2247, 0.0, 1.2247]
    assert all(r.city_pop == 0.0 for r in got)


def _newton_logistic(x, y, w, iters=50):
    """Weighted log-loss sum plus 0.5 * ||beta||^2 (intercept free), by Newton's method."""
    n, d = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ theta))
        grad = a.T @ (w * (p - y)) + reg @ theta
        hess = (a * (w * p * (1 - p))[:, None]).T @ a + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_logistic_matches_an_independent_newton_solution(spark):
    run = ModelingRun(spark, data_dir("sf0.01"))
    train = fx.balanced_weights(run.standardized.where(~F.col("is_test")))
    model = models.train_logistic(train)
    rows = train.select(*fx.FEATURES, "label", "weight").collect()
    x = np.array([[r[f] for f in fx.FEATURES] for r in rows])
    theta = _newton_logistic(x, np.array([r.label for r in rows]), np.array([r.weight for r in rows]))
    got = np.array([c for _, c in models.logistic_terms(model)])
    assert np.allclose(got, theta, atol=1e-4), (got, theta)


@pytest.fixture(scope="module")
def small_run(spark):
    return ModelingRun(spark, data_dir("sf0.001"))


def test_scores_cover_the_same_test_rows_for_every_model(small_run):
    scored = score_payments_of(small_run)
    per_model = {r.model: r.n for r in scored.groupBy("model").agg(F.count("*").alias("n")).collect()}
    assert len(per_model) == 3 and len(set(per_model.values())) == 1
    assert per_model[models.LOGISTIC] == small_run.test_rows().count()
    bad = scored.where((F.col("score") < 0) | (F.col("score") > 1)
                       | ((F.col("score") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_tree_sample_is_bounded_and_keeps_small_tables_whole(small_run):
    train = small_run.train_rows()
    n = train.count()
    assert models.tree_sample(train, n).count() == n
    half = models.tree_sample(train, n // 2)
    assert 0.35 * n < half.count() < 0.65 * n
    assert sorted(half.collect()) == sorted(models.tree_sample(train.repartition(5), n // 2).collect())


def test_trees_are_fitted_on_every_training_row_unless_bounded(spark):
    rows = spark.range(3_000_000).select(F.col("id").cast("string").alias("trans_num"), *(F.col("id").alias(f) for f in fx.FEATURES))
    assert models.tree_sample(rows).count() == 3_000_000


@pytest.mark.parametrize("job, fit", [("train_forest", "train_forest"), ("feature_importance", "train_forest"), ("train_boosted", "train_boosted")])
def test_training_jobs_take_the_bound_of_tree_rows(spark, monkeypatch, job, fit):
    def fitted(train, seed):
        raise InterruptedError(train.count())

    monkeypatch.setattr(models, fit, fitted)
    with pytest.raises(InterruptedError) as stopped:
        getattr(modeling, job)(spark, data_dir("sf0.001"), max_tree_rows=200)
    assert 100 < stopped.value.args[0] < 300


def test_new_payments_are_scored_by_the_stored_model(spark, monkeypatch):
    folder = data_dir("sf0.001")
    first = modeling.score_new_payments(spark, folder)

    def no_training(*args, **kwargs):
        raise AssertionError("scoring must not train again")

    monkeypatch.setattr(models, "train_forest", no_training)
    again = modeling.score_new_payments(spark, folder)
    assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str)
    assert first.columns == ["line_id", "trans_num", "score", "prediction"]
    valid = validate_lines(read_table(spark, folder, "payment_feed")).where("is_valid")
    assert sorted(r.line_id for r in first.collect()) == sorted(r.line_id for r in valid.collect())
    wrong = first.where("score NOT BETWEEN 0 AND 1 OR (score > 0.5) != (prediction = 1.0) OR (score IS NULL) != (prediction IS NULL)")
    assert wrong.count() == 0 and first.select("score").distinct().count() > 10


def test_missing_features_have_no_score_and_unseen_categories_do(spark, small_run):
    rows = small_run.test_rows().limit(1).drop("label")
    odd = rows.withColumn("category_encoded", F.lit(fx.UNKNOWN_CODE)).union(rows.withColumn("amt", F.lit(None).cast("double")).select(rows.columns))
    unseen, missing = models.score_unlabelled(small_run.forest, odd, ("amt",)).orderBy(F.col("amt").isNull()).collect()
    assert 0 <= unseen.score <= 1 and unseen.prediction in (0.0, 1.0)
    assert missing.score is None and missing.prediction is None


def test_importances_sum_to_one(small_run):
    values = models.importances(small_run.forest)
    assert len(values) == 7 and abs(sum(v for _, v in values) - 1) < 1e-9
    assert all(0 <= v <= 1 for _, v in values)


def test_forest_ranks_fraud_well_above_chance_with_amount_first(spark):
    run = ModelingRun(spark, data_dir("sf0.01"))
    scored = models.score(run.forest, run.test_rows(), models.FOREST)
    auc = metrics.roc_auc(scored, ["model"]).first().roc_auc
    assert auc > 0.75
    assert models.importances(run.forest)[0][0] == "amt"


def test_comparison_laws(spark):
    rows = train_and_compare_models(spark, data_dir("sf0.001")).collect()
    assert {r.model for r in rows} == {models.LOGISTIC, models.FOREST, models.BOOSTED}
    for r in rows:
        for v in (r.precision, r.recall, r.f1):
            assert 0 <= v <= 1
        expected = 0 if r.precision + r.recall == 0 else 2 * r.precision * r.recall / (r.precision + r.recall)
        assert abs(r.f1 - expected) < 1e-12


def test_backtest_counts_and_missing_classes(spark, tmp_path, monkeypatch):
    # Small trees; made-up labels: no fraud before July 2026, so the first two forests can't be fitted.
    fit = models.train_forest
    monkeypatch.setattr(models, "train_forest", lambda train, seed: fit(train, trees=3, seed=seed, max_depth=4))
    tx = read_table(spark, data_dir("sf0.001"), "card_transactions")
    late = F.col("trans_date_trans_time") >= "2026-01-01"
    tx = tx.withColumn("is_fraud", late & F.col("trans_num").rlike("^[0-4]"))
    tx.write.parquet(f"{tmp_path}/card_transactions.parquet")
    got = {str(r.period_start): r for r in modeling.backtest_fraud_forest(spark, str(tmp_path)).collect()}
    assert sorted(got) == ["2025-07-01", "2026-01-01", "2026-07-01"]
    assert got["2026-01-01"].n_train == got["2025-07-01"].n_train + got["2025-07-01"].n_test
    assert got["2025-07-01"].n_fraud == 0 < got["2026-01-01"].n_fraud
    assert got["2025-07-01"].roc_auc is None and got["2026-01-01"].roc_auc is None
    last = got["2026-07-01"]
    assert 0 <= last.roc_auc <= 1 and last.n_train == got["2026-01-01"].n_train + got["2026-01-01"].n_test
    before = tx.where("trans_date_trans_time < '2026-07-01'")
    before.write.parquet(f"{tmp_path}/early/card_transactions.parquet")
    early = {str(r.period_start): r for r in modeling.backtest_fraud_forest(spark, f"{tmp_path}/early").collect()}
    assert early["2025-07-01"] == got["2025-07-01"] and len(early) == 2


def test_feature_sets_are_compared_on_the_rows_of_the_forest(spark, monkeypatch):
    # Small trees, as only the rows and inputs are of interest here.
    fit, seen = models.train_forest, []

    def small(train, seed, inputs, tried):
        seen.append((train, list(inputs), tried))
        return fit(train, trees=5, seed=seed, max_depth=5, inputs=inputs, tried=tried)

    monkeypatch.setattr(models, "train_forest", small)
    folder = data_dir("sf0.001")
    rows = {r.feature_set: r for r in modeling.compare_feature_sets(spark, folder).collect()}
    assert {name: r.n_features for name, r in rows.items()} == {"base": 7, "extended": 13}
    assert [(len(inputs), tried) for _, inputs, tried in seen] == [(7, 2), (13, 3)]
    columns = ["trans_num", "label", *fx.FEATURES]
    expected = ModelingRun(spark, folder).train_rows().select(columns).collect()
    for train, _, _ in seen:
        assert sorted(train.select(columns).collect()) == sorted(expected)


def test_added_features_are_joined_once_before_the_split(spark, monkeypatch):
    def split(rows, *args):
        raise InterruptedError(rows.inputFiles())

    monkeypatch.setattr(modeling, "split_rows", split)
    with pytest.raises(InterruptedError) as stopped:
        modeling.compare_feature_sets(spark, data_dir("sf0.001"))
    files = stopped.value.args[0]
    assert files and all("/extended_features/" in name for name in files)
