"""The modelling job and its steps: codes, features, split, scaling, weights, three models, metrics.

Every run writes below its own folder of the workspace (see ``paysight.settings``):

- ``category_codes``: the lookup table used for training and later scoring,
- ``features``: the seven features and the label of every payment,
- ``split``: complete feature rows with ``is_test``, read back by all later steps so they
  use the same rows even if an executor is lost,
- ``excluded``: the number of rows left out for a NULL feature or label,
- ``scaling``: per-feature mean and deviation of the training rows,
- ``models/<name>``: the fitted models,
- ``scores``, ``confusion_matrix``, ``classification_report``, ``comparison`` and
  ``feature_importance``: the dashboard tables.

The forest of the latest ``train_forest`` over a data folder is that folder's fraud model.
``score_new_payments`` loads it, with its category codes, to score received payments.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property, reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.time import month_start
from paysight.operators import features as fx
from paysight.operators import history, metrics, models, signals
from paysight.operators.bursts import burst_features
from paysight.operators.split import stratified_split as split_rows
from paysight.schema import COLUMN_NAMES, TIME
from paysight.settings import as_of_date, new_run_folder, workspace
from paysight.sources.feed import check_records
from paysight.sources.store import VersionedTables
from paysight.sources.tables import PAYMENT_FEED, read_table, read_transactions


class ModelingRun:
    """One run of the modelling steps over a data folder; each step is computed once."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None,
                 test_size: float = 0.2, seed: int = 42, max_tree_rows: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of_date(spark, as_of)
        self.test_size = test_size
        self.seed = seed
        self.max_tree_rows = max_tree_rows
        self.folder = new_run_folder(spark, "modeling")

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def transactions(self) -> DataFrame:
        return read_transactions(self.spark, self.data_dir)

    @cached_property
    def codes(self) -> DataFrame:
        return self._store(fx.encode_categories(self.transactions), "category_codes")

    @cached_property
    def features(self) -> DataFrame:
        # Stored once: the counts, the split and the training read this narrow table
        # instead of recomputing features from the payment table each time.
        return self._store(fx.build_features(self.transactions, self.codes, self.as_of), "features")

    @cached_property
    def split(self) -> DataFrame:
        complete = fx.complete_condition()
        counts = self.features.agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows"))
        self._store(counts.withColumn("excluded_rows", F.col("rows") - F.col("complete_rows")), "excluded")
        return self._store(split_rows(self.features.where(complete), self.test_size, self.seed), "split")

    @cached_property
    def scaling(self) -> dict[str, tuple[float, float]]:
        stats = fx.scaling_stats(self.split)
        self._store(fx.stats_frame(self.spark, stats), "scaling")
        return stats

    @cached_property
    def standardized(self) -> DataFrame:
        return fx.standardize(self.split, self.scaling)

    def train_rows(self) -> DataFrame:
        return self.split.where(~F.col("is_test"))

    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("is_test"))

    @cached_property
    def logistic(self):
        train = fx.balanced_weights(self.standardized.where(~F.col("is_test")))
        model = models.train_logistic(train)
        model.write().save(f"{self.folder}/models/{models.LOGISTIC}")
        return model

    @cached_property
    def forest(self):
        model = models.train_forest(fx.balanced_weights(models.tree_sample(self.train_rows(), self.max_tree_rows)), seed=self.seed)
        model.write().save(f"{self.folder}/models/{models.FOREST}")
        return model

    def store_forest(self) -> None:
        """Fit the forest, unless this run has done so; fitting stores it."""
        _ = self.forest

    @cached_property
    def boosted(self):
        model = models.train_boosted(fx.positive_weight(models.tree_sample(self.train_rows(), self.max_tree_rows)), seed=self.seed)
        model.write().save(f"{self.folder}/models/{models.BOOSTED}")
        return model

    def scores(self, name: str) -> DataFrame:
        if name == models.LOGISTIC:
            return models.score(self.logistic, self.standardized.where(F.col("is_test")), name)
        model = self.forest if name == models.FOREST else self.boosted
        return models.score(model, self.test_rows(), name)

    def metrics_row(self, name: str) -> DataFrame:
        return metrics.compare_models(self.scores(name), ["model"])


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category code lookup table, stored for scoring."""
    return ModelingRun(spark, data_dir).codes


def build_features(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """The seven model features and the label for every payment (category codes stored for scoring)."""
    return ModelingRun(spark, data_dir, as_of).features


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, exact 80/20 train/test split of complete feature rows that keeps the fraud ratio; stored."""
    return ModelingRun(spark, data_dir, test_size=test_size, seed=seed).split.select("trans_num", "label", "is_test")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features z-scored with training-row statistics (stored for scoring), train and test rows."""
    return ModelingRun(spark, data_dir).standardized


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weights n / (2 n_class) for the training rows of the stored split."""
    run = ModelingRun(spark, data_dir)
    return fx.balanced_weights(run.train_rows()).select("trans_num", "label", "weight")


def positive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with fraud weighted by the negative-to-positive ratio, legitimate rows by 1."""
    run = ModelingRun(spark, data_dir)
    return fx.positive_weight(run.train_rows()).select("trans_num", "label", "weight")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted logistic regression, on the standardized scale."""
    return spark.createDataFrame(models.logistic_terms(ModelingRun(spark, data_dir).logistic),
                                 "term string, coefficient double")


def train_forest(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """Train the class-weighted random forest (stored) and report its fraud-class test metrics."""
    return _new_fraud_model(spark, data_dir, max_tree_rows).metrics_row(models.FOREST)


def _fraud_models(spark: SparkSession, data_dir: str) -> VersionedTables:
    """The runs whose forest was made the data folder's fraud model; the current version counts."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return VersionedTables(spark, f"{workspace(spark)}/fraud_models/{key}")


def _new_fraud_model(spark: SparkSession, data_dir: str, max_tree_rows: int) -> ModelingRun:
    """A run with a fitted forest, made current only once the forest and its codes are stored."""
    run = ModelingRun(spark, data_dir, max_tree_rows=max_tree_rows)
    run.store_forest()
    _fraud_models(spark, data_dir).commit({"run": spark.createDataFrame([(run.folder,)], "folder string")})
    return run


def score_new_payments(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """Received payments scored by the stored fraud model, which is fitted only if there is none.

    One row per valid record line of the feed, stored as well. Categories that the model hasn't
    seen count as unknown; score and prediction are NULL where a feature is missing.
    """
    stored = _fraud_models(spark, data_dir)
    if stored.current() is None:
        _new_fraud_model(spark, data_dir, max_tree_rows)
    folder = stored.read("run").first().folder
    forest = RandomForestClassificationModel.load(f"{folder}/models/{models.FOREST}")
    codes = spark.read.parquet(f"{folder}/category_codes")
    received = check_records(read_table(spark, data_dir, PAYMENT_FEED)).where("is_valid").select("line_id", *COLUMN_NAMES)
    rows = fx.build_features(received, codes, as_of_date(spark), keep=("line_id",))
    path = f"{new_run_folder(spark, 'new_payment_scores')}/scores"
    models.score_unlabelled(forest, rows, ("line_id", "trans_num")).write.parquet(path)
    return spark.read.parquet(path)


def train_boosted(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """Train boosted trees with positives weighted by the class ratio (stored) and report test metrics."""
    return ModelingRun(spark, data_dir, max_tree_rows=max_tree_rows).metrics_row(models.BOOSTED)


def feature_importance(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """Impurity-based importances of the trained forest's seven features, highest first."""
    return spark.createDataFrame(models.importances(ModelingRun(spark, data_dir, max_tree_rows=max_tree_rows).forest),
                                 "feature string, importance double")


def logistic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions of the logistic model on its training and test rows."""
    run = ModelingRun(spark, data_dir)
    scored = models.score(run.logistic, run.standardized, models.LOGISTIC, keep=("is_test",))
    return scored.groupBy(F.when(F.col("is_test"), "test").otherwise("train").alias("split")).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    )


def score_payments(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """Test rows scored by each of the three models."""
    return score_payments_of(ModelingRun(spark, data_dir, max_tree_rows=max_tree_rows))


def train_and_compare_models(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """The whole modelling job; returns the comparison table and stores the dashboard tables."""
    run = ModelingRun(spark, data_dir, max_tree_rows=max_tree_rows)
    scored = score_payments_of(run)
    run._store(metrics.confusion_matrix(scored, ["model"]), "confusion_matrix")
    run._store(metrics.classification_report(scored, ["model"]), "classification_report")
    run._store(spark.createDataFrame(models.importances(run.forest), "feature string, importance double"),
               "feature_importance")
    return run._store(metrics.compare_models(scored, ["model"]), "comparison")


def score_payments_of(run: ModelingRun) -> DataFrame:
    """The test rows of ``run`` scored by each of its three models, stored with the run."""
    parts = [run.scores(name) for name in (models.LOGISTIC, models.FOREST, models.BOOSTED)]
    return run._store(parts[0].unionByName(parts[1]).unionByName(parts[2]), "scores")


def backtest_fraud_forest(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """The forest tested as it would be used: trained on all earlier payments, judged on each half-year.

    The features are computed and stored once. The first half-year has nothing to train on and no
    row. Metrics are NULL where the training rows lack a class.
    """
    run = ModelingRun(spark, data_dir, max_tree_rows=max_tree_rows)
    features = fx.build_features(run.transactions, run.codes, run.as_of, keep=(TIME,))
    start = F.make_date(F.year(TIME), F.when(F.month(TIME) < 7, 1).otherwise(7), F.lit(1))
    rows = run._store(features.where(fx.complete_condition()).withColumn("period_start", start), "dated_features")
    periods = [r.period_start for r in rows.select("period_start").distinct().orderBy("period_start").collect()]
    return run._store(_union(spark, [_backtest(run, rows, period) for period in periods[1:]]), "backtest")


BACKTEST = "period_start date, n_train long, n_test long, n_fraud long, precision double, recall double, f1 double, roc_auc double"


def _union(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], BACKTEST))


def _backtest(run: ModelingRun, rows: DataFrame, period: dt.date) -> DataFrame:
    """One row: a forest fitted on all rows before ``period``, judged on those within it."""
    train, test = rows.where(F.col("period_start") < F.lit(period)), rows.where(F.col("period_start") == F.lit(period))
    counts = test.agg(F.count("*").alias("n_test"), F.count_if(F.col("label") == 1.0).alias("n_fraud"))
    classes = fx.class_counts(train)
    counts = counts.select(F.lit(period).alias("period_start"), F.lit(sum(classes.values())).cast("long").alias("n_train"), "*")
    if len(classes) < 2:
        return counts.select("*", *(F.lit(None).cast("double").alias(m) for m in ("precision", "recall", "f1", "roc_auc")))
    forest = models.train_forest(fx.balanced_weights(models.tree_sample(train, run.max_tree_rows)), seed=run.seed)
    scored = run._store(models.score(forest, test, models.FOREST), f"backtest_scores/{period}")
    return counts.crossJoin(metrics.compare_models(scored, ["model"]).drop("model"))


BURST_FEATURES = ["burst_size", "burst_seconds"]
# Features of each set, and how many of them the forest tries per split.
FEATURE_SETS = {"base": (fx.FEATURES, 2), "extended": ([*fx.FEATURES, *BURST_FEATURES, *history.HISTORY_FEATURES], 3)}
NO_HISTORY = -1.0


def compare_feature_sets(spark: SparkSession, data_dir: str, max_tree_rows: int | None = None) -> DataFrame:
    """Whether burst and history features improve the forest: one row of test metrics per feature set.

    Both forests are fitted and judged on the same rows, which are those of ``train_forest``. A
    missing history value enters the model as -1, outside the range of the others. The split and the
    importances of both forests are stored.
    """
    run = ModelingRun(spark, data_dir, max_tree_rows=max_tree_rows)
    added = [*BURST_FEATURES, *history.HISTORY_FEATURES]
    burst = burst_features(run.transactions).where(F.col(TIME).isNotNull()).select("cc_num", TIME, *BURST_FEATURES).distinct()
    # The narrow feature rows are joined, not whole payments, and stored: the split reads them several times.
    rows = fx.build_features(run.transactions, run.codes, run.as_of, keep=("cc_num", "merchant", TIME)).where(fx.complete_condition())
    rows = history.with_history(run.transactions, rows=rows.join(burst, ["cc_num", TIME], "left"))
    rows = rows.fillna(NO_HISTORY, history.HISTORY_FEATURES).select(*added, "trans_num", *fx.FEATURES, "label")
    rows = run._store(rows, "extended_features")
    split = run._store(split_rows(rows, run.test_size, run.seed), "extended_split")
    train = fx.balanced_weights(models.tree_sample(split.where("NOT is_test"), run.max_tree_rows))
    scored, used = [], []
    for name, (inputs, tried) in FEATURE_SETS.items():
        forest = models.train_forest(train, seed=run.seed, inputs=inputs, tried=tried)
        scored.append(run._store(models.score(forest, split.where("is_test"), name, inputs=inputs), f"feature_set_scores/{name}"))
        used += [(name, feature, importance) for feature, importance in models.importances(forest, inputs)]
    run._store(spark.createDataFrame(used, "feature_set string, feature string, importance double"), "feature_set_importance")
    sizes = F.create_map(*(F.lit(x) for name, (inputs, _) in FEATURE_SETS.items() for x in (name, len(inputs))))
    found = metrics.compare_models(scored[0].union(scored[1]), ["model"])
    return run._store(found.select(
        F.col("model").alias("feature_set"), sizes[F.col("model")].alias("n_features"), "precision", "recall", "f1", "roc_auc",
    ), "feature_set_comparison")


def fraud_signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature, and a spending spike, separates fraud by itself; strongest first."""
    run = ModelingRun(spark, data_dir)
    return signals.fraud_signal_strength(run.transactions, run.features)


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of receipt and feature, how far received payments have moved from the stored ones."""
    run = ModelingRun(spark, data_dir)
    received = check_records(read_table(spark, data_dir, PAYMENT_FEED)).where("is_valid")
    received = received.withColumn("month", month_start("received_at"))
    return signals.feature_drift(run.features, fx.build_features(received, run.codes, run.as_of, keep=("month",)))
