"""The three fraud classifiers on MLlib, their scores and the forest's importances.

- Logistic regression on standardized features with class-balanced weights and an L2
  penalty equal to C = 1 on the weighted log-loss sum: Spark minimizes the weight-averaged
  loss plus ``regParam / 2 * ||beta||^2``, so ``regParam = 1 / sum(weights)``. Spark's own
  standardization stays off so the penalty applies to the given (already scaled) features.
- A random forest of 100 trees, as deep as Spark allows (30), 2 of 7 features per split,
  class-balanced weights.
- Gradient-boosted trees, 100 rounds of depth 6 and step 0.3 with log loss, fraud rows
  weighted by the negative-to-positive ratio. Spark's boosting is first-order, so it stands
  in for second-order boosting libraries rather than reproducing their trees.

Training data is persisted for the iterations; only fitted parameters reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.operators.features import FEATURES, has_features
from paysight.settings import checkpoint_dir

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "boosted_trees"

# Number of value bins per feature when the trees search for splits.
TREE_BINS = 256


def tree_sample(train: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The training rows, or about ``max_rows`` of them, chosen by a hash of their content, if there are more."""
    if max_rows is None:
        return train
    n = train.count()
    if n <= max_rows:
        return train
    return train.where(F.pmod(F.xxhash64("trans_num", *FEATURES), F.lit(1 << 30)) < int(max_rows / n * (1 << 30)))


def assemble(df: DataFrame, inputs: list[str] = FEATURES) -> DataFrame:
    """Adds the ``features`` vector of ``inputs``, in their order."""
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error").transform(df)


def _fit(estimator, train: DataFrame, inputs: list[str] = FEATURES):
    # Iterative training checkpoints its intermediate state to the shared checkpoint folder.
    checkpoint_dir(train.sparkSession)
    data = assemble(train, inputs).select("features", "label", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def train_logistic(train: DataFrame, max_iter: int = 1000, tol: float = 1e-10):
    """Weighted, L2-penalized logistic regression (C = 1) on standardized features."""
    total_weight = train.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter, tol=tol,
        regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )
    return _fit(lr, train)


def train_forest(train: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = 30,
                 inputs: list[str] = FEATURES, tried: int = 2):
    """Weighted random forest on ``inputs``, of which ``tried`` are tried per split."""
    # Deep trees: each row's node id is cached (and checkpointed every 10 levels) instead of
    # shipping the trees to the tasks at every level.
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=max_depth,
        maxBins=TREE_BINS, featureSubsetStrategy=str(tried), seed=seed, minInstancesPerNode=1,
        cacheNodeIds=True, checkpointInterval=10,
    )
    return _fit(rf, train, inputs)


def train_boosted(train: DataFrame, rounds: int = 100, seed: int = 42, max_depth: int = 6, step: float = 0.3):
    """Gradient-boosted trees with log loss."""
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=max_depth,
        stepSize=step, lossType="logistic", maxBins=TREE_BINS, seed=seed,
    )
    return _fit(gbt, train)


def score(model, rows: DataFrame, name: str, keep: tuple[str, ...] = (), inputs: list[str] = FEATURES) -> DataFrame:
    """model, trans_num, label, prediction (score above 0.5), score (fraud probability), ``keep``."""
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(assemble(rows, inputs)).select(
        F.lit(name).alias("model"), "trans_num", "label",
        F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"), p.alias("score"), *keep,
    )


def score_unlabelled(forest: RandomForestClassificationModel, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, score and prediction of every row; both are NULL where a feature is."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(rows)
    p = F.when(has_features(), vector_to_array(F.col("probability"))[1])
    scored = forest.transform(vectors).select(*keep, p.alias("score"))
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


def logistic_terms(model) -> list[tuple[str, float]]:
    """(term, coefficient) for the seven features and the intercept."""
    coefs = model.coefficients.toArray().tolist()
    return [*zip(FEATURES, coefs), ("intercept", float(model.intercept))]


def importances(forest, inputs: list[str] = FEATURES) -> list[tuple[str, float]]:
    """Impurity-based importances, normalized to sum to 1, highest first."""
    values = forest.featureImportances.toArray().tolist()
    return sorted(zip(inputs, values), key=lambda fv: (-fv[1], fv[0]))
