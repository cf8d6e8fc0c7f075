"""Metric jobs over the log of model scores, one result row set per model name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.operators import exposure, metrics
from paysight.sources.tables import MODEL_SCORES, read_table, read_transactions

BY = ["model_name"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion-matrix cells per model of the score log, zeros included."""
    return metrics.confusion_matrix(_scores(spark, data_dir), BY)


def score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model."""
    return metrics.classification_report(_scores(spark, data_dir), BY)


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's fraud score in the score log."""
    return metrics.roc_auc(_scores(spark, data_dir), BY)


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model of the score log."""
    return metrics.accuracy(_scores(spark, data_dir), BY)


def compare_scored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-class precision, recall, F1 and ROC AUC per model of the score log, best first."""
    return metrics.compare_models(_scores(spark, data_dir), BY)


def score_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each model of the score log at every decision threshold."""
    return metrics.threshold_report(_scores(spark, data_dir), BY)


def fraud_loss_caught_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the money lost to fraud each model would have caught, and its false alarms."""
    return exposure.fraud_loss_caught(_scores(spark, data_dir), read_transactions(spark, data_dir))


def fraud_review_cases(spark: SparkSession, data_dir: str, model_name: str = "forest_v3") -> DataFrame:
    """One case per card with the payments that ``model_name`` flagged as fraud, the most suspicious first."""
    return exposure.fraud_review_cases(_scores(spark, data_dir), read_transactions(spark, data_dir), model_name)
