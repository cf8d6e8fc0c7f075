"""Data-quality checks of the payment table: repeats, duplicate ids, holder conflicts, schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.schema import COLUMN_NAMES, HOLDER_FIELDS


def deduplicate_transactions(tx: DataFrame) -> DataFrame:
    """Distinct rows over all 23 columns, NULL equal to NULL.

    Plans as a partial aggregate on all columns, so copies collapse inside each task before
    the shuffle, however many copies one row has.
    """
    return tx.select(*COLUMN_NAMES).distinct()


def duplicate_payment_report(tx: DataFrame) -> DataFrame:
    """Payment ids stored more than once, their distinct versions and label disagreement."""
    versions = tx.groupBy(*COLUMN_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    label = F.col("is_fraud")
    has_null = F.count_if(label.isNull()) > 0
    non_null_values = F.when(F.count(label) == 0, 0).when(F.min(label) == F.max(label), 1).otherwise(2)
    return (
        versions.groupBy("trans_num")
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            ((non_null_values + F.when(has_null, 1).otherwise(0)) > 1).alias("labels_differ"),
        )
        .where(F.col("n_rows") > 1)
    )


def card_holder_conflicts(tx: DataFrame) -> DataFrame:
    """(card, holder field) pairs with more than one distinct non-NULL value.

    The card's distinct holder records are formed first (a partial aggregate, few per
    card), and only those are unpivoted into one row per field.
    """
    records = tx.groupBy("cc_num", *HOLDER_FIELDS).agg(F.lit(1).alias("_one")).drop("_one")
    as_text = records.select(
        "cc_num", *[F.col(c).cast("string").alias(c) for c in HOLDER_FIELDS]
    )
    long = as_text.unpivot("cc_num", HOLDER_FIELDS, "attribute", "value").where(F.col("value").isNotNull())
    return (
        long.distinct()
        .groupBy("cc_num", "attribute")
        .agg(F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_values") > 1)
    )


def list_transaction_columns(tx: DataFrame) -> DataFrame:
    """Column names and types of the payment table, in table order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(tx.schema.fields)]
    schema = T.StructType([
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ])
    return tx.sparkSession.createDataFrame(rows, schema)
