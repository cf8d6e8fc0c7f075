"""Reading the payment table from a relational database, in parallel, with the fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.schema import conform


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "idx",
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    **options: str,
) -> DataFrame:
    """The payment table as typed rows, read by ``num_partitions`` parallel range queries.

    Spark splits ``[lower_bound, upper_bound)`` of ``partition_column`` into strides; the
    first stride also takes values below the range and NULLs and the last values above,
    so every row is read exactly once whatever the bounds. Without bounds they are read
    from the database first (one small aggregate query). Connection settings (user,
    password, driver, fetchsize, ...) pass through ``options``.
    """
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc").option("url", url)
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .options(**options).load().first()
        )
        lower_bound = int(bounds["lo"] if bounds["lo"] is not None else 0)
        upper_bound = int(bounds["hi"] if bounds["hi"] is not None else 0) + 1
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", max(upper_bound, lower_bound + 1))
        .option("numPartitions", num_partitions)
        .options(**options)
        .load()
    )
    return conform(df)
