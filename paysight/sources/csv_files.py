"""Payment CSV files read straight from storage, and the payment table written back.

The files have a header and the 23 columns in table order, comma separated, with double
quotes around fields that need them and a doubled quote inside quotes. An unquoted empty
field is NULL and a quoted empty field the empty string; labels are ``0``/``1`` or
``true``/``false``. Spark's default CSV settings differ on each of these points (its escape
character is a backslash, its boolean parser reads neither ``0`` nor ``1``, and ``""``
becomes NULL), so the reader sets them explicitly, reads every field as text and converts
with the same rules as the payment feed. A malformed row or a value that does not fit its
column fails the read (nothing is loaded) unless ``fail_fast`` is off, in which case
invalid rows come back with NULL values and a ``reason``.

Files are split across tasks by byte ranges. ``multi_line`` allows line breaks inside quoted
fields; the lines are then stored once and put together as ``csv_records`` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.schema import COLUMN_NAMES
from paysight.settings import new_run_folder
from paysight.sources import feed as fd
from paysight.sources.csv_records import read_csv_records

_NULL_TOKEN = "\u0000\u0001null\u0001\u0000"
_RAW = T.StructType([T.StructField(name, T.StringType(), True) for name in COLUMN_NAMES])


def _reader(spark: SparkSession, mode: str):
    return (
        spark.read.schema(_RAW)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
    )


def read_payment_csv(spark: SparkSession, path: str, multi_line: bool = False, fail_fast: bool = True) -> DataFrame:
    """Typed payment rows from CSV files at ``path`` (a file, folder or glob)."""
    if multi_line:
        fields = F.col("_f")
        checked = fd.parse_records(read_csv_records(spark, path, new_run_folder(spark, "csv_records")), "record")
    else:
        fields = F.struct(*[F.col(c) for c in COLUMN_NAMES])
        checked = _reader(spark, "FAILFAST" if fail_fast else "PERMISSIVE").csv(path).withColumn("reason", fd.field_failure(fields))
    if fail_fast:
        # The check is a filter, so it runs on every row read whatever columns are used.
        ok = F.coalesce(F.assert_true(F.col("reason").isNull(), F.concat(F.lit("bad payment record: "),
                                                                           F.col("reason"))), F.lit(True))
        return checked.where(ok).select(*[value.alias(name) for name, value in fd.typed_fields(fields)])
    return checked.select(
        *[F.when(F.col("reason").isNull(), value).alias(name) for name, value in fd.typed_fields(fields)], "reason"
    )


def write_payment_csv(tx: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write payment rows as CSV files that ``read_payment_csv`` reads back exactly."""
    out = tx.select(*[
        F.when(F.col(c).isNull(), F.lit(None)).otherwise(
            F.when(F.col(c), "true").otherwise("false") if c == "is_fraud" else F.col(c).cast("string"))
        .alias(c)
        for c in COLUMN_NAMES
    ])
    (
        out.write.mode(mode)
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("quoteAll", False).option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def write_transactions(tx: DataFrame, target: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Store payment rows as Parquet; a second load appends. Partition columns are optional."""
    writer = tx.select(*COLUMN_NAMES).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
