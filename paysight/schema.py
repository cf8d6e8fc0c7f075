"""The one fixed schema of the payment table, declared once and never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 23 columns of the payment table, in table order, with their Spark SQL types.
TRANSACTION_COLUMNS: list[tuple[str, str]] = [
    ("idx", "int"),
    ("trans_date_trans_time", "timestamp_ntz"),
    ("cc_num", "bigint"),
    ("merchant", "string"),
    ("category", "string"),
    ("amt", "decimal(10,2)"),
    ("first", "string"),
    ("last", "string"),
    ("gender", "string"),
    ("street", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip", "string"),
    ("lat", "decimal(9,6)"),
    ("long", "decimal(9,6)"),
    ("city_pop", "int"),
    ("job", "string"),
    ("dob", "date"),
    ("trans_num", "string"),
    ("unix_time", "bigint"),
    ("merch_lat", "decimal(9,6)"),
    ("merch_long", "decimal(9,6)"),
    ("is_fraud", "boolean"),
]

COLUMN_NAMES: list[str] = [name for name, _ in TRANSACTION_COLUMNS]

# Longest allowed text, in characters, of each length-limited string column.
TEXT_LIMITS: dict[str, int] = {
    "merchant": 100,
    "category": 50,
    "first": 50,
    "last": 50,
    "gender": 1,
    "street": 100,
    "city": 50,
    "state": 5,
    "zip": 10,
    "job": 100,
    "trans_num": 50,
}

# Holder fields: they describe the card's owner and should agree across a card's payments.
HOLDER_FIELDS: list[str] = [
    "first", "last", "gender", "street", "city", "state", "zip",
    "lat", "long", "city_pop", "job", "dob",
]

TIME = "trans_date_trans_time"


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def spark_type(dtype: str) -> T.DataType:
    """The ``DataType`` of a type name used in ``TRANSACTION_COLUMNS``."""
    if dtype.startswith("decimal("):
        precision, scale = dtype[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[dtype]


def transaction_schema() -> T.StructType:
    """The payment table as a ``StructType``; every column is nullable."""
    return T.StructType([T.StructField(name, spark_type(dtype), True) for name, dtype in TRANSACTION_COLUMNS])


def conform(df: DataFrame, check_lengths: bool = False) -> DataFrame:
    """Select the 23 columns in table order with their declared types.

    Casts are no-ops on data that already has the schema. With ``check_lengths`` an
    over-long string raises instead of being stored, as a ``varchar(n)`` column would.
    """
    cols = []
    for name, dtype in TRANSACTION_COLUMNS:
        c = F.col(name).cast(dtype)
        limit = TEXT_LIMITS.get(name)
        if check_lengths and limit is not None:
            c = F.when(
                F.length(c) > limit,
                F.raise_error(F.concat(F.lit(f"value too long for {name} (max {limit}): "), c)),
            ).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)
