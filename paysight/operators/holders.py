"""One row per card holder, settled from the holder fields repeated on every payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.schema import COLUMN_NAMES, HOLDER_FIELDS, TRANSACTION_COLUMNS

HOME = ("lat", "long")
# Fields that are settled on their own, and the home's coordinates, which belong together.
SETTLED = [name for name in HOLDER_FIELDS if name not in HOME] + ["home"]


def _value(name: str) -> Column:
    """A field as one comparable value, NULL if missing; each type has its own part."""
    dtype = dict(TRANSACTION_COLUMNS).get(name)
    number = F.col("lat") if name == "home" else F.col(name) if dtype == "int" else F.lit(None)
    value = F.struct(
        (F.col(name) if dtype == "string" else F.lit(None)).cast("string").alias("text"),
        number.cast("decimal(16,6)").alias("number"),
        (F.col("long") if name == "home" else F.lit(None)).cast("decimal(16,6)").alias("second"),
        (F.col(name) if dtype == "date" else F.lit(None)).cast("date").alias("day"),
    )
    present = F.col("lat").isNotNull() & F.col("long").isNotNull() if name == "home" else F.col(name).isNotNull()
    return F.when(present, value)


def build_card_holders(tx: DataFrame) -> DataFrame:
    """cc_num and the holder fields, each with its most frequent value among the card's payments.

    Every field is settled on its own, latitude and longitude as a pair. Missing values don't
    count; ties go to the smallest value. Payments are first counted per distinct set of holder
    fields, and those counts per value, so a busy card is never held in one task.
    """
    holders = tx.groupBy("cc_num", *HOLDER_FIELDS).agg(F.count("*").alias("n"))
    fields = F.array(*(F.struct(F.lit(name).alias("field"), _value(name).alias("value")) for name in SETTLED))
    counts = (
        holders.select("cc_num", "n", F.explode(fields).alias("f"))
        .groupBy("cc_num", "f.field", "f.value").agg(F.sum("n").alias("n"))
    )
    # Most frequent first, then smallest; a missing value only if there is no other.
    first = F.min(F.struct(F.col("value").isNull().alias("missing"), (-F.col("n")).alias("rarity"), "value"))
    settled = counts.groupBy("cc_num", "field").agg(first["value"].alias("value"))
    of = lambda name, part: F.max(F.when(F.col("field") == name, F.col(f"value.{part}")))
    parts = {"string": "text", "int": "number", "date": "day"}
    columns = {name: of(name, parts[dtype]).cast(dtype) for name, dtype in TRANSACTION_COLUMNS if name in SETTLED}
    home = {name: of("home", part).cast("decimal(9,6)") for name, part in zip(HOME, ("number", "second"))}
    ordered = [name for name in COLUMN_NAMES if name in HOLDER_FIELDS]
    return settled.groupBy("cc_num").agg(*((columns | home)[name].alias(name) for name in ordered))
