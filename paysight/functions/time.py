"""Time and age expressions. Payment times are wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysight.schema import TIME

# Age bands of the age reports, with the first age that no longer belongs to each.
AGE_BANDS: list[tuple[str, int]] = [("Under 25", 25), ("25-39", 40), ("40-59", 60)]
OLDEST_BAND = "60+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: str | Column = TIME) -> Column:
    """Wall-clock hour 0-23; NULL for a NULL time. No zone shift on ``timestamp_ntz``."""
    return F.hour(_col(ts)).cast("int")


def weekday(ts: str | Column = TIME) -> Column:
    """Day of week, 1 Monday to 7 Sunday."""
    return (F.pmod(F.dayofweek(_col(ts)) + 5, F.lit(7)) + 1).cast("int")


def month_start(ts: str | Column = TIME) -> Column:
    """First day of the calendar month of a wall-clock time."""
    return F.trunc(_col(ts).cast("date"), "month")


def age_years(dob: str | Column, as_of: Column) -> Column:
    """Completed years on ``as_of``: the year difference, less one before the birthday.

    Someone born on 29 February becomes a year older on 1 March in common years.
    """
    dob = _col(dob)
    before_birthday = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob))
    )
    return (F.year(as_of) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_group(dob: str | Column, as_of: Column) -> Column:
    """Age band of completed years; a NULL birth date falls into the oldest band."""
    age = age_years(dob, as_of)
    expr = None
    for label, upper in AGE_BANDS:
        expr = F.when(age < upper, label) if expr is None else expr.when(age < upper, label)
    return expr.otherwise(OLDEST_BAND)


def age_feature(dob: str | Column, as_of: Column) -> Column:
    """The model's age: whole days from birth to ``as_of`` floor-divided by 365."""
    return F.floor(F.datediff(as_of, _col(dob)) / F.lit(365)).cast("int")


def epoch_seconds(ts: str | Column = TIME) -> Column:
    """Seconds since 1970-01-01 of a wall-clock time, read without any zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, _col(ts))
