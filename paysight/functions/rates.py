"""Exact counting, rates and rounded means.

Rates and means are computed on integers, so that rounding happens once, half away from
zero, on the exact quotient. Rounding a binary double or an intermediate decimal first
can move a value across a rounding boundary (0.0049999 would end as 0.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL = "is_fraud"

_WIDE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fraud_indicator(label: str | Column = LABEL) -> Column:
    """1 for a true label, 0 for false or NULL."""
    return F.when(_col(label), 1).otherwise(0)


def fraud_count(label: str | Column = LABEL) -> Column:
    """Number of rows whose label is true; NULL labels are not fraud."""
    return F.count_if(_col(label))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to an integer, exactly.

    Both sides are integers (or decimals with no fraction); the result is NULL when the
    denominator is 0 or NULL.
    """
    num = numerator.cast(_WIDE)
    den = denominator.cast(_WIDE)
    twice = F.lit(2).cast(_WIDE) * F.abs(num) + F.abs(den)
    step = F.lit(2).cast(_WIDE) * F.abs(den)
    # Integer division of non-negative decimals: subtract the remainder, then divide.
    quotient = ((twice - F.pmod(twice, step)) / step).cast(_WIDE)
    sign = (F.signum(num) * F.signum(den)).cast(_WIDE)
    return F.when(den != 0, sign * quotient)


def rate_pct(hits: str | Column, total: str | Column) -> Column:
    """100 * hits / total, exact, rounded half away from zero to 2 decimals, as a double."""
    hundredths = rounded_quotient(F.lit(10000) * _col(hits).cast(_WIDE), _col(total))
    return (hundredths / F.lit(100)).cast("double")


def scaled_mean(total: Column, count: Column, in_scale: int, out_scale: int, precision: int) -> Column:
    """Exact mean of decimals with ``in_scale`` places, rounded to ``out_scale`` places.

    ``total`` is the exact decimal sum and ``count`` the number of summed values. NULL when
    ``count`` is 0.
    """
    unscaled = (total * F.lit(10**in_scale)).cast(_WIDE)
    shift = in_scale - out_scale
    units = rounded_quotient(unscaled, count.cast(_WIDE) * F.lit(10**shift).cast(_WIDE))
    return (units / F.lit(10**out_scale)).cast(f"decimal({precision},{out_scale})")


def mean_amount(amount: str | Column = "amt") -> Column:
    """Mean of ``decimal(10,2)`` amounts, exact and rounded once to cents, as ``decimal(12,2)``.

    An aggregate expression; NULL amounts are skipped and an empty group gives NULL.
    """
    a = _col(amount)
    return scaled_mean(F.sum(a), F.count(a), 2, 2, 12)


def pct_share(part: Column, whole: Column, in_scale: int) -> Column:
    """100 * part / whole of decimals with ``in_scale`` places, rounded to 2 places, as double."""
    num = (part * F.lit(10**in_scale)).cast(_WIDE) * F.lit(10000)
    den = (whole * F.lit(10**in_scale)).cast(_WIDE)
    return F.when(den != 0, (rounded_quotient(num, den) / F.lit(100)).cast("double"))
