"""Exact integer arithmetic for averages and shares.

Averages and percentages are computed from integer sums and counts so that
rounding is exact at any scale: no double rounding and no truncated decimal
intermediate, however many customers there are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL `div`), as BIGINT."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def round_half_away_div(num: Column, den: Column) -> Column:
    """num / den rounded to the nearest integer, halves away from zero.

    NULL when either side is NULL or den is 0. Both sides are integers, so
    8.5 becomes 9 and -8.5 becomes -9 exactly.
    """
    n = num.cast("long")
    d = den.cast("long")
    magnitude = _div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(
        F.signum(n).cast("long") * F.signum(d).cast("long") * magnitude
    )


def int_div_or_null(num: Column, den: Column) -> Column:
    """Truncating integer division; NULL instead of an error when den is 0."""
    d = den.cast("long")
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(_div(num, d))


def pct_two_decimals(num: Column, den: Column) -> Column:
    """100 * num / den as DECIMAL(5,2), rounded half away from zero, exactly.

    Computed in hundredths of a percent with integers and then scaled, so no
    intermediate decimal is truncated. NULL when den is 0. Inputs are
    non-negative counts with num <= den.
    """
    n = num.cast("long")
    d = den.cast("long")
    hundredths = _div(n * 20000 + d, d * 2)
    return F.when(d == 0, F.lit(None).cast("decimal(5,2)")).otherwise(
        (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
    )
