"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(c), "month")


def is_finite(c: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Banker's rounding, as Python and NumPy round."""
    return F.bround(c, places)


def md5_uniform(seed: int, key: Column, step: Column) -> Column:
    """A repeatable draw in [0, 1) for a key and a step.

    The first eight hex digits of MD5('<seed>:<key>:<step>') read as an
    unsigned 32-bit integer, divided by 2^32. Any engine with MD5 can repeat it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), key.cast("string"), step.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI mode would raise)."""
    return F.when(den != 0, num / den)
