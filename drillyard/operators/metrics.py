"""Exact rounded ratios and small aggregate helpers.

Percentages and rates are rounded half up. Rather than dividing decimals and
rounding the (already rounded) quotient, the ratios are computed in integer
units of the last kept decimal: ``floor((2 * n * 10**k + d) / (2 * d))`` is
``n / d`` rounded half up to ``k`` decimals for non-negative ``n`` and positive
``d``. The quotient comes from integer division, so the result is exact at any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drillyard.functions.text import ColumnOrName, _col


def rounded_ratio(n: ColumnOrName, d: ColumnOrName, scale: int, factor: int = 1, precision: int = 20) -> Column:
    """``factor * n / d`` rounded half up to ``scale`` decimals, as
    ``decimal(precision, scale)``; NULL when ``d`` is 0 or NULL."""
    num = _col(n).cast("decimal(38,0)") * F.lit(2 * factor * 10**scale).cast("decimal(38,0)")
    den = _col(d).cast("decimal(38,0)")
    units = F.call_function("div", num + den, F.nullif(den, F.lit(0).cast("decimal(38,0)")) * 2)
    value = units.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(den > 0, value.try_cast(f"decimal({precision},{scale})"))


def share(n: ColumnOrName, d: ColumnOrName) -> Column:
    """``n / d`` as a double; NULL when ``d`` is 0."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def distinct_days(day: ColumnOrName) -> Column:
    """Aggregate: the number of distinct days among rows of a single year. Each day of the
    year is one bit, so a group is one small row however many days it has, and it is
    shuffled once, where ``count_distinct`` shuffles every day of it first."""
    number = F.dayofyear(_col(day))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number % 64)
    words = [F.bit_or(F.when(F.shiftright(number, 6) == i, bit)) for i in range(6)]
    return sum((F.coalesce(F.bit_count(w), F.lit(0)) for w in words), F.lit(0)).cast("long")
