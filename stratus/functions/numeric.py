"""Exact rounding and exact means as JVM-side column expressions.

Floating-point sums depend on how rows are split into partitions, so a mean
computed with ``avg`` can flip its second decimal between runs. Here values are
summed as integers, grouped by size: whole millions, what is left in 1/10^4 units,
and the rest of that in 1/10^12 units. That is exact for twelve decimals and order
independent, and the sums are bigints, which aggregate without boxed decimals. Only
the mean of a group is computed on decimals, halves rounded to even.

A value counts as the shortest decimal that names it. From 10^15 on neighbouring
doubles are an eighth or more apart, and those values are summed as doubles.
Infinite values are no measurements and take no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 10**4
REST = 10**8  # parts of 1/SCALE in which the rest is counted
MILLION = 10**6
HUGE = 1e15
SUMS = ["millions", "whole", "rest", "huge", "n"]


def not_nan(col: Column | str) -> Column:
    """The value, with NaN turned into null (NaN never takes part in a measure)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def _whole_part(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def exact_parts(col: Column | str) -> list[Column]:
    """The numbers whose sums over rows give a measure's exact sum, named as in ``SUMS``; null where there is nothing to add.

    Values under a million take the short way in doubles. For larger ones, whose
    digits reach less far, the parts are taken from the decimal.
    """
    value = F.when(F.abs(not_nan(col)) < float("inf"), not_nan(col))
    small, large = F.abs(value) < MILLION, F.abs(value) < HUGE
    whole = F.rint(value * SCALE).cast("bigint")
    rest = F.rint((value - whole / F.lit(float(SCALE))) * float(SCALE * REST)).cast("bigint")
    exact = value.try_cast("decimal(28,12)")
    left = (exact % MILLION) * SCALE
    parts = [
        F.when(~small & large, _whole_part(exact, MILLION)),
        F.when(small, whole).when(large, _whole_part(left, 1)),
        F.when(small, rest).when(large, ((left % 1) * REST).cast("bigint")),
        F.when(~large, value),
        F.when(value.isNotNull(), F.lit(1)),
    ]
    return [part.cast("double" if name == "huge" else "bigint").alias(name) for name, part in zip(SUMS, parts, strict=True)]


def exact_sums(col: Column | str) -> list[Column]:
    """Aggregates that add up ``exact_parts``, under the same names."""
    return [F.sum(part).alias(name) for name, part in zip(SUMS, exact_parts(col), strict=True)]


def half_even_div(num: Column, den: Column) -> Column:
    """``num / den`` for integers, rounded to an integer with halves to even.

    ``den`` must be positive.  Works for negative numerators.
    """
    num, den = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("bigint")
    up = (r * 2 > den) | ((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    return q + F.when(up, F.lit(1)).otherwise(F.lit(0))


def _total(millions: Column, whole: Column, rest: Column) -> Column:
    """The sum in 1/10^12 units."""
    zero = F.lit(0)
    high = F.coalesce(millions, zero).cast("decimal(20,0)") * F.lit(MILLION * SCALE).cast("decimal(11,0)") + F.coalesce(whole, zero).cast("decimal(20,0)")
    return (high.cast("decimal(29,0)") * F.lit(REST).cast("decimal(9,0)") + F.coalesce(rest, zero).cast("decimal(20,0)")).cast("decimal(38,0)")


def _as_double(millions: Column, whole: Column, rest: Column, huge: Column) -> Column:
    return huge + _total(millions, whole, rest).cast("double") / float(SCALE * REST)


def sum_2dp_of(millions: Column, whole: Column, rest: Column, huge: Column, n: Column) -> Column:
    """The sum that ``exact_sums`` give, rounded to 2 decimals with halves to even; null when there is no value."""
    exact = half_even_div(_total(millions, whole, rest), F.lit(SCALE * REST // 100)).cast("double") / 100.0
    return F.when(n > 0, F.when(huge.isNull(), exact).otherwise(_as_double(millions, whole, rest, huge)))


def mean_2dp_of(millions: Column, whole: Column, rest: Column, huge: Column, n: Column) -> Column:
    """The mean that ``exact_sums`` give, rounded to 2 decimals with halves to
    even; null when there is no value.  Never returns -0.0."""
    count = F.when(n > 0, n).cast("decimal(20,0)")
    exact = half_even_div(_total(millions, whole, rest), count * F.lit(SCALE * REST // 100).cast("decimal(12,0)")).cast("double") / 100.0
    return F.when(huge.isNull(), exact).otherwise(F.rint(_as_double(millions, whole, rest, huge) / n * 100) / 100 + 0.0)


def mean_2dp(col: Column | str) -> Column:
    """Aggregate: exact mean of a measure, rounded to 2 decimals with halves to even; null when there is no value."""
    return mean_2dp_of(*exact_sums(col))


def mean_exact_of(millions: Column, whole: Column, rest: Column, huge: Column, n: Column) -> Column:
    """The mean that ``exact_sums`` give as a double, unrounded; null when there is no value."""
    short = whole.cast("double") / (n * SCALE).cast("double")
    full = _total(millions, whole, rest).cast("double") / (n.cast("double") * float(SCALE * REST))
    mean = F.when(huge.isNotNull(), _as_double(millions, whole, rest, huge) / n).when((rest == 0) & millions.isNull(), short).otherwise(full)
    return F.when(n > 0, mean)


def mean_exact(col: Column | str) -> Column:
    """Aggregate: the exact mean of a measure as a double, unrounded; null when there is no value."""
    return mean_exact_of(*exact_sums(col))


def pct_1dp(count: Column, total: Column) -> Column:
    """``count * 100 / total`` rounded to one decimal, halves to even."""
    return half_even_div(count * 1000, total).cast("double") / 10.0
