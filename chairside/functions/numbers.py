"""Exact decimal arithmetic for money, means and percentages.

Reports round half away from zero; bills round half to even. Ratios are never
computed in floating point or through Spark's decimal division (which keeps a
limited number of digits and would round twice); they are computed on integers
with the integral ``div`` operator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BIG = T.DecimalType(38, 0)


def _unscaled(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact integer decimal; ``c`` has at most ``scale`` decimals."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(_BIG)


def round_ratio(num: Column, den: Column, digits: int, result: T.DecimalType,
                scale: int = 2, times: int = 1) -> Column:
    """``num * times / den`` rounded half away from zero to ``digits`` decimals, exactly.

    ``num`` and ``den`` are decimals or integers with at most ``scale`` decimals.
    The result is NULL when either input is NULL or ``den`` is 0.
    """
    n = _unscaled(num, scale) * F.lit(times).cast(_BIG)
    d = _unscaled(den, scale)
    an, ad = F.abs(n), F.abs(d)
    # floor((2|n|·10^digits + |d|) / (2|d|)) is |n/d| rounded half up at `digits` decimals.
    q = F.call_function("div", an * F.lit(2 * 10**digits).cast(_BIG) + ad, ad * F.lit(2).cast(_BIG))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast(_BIG) * F.lit(Decimal(10) ** -digits)
    return F.when(d != 0, value.cast(result))


def mean(total: Column, count: Column, digits: int, result: T.DecimalType, scale: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half away from zero; NULL when ``count`` is 0."""
    return round_ratio(total, count, digits, result, scale=scale)


def percent(part: Column, whole: Column, digits: int = 2,
            result: T.DecimalType = T.DecimalType(10, 2), scale: int = 0) -> Column:
    """``part * 100 / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(part, whole, digits, result, scale=scale, times=100)


def cents_half_even(c: Column, result: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """Round an exact decimal to cents, half to even (the rounding of the billing job)."""
    return F.bround(c, 2).cast(result)
