"""Ratios and rounding.

Rounded figures are computed in decimal arithmetic and rounded half away
from zero on the decimal value, so 23/40 rounds to 0.58 regardless of how
the ratio would be represented as a binary double.  Counts are cast to
``decimal(20,0)``, which holds any 64-bit count, and quotients are rounded
once, by whole-number division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(20,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column, factor: float = 1.0) -> Column:
    """Unrounded ``factor * num / den`` as a double; null when ``den`` is 0 or null."""
    n = _col(num).cast("double")
    if factor != 1.0:
        n = n * F.lit(float(factor))
    return F.try_divide(n, _col(den).cast("double"))


def _rounded_quotient(num: Column, den: Column, factor: int, scale: int) -> Column:
    """``factor * num / den`` of whole decimals, rounded half away from zero; null when ``den`` is 0 or null."""
    unit = 10 ** scale
    twice = F.abs(num) * F.lit(2 * unit * factor).cast("decimal(9,0)") + F.abs(den)
    units = F.call_function("div", twice, F.nullif(F.abs(den) * F.lit(2).cast("decimal(1,0)"), F.lit(0)))
    return F.sign(num) * F.sign(den) * units / F.lit(float(unit))


def rounded_ratio(num: str | Column, den: str | Column, factor: int = 1,
                  scale: int = 2) -> Column:
    """``factor * num / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    return _rounded_quotient(_col(num).cast(_COUNT), _col(den).cast(_COUNT), factor, scale)


def rounded_pct(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half away from zero."""
    return rounded_ratio(num, den, factor=100, scale=scale)


def rounded_growth_pct(cur_num: str | Column, cur_den: str | Column,
                       prev_num: str | Column, prev_den: str | Column,
                       scale: int = 2) -> Column:
    """Growth ``100 * (r - p) / p`` of ``r = cur_num/cur_den`` over ``p = prev_num/prev_den``.

    Evaluated exactly as ``100 * (cn*pd - pn*cd) / (cd*pn)`` and rounded half
    away from zero; null when either ratio is undefined or ``p`` is 0.
    """
    cn, cd = _col(cur_num).cast(_COUNT), _col(cur_den).cast(_COUNT)
    pn, pd = _col(prev_num).cast(_COUNT), _col(prev_den).cast(_COUNT)
    valid = (cd != 0) & (pd != 0)
    return F.when(valid, _rounded_quotient(cn * pd - pn * cd, cd * pn, 100, scale))
