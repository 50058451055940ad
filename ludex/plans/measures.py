"""Exact measures shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(col: Column | str) -> Column:
    """Sum of an integer column without overflow (decimal(38,0))."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,0)"))


def mean_half_up(total: Column, count: Column, places: int = 4) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to ``places`` decimals.

    Uses integer arithmetic only: ``(2 * |total| * 10^places + count) div (2 * count)``,
    so no intermediate rounding can move a value across a half.
    """
    scale = 10 ** places
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    mag = (F.abs(t) * F.lit(2 * scale) + n).cast("decimal(38,0)")
    two_n = (n * F.lit(2)).cast("decimal(38,0)")
    units = ((mag - F.pmod(mag, two_n)) / two_n).cast("decimal(38,0)")
    signed = F.when(t < 0, -units).otherwise(units)
    out = (signed / F.lit(scale)).cast(f"decimal(24,{places})")
    return F.when(count > 0, out)


def mean_to_one_place(mean4: Column) -> Column:
    """Render a four-decimal mean with one decimal, halves to even (10.25 -> '10.2')."""
    return F.format_string("%.1f", F.bround(mean4, 1).cast("double"))
