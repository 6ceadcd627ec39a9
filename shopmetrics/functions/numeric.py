"""Numeric expressions: safe ratios, half-to-even rounding, bins and scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, default=None) -> Column:
    """num / den as double; ``default`` (or null) when den is 0 or null."""
    out = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return out if default is None else F.coalesce(out, F.lit(float(default)))


def pct(num, den, default=None) -> Column:
    """100 * num / den."""
    return ratio(num, den, default) * F.lit(100.0)


def round_even(c, places: int) -> Column:
    """Round half to even on the decimal value (0.125 -> 0.12, 2.5 -> 2)."""
    return F.bround(_col(c), places)


def bin_by_edges(value, edges: list) -> Column:
    """1 + number of edges strictly below the value (quantile bin numbering, equal values share a bin)."""
    v = _col(value)
    total = F.lit(1)
    for e in edges:
        e_col = e if isinstance(e, Column) else F.lit(float(e))
        total = total + F.when(e_col < v, 1).otherwise(0)
    return total.cast("int")


def right_closed_bin(value, low: float, width: float, bins: int) -> Column:
    """Index 0..bins-1 of the right-closed bin (low + i*width, low + (i+1)*width], else null.

    The lowest edge itself falls outside every bin.
    """
    v = _col(value).cast("double")
    idx = (F.ceil((v - F.lit(float(low))) / F.lit(float(width))) - 1).cast("int")
    return F.when((v > low) & (v <= low + width * bins), idx)


def clamp01(c) -> Column:
    return F.least(F.greatest(_col(c), F.lit(0.0)), F.lit(1.0))


def md5_bucket(c, buckets: int = 100) -> Column:
    """Deterministic bucket 0..buckets-1 from the first 32 bits of md5 of the text of c."""
    return (F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def md5_order_key(c) -> Column:
    """Deterministic pseudo-random ordering key: the md5 hex digest of the text of c."""
    return F.md5(_col(c).cast("string"))


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows with both values; null if either is constant there."""
    a, b = a.cast("double"), b.cast("double")
    spread = F.stddev_pop(F.when(b.isNotNull(), a)) * F.stddev_pop(F.when(a.isNotNull(), b))
    return F.try_divide(F.covar_pop(a, b), spread)
