"""Numeric expressions: exact half-up rounding of ratios, bands and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed win-price bands; the first includes 0 and the last is open.
PRICE_BAND_EDGES = [0, 0.2, 0.5, 0.8, 2, 5, 10, 20, 30]

# Map classes of per-country click totals: left-closed edges, last open.
CLICK_CLASS_EDGES = [1, 10, 50, 100, 500]


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """``round(num / den, digits)`` with halves rounded up, computed in integers.

    ``floor((2 * num * 10^d + den) / (2 * den)) / 10^d`` is exact for
    non-negative counts, unlike rounding the double ratio.  Null when ``den``
    is 0 or null.
    """
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    q = F.call_function("div", F.lit(2 * scale) * n + d, F.nullif(F.lit(2) * d, F.lit(0)))
    return F.when(d > 0, q / F.lit(float(scale)))


def percent_of_ratio(num: Column, den: Column, digits: int) -> Column:
    """``round(num / den, digits) * 100`` with halves rounded up.

    The integer quotient is divided by ``10^(digits - 2)`` directly, which
    gives the double nearest the decimal result (``3.57``, not
    ``3.5700000000000003``).
    """
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    q = F.call_function("div", F.lit(2 * scale) * n + d, F.nullif(F.lit(2) * d, F.lit(0)))
    return F.when(d > 0, q / F.lit(float(10 ** (digits - 2))))


def price_band(price: Column, top_label: Column) -> Column:
    """Band label of a win price: ``0-0.2`` ... ``20-30``, then ``30-M``.

    Bands are right-closed and the first includes 0; ``top_label`` is the
    label of prices above 30.  Null and negative prices give null.
    """
    expr = F.when(price.isNull() | (price < 0), None)
    edges = PRICE_BAND_EDGES
    for lo, hi in zip(edges[:-1], edges[1:]):
        expr = expr.when(price <= hi, F.lit(f"{_fmt(lo)}-{_fmt(hi)}"))
    return expr.otherwise(top_label)


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def population_millions(pop: Column) -> Column:
    """Population in millions, unrounded; 0 becomes null."""
    return F.when(pop != 0, pop / F.lit(1_000_000.0))


def click_class(clicks: Column) -> Column:
    """Map class 1..5 for click totals in [1,10), [10,50), [50,100), [100,500), 500+."""
    e = CLICK_CLASS_EDGES
    return (F.when(clicks.isNull() | (clicks < e[0]), None)
            .when(clicks < e[1], 1).when(clicks < e[2], 2)
            .when(clicks < e[3], 3).when(clicks < e[4], 4).otherwise(5))
