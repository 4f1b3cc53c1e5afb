"""Funnel rates with exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_rate(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals; 0.0
    when the denominator is 0 or either side is NULL.

    The quotient is rounded in integer arithmetic, so ties such as
    57 / 800 = 0.07125 round up exactly instead of depending on the binary
    value of the double. ``pmod`` makes the division a floor division, so
    negative counts also round half up.
    """
    scale = 10**places
    n = numerator.cast("long")
    d = denominator.cast("long")
    sign = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1))
    num = n * sign * F.lit(2 * scale) + d * sign
    den = d * sign * F.lit(2)
    # num - pmod(num, den) is an exact multiple of den, so the quotient is exact.
    steps = ((num - F.pmod(num, den)) / den).cast("long")
    rate = steps.cast("double") / F.lit(float(scale))
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(0.0)).otherwise(rate)
