"""Exact rounding of money ratios, halves away from zero.

A decimal mean in Spark is first rounded to six places and then again to the
requested scale, which can round twice.  These helpers work on whole units
(cents, counts) with integer division so the single rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit_dec(value: int) -> Column:
    return F.lit(value).cast("decimal(38,0)")


def round_ratio_half_up(numerator: Column, denominator: Column, num_scale: int,
                        out_scale: int) -> Column:
    """``round(numerator / denominator, out_scale)`` computed exactly.

    ``numerator`` is a decimal (or integral) with ``num_scale`` places and
    ``denominator`` a whole number (a count, or an amount in whole cents).
    NULL when the denominator is NULL or zero, or the numerator is NULL.
    """
    num_units = (numerator * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    big_n = num_units * _lit_dec(10 ** out_scale)
    big_d = denominator.cast("decimal(38,0)") * _lit_dec(10 ** num_scale)
    a = F.abs(big_n) * 2 + F.abs(big_d)
    b = F.abs(big_d) * 2
    # floor(a / b) for positive integers: subtract the remainder first so the
    # division is exact and no intermediate rounding can occur.
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when((big_n < 0) != (big_d < 0), -q).otherwise(q)
    out_type = f"decimal(38,{out_scale})"
    return F.when(denominator.isNull() | (denominator == 0), F.lit(None).cast(out_type)).otherwise(
        (signed.cast(out_type) / F.lit(10 ** out_scale)).cast(out_type))
