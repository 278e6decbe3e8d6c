"""Exact decimal arithmetic helpers.

Spark sizes the result of a decimal division from its operands; with wide
operands it keeps as few as six fractional digits, and rounding that result
again to four or two places can round twice.  The helpers below cast the
operands to widths whose quotient keeps at least 14 fractional digits, then
round once, half away from zero (Spark's ``round`` on decimals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value, precision: int, scale: int) -> Column:
    """A decimal literal, or a cast of a column, to decimal(precision, scale)."""
    if isinstance(value, Column):
        return value.cast(f"decimal({precision},{scale})")
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def round_to(value, scale: int, precision: int = 38) -> Column:
    """Round half away from zero to ``scale`` places, typed decimal(precision, scale)."""
    return F.round(_col(value), scale).cast(f"decimal({precision},{scale})")


def r2(value, precision: int = 18) -> Column:
    """Round to cents, half away from zero."""
    return round_to(value, 2, precision)


def ratio_by_count(numerator, count, scale: int, precision: int = 38) -> Column:
    """``round(numerator / count, scale)`` for a decimal or integral numerator
    and an integral divisor; NULL when the divisor is 0 or NULL."""
    num = _col(numerator).cast("decimal(28,6)")
    den = _col(count).cast("decimal(19,0)")
    return round_to(F.try_divide(num, den), scale, precision)


def percent_of(part, whole, scale: int = 2, precision: int = 38) -> Column:
    """``round(100 * part / whole, scale)``; NULL when ``whole`` is 0 or NULL."""
    num = (_col(part).cast("decimal(22,2)") * F.lit(100)).cast("decimal(24,2)")
    den = _col(whole).cast("decimal(22,2)")
    return round_to(F.try_divide(num, den), scale, precision)


def in_millions(value, precision: int = 38) -> Column:
    """Money in millions, rounded to two places."""
    return round_to(_col(value).cast("decimal(28,2)") / F.lit(1000000).cast("decimal(7,0)"), 2, precision)


def div_round_half_away(num, den) -> Column:
    """``round(num / den)`` half away from zero for integral values, exactly.

    Works on the absolute values with the remainder (``%`` on decimals is
    exact), so no fractional digits are ever dropped; NULL when ``den`` is 0
    or either side is NULL.  Operands must fit decimal(38,0); those below
    2**62 are divided as integers, which is many times faster.
    """
    raw_n = _col(num).cast("decimal(38,0)")
    raw_d = _col(den).cast("decimal(38,0)")
    n = F.abs(raw_n)
    d = F.when(raw_d != 0, F.abs(raw_d))
    r = n % d
    q = ((n - r) / d).cast("decimal(38,0)")
    up = F.when(r * F.lit(2) >= d, F.lit(1)).otherwise(F.lit(0))
    small = (n < F.lit(2**62)) & (d < F.lit(2**62))
    n_int, d_int = n.cast("bigint"), d.cast("bigint")
    up_int = F.when(n_int % d_int * 2 >= d_int, F.lit(1)).otherwise(F.lit(0))
    quotient = (F.call_function("div", n_int, d_int) + up_int).cast("decimal(38,0)")
    magnitude = F.when(small, quotient).otherwise((q + up).cast("decimal(38,0)"))
    negative = (raw_n < 0) != (raw_d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)
