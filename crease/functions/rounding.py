"""Exact two-place rounding of ratios.

Every rate in the reports is ``numerator / denominator`` rounded half away from zero to two
places, and NULL when the denominator is 0. Doubles cannot do that reliably (``1.005`` is
stored as ``1.00499...``), so the division runs in Spark decimals, whose ``round`` is
HALF_UP on the exact quotient, and only the final value is cast to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer counts and sums fit in 19 digits. The factor gets a narrow type of its own: a wide one
# would leave the quotient only six decimal places, and rounding those again to two is not exact.
_INT_DECIMAL = "decimal(20,0)"
_FACTOR_DECIMAL = "decimal(3,0)"


def _as_col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def r2_decimal(numerator: Column | str, denominator: Column | str, times: int = 1) -> Column:
    """``times * numerator / denominator`` rounded half away from zero to 2 places, as DECIMAL.

    Both operands are integer expressions. The result stays decimal so that it can take part in
    further exact arithmetic (the performance index sums rounded terms).
    """
    num = _as_col(numerator).cast(_INT_DECIMAL)
    if times != 1:
        num = num * F.lit(times).cast(_FACTOR_DECIMAL)
    den = _as_col(denominator).cast(_INT_DECIMAL)
    return F.round(F.try_divide(num, den), 2)


def to_double(value: Column) -> Column:
    """Cast an exact decimal result to DOUBLE for output."""
    return value.cast("double")


def r2(numerator: Column | str, denominator: Column | str, times: int = 1) -> Column:
    """``times * numerator / denominator`` rounded half away from zero to 2 places, as DOUBLE.

    NULL when the denominator is 0 or either side is NULL.
    """
    return to_double(r2_decimal(numerator, denominator, times))
