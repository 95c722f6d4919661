"""Numeric column expressions used by every table of the library.

All of them are native Spark expressions, so they stay inside whole-stage code
generation.  Two rounding rules matter and are kept apart:

* ``round_half_away`` (r0, r1): scale in double first, round half away from zero,
  scale back.  Scaling first is what makes 0.44999999999999996 give 0.5.
* ``nearest_int`` (whole): nearest integer with ties to even, as a cast of a double
  to an integer behaves in most SQL engines; never truncation.

Divisions use ``try_divide`` so that a zero or NULL denominator gives NULL for that
row instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _double(c: ColumnLike) -> Column:
    return _col(c).cast("double")


def round_half_away(x: ColumnLike, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties away from zero (r0 for 0, r1 for 1).

    The value is multiplied by 10**digits in double precision, rounded to a whole
    number half away from zero, then divided back.
    """
    if digits == 0:
        return F.round(_double(x), 0)
    factor = float(10**digits)
    return F.round(_double(x) * F.lit(factor), 0) / F.lit(factor)


def nearest_int(x: ColumnLike) -> Column:
    """Nearest integer as ``int``, ties to even (102.5 -> 102, 103.5 -> 104); NULL beyond the range of ``int``."""
    return F.rint(_double(x)).try_cast("int")


def whole_half_away(x: ColumnLike) -> Column:
    """r0 as an integer: round half away from zero, then cast (104.5 -> 105); NULL beyond the range of ``int``."""
    return round_half_away(x, 0).try_cast("int")


def ratio(num: ColumnLike, den: ColumnLike, factor: float = 1.0) -> Column:
    """``factor * num / den`` as a true double division; NULL on a zero or NULL denominator."""
    numerator = _double(num) if factor == 1.0 else F.lit(float(factor)) * _double(num)
    return _nan_to_null(F.try_divide(numerator, _double(den)))


def _nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def log_value(x: ColumnLike) -> Column:
    """Natural logarithm; NULL for NULL, zero or negative input."""
    return F.ln(_double(x))


def exp_value(x: ColumnLike) -> Column:
    """Inverse of :func:`log_value`."""
    return F.exp(_double(x))


def log_exp(x: ColumnLike) -> tuple[Column, Column]:
    """The natural logarithm of ``x`` and its inverse, the two sides of a log-linear fit."""
    return log_value(x), exp_value(log_value(x))


def power(base: ColumnLike, exponent: ColumnLike | float) -> Column:
    """``base ** exponent``; a negative base with a fractional exponent gives NULL, not NaN."""
    exp_col = F.lit(float(exponent)) if isinstance(exponent, (int, float)) else _double(exponent)
    return _nan_to_null(F.pow(_double(base), exp_col))


def production_output(
    first: ColumnLike,
    second: ColumnLike,
    scale: ColumnLike | float,
    first_exp: ColumnLike | float,
    second_exp: ColumnLike | float,
) -> Column:
    """``scale * first**first_exp * second**second_exp``, multiplied left to right.

    The fitted model passes capital first; the fixed-coefficient tables pass labor
    first.  Both exponents are passed explicitly because ``1 - 1/3`` and ``2/3``
    differ as doubles.
    """
    scale_col = F.lit(float(scale)) if isinstance(scale, (int, float)) else _double(scale)
    return scale_col * power(first, first_exp) * power(second, second_exp)


def relative_error(model: ColumnLike, actual: ColumnLike) -> Column:
    """``model / actual - 1``: an unrounded fraction, positive when the model is too high."""
    return ratio(model, actual) - F.lit(1.0)


def shortfall_pct(model: ColumnLike, actual: ColumnLike) -> Column:
    """r1(100 * (1 - model / actual)): percent, positive when the model is too low."""
    return round_half_away(F.lit(100.0) * (F.lit(1.0) - ratio(model, actual)), 1)


def deviation_pct(value: ColumnLike, benchmark: ColumnLike) -> Column:
    """r1(100 * (value - benchmark) / benchmark)."""
    return round_half_away(ratio(F.lit(100.0) * (_double(value) - _double(benchmark)), benchmark), 1)


def component_total(*cols: ColumnLike) -> Column:
    """Sum across columns; NULL if any part is NULL."""
    total = _double(cols[0])
    for c in cols[1:]:
        total = total + _double(c)
    return total
