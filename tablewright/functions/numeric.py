"""Numeric column expressions that keep Spark's ANSI mode from raising.

Every helper returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DoubleType, FloatType

# Plain decimal numbers: optional sign, digits, optional fractional part.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text to double: surrounding spaces are ignored, anything that is not a
    plain decimal number (empty, '?', 'NaN', '1.2.0', NULL) becomes NULL."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def missing(c, floating: bool) -> Column:
    """True where a value is missing: NULL, or NaN in a floating column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def is_floating(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def truncate_to_int(c) -> Column:
    """Float to int, truncating toward zero; NaN and out-of-range give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c).try_cast("int")


def round_half_even(c, digits: int = 2) -> Column:
    """Round by scaling then ``rint`` (ties to even on the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def rescale(c, divisor: float) -> Column:
    """Unit change such as minutes to hours, or percent to fraction."""
    return _col(c).try_cast("double") / F.lit(float(divisor))


def clip(c, lo=None, hi=None) -> Column:
    """Cap at one or both ends; NULL stays NULL (unlike greatest/least)."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)
