"""Numeric column expressions: rounding, finiteness, text to number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with no exponent or words.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals, ties to even on the scaled double.

    ``rint(x * 10^d) / 10^d`` matches NumPy's rounding of float64 values;
    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion, and both disagree on many ties.
    """
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c) -> Column:
    """NaN stands for a missing value; make it SQL NULL."""
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def valid_price(c) -> Column:
    """A price that is present, finite and strictly positive."""
    return F.coalesce(is_finite(c) & (col_(c) > 0), F.lit(False))


def stripped(c) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def parse_decimal(c) -> Column:
    """Text trimmed of white space and read as a decimal number, else NULL."""
    raw, t = col_(c), stripped(c)
    # Most texts have no white space to trim.
    return F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double")).when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def safe_divide(num, den) -> Column:
    """``num / den``, NULL when the denominator is NULL or zero."""
    d = col_(den)
    return F.when(d.isNotNull() & (d != 0), col_(num) / d)


def per_accelerator(price, count) -> Column:
    """Price per accelerator: ``price / count`` when count > 0, else price."""
    n = col_(count)
    return F.when(F.coalesce(n > 0, F.lit(False)), col_(price) / n).otherwise(col_(price))
