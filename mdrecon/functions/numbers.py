"""Numeric column expressions shared by the reconciliation and scoring operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mdrecon.functions.cols import as_col

# Longest leading numeric literal after optional white space: an optional sign, digits with an
# optional fraction (or a bare fraction), and an optional exponent. Text without such a prefix
# reads as 0, the way a lenient text-to-real cast treats it.
NUMBER_PREFIX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def as_number(column) -> Column:
    """Read text as a 64-bit float the lenient way: never fails, NULL stays NULL.

    ``'3.20'`` is 3.2, ``'12,5'`` is 12, ``'4.2 KG'`` is 4.2, ``'n/a'`` and ``''`` are 0.
    Numeric input passes through as a double.
    """
    c = as_col(column)
    literal = F.regexp_extract(c.cast("string"), NUMBER_PREFIX, 1)
    return F.when(literal == "", F.lit(0.0)).otherwise(literal.try_cast("double"))


def nan_to_null(column) -> Column:
    """NaN becomes NULL; every other double (infinities included) is kept."""
    c = as_col(column).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def pass_rate(total, failed) -> Column:
    """``100 * (total - failed) / total`` rounded half away from zero to one decimal.

    NULL when ``total`` is 0 or NULL, so an empty check has no rate rather than an error.
    """
    t = as_col(total)
    f = as_col(failed)
    return F.round(F.lit(100.0) * (t - f) / F.nullif(t, F.lit(0)), 1)


def quality_band(rate) -> Column:
    """Dashboard band of a rounded rate: ``ok`` from 99, ``warn`` from 90, else ``bad``.

    A NULL rate is ``bad``.
    """
    r = as_col(rate)
    return F.when(r >= 99, "ok").when(r >= 90, "warn").otherwise("bad")


def strict_number(column) -> Column:
    """Text as a 64-bit float if, U+0020 at both ends aside, it is one number and nothing else;
    NULL otherwise (``'12,5'``, ``'4.2 KG'``, ``''``)."""
    text = F.trim(as_col(column))
    whole = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
    return F.when(text.rlike(whole), text.try_cast("double"))
