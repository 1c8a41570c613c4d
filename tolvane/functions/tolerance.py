"""The tolerance verdict.

A reading passes when ``nominal - minus <= reading <= nominal + plus``, both
ends included, in binary double arithmetic exactly in that form. There is
no epsilon and no absolute value of the tolerances: with nominal 0.7 and
plus 0.1 the upper limit is 0.7999999999999999, so a reading of 0.8 fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | None, name: str) -> Column:
    return F.col(name) if c is None else c


def lower_limit(nominal: Column | None = None, minus: Column | None = None) -> Column:
    """``nominal - minus``; the columns default to ``nominal_value`` and ``tolerance_minus``."""
    return _c(nominal, "nominal_value") - _c(minus, "tolerance_minus")


def upper_limit(nominal: Column | None = None, plus: Column | None = None) -> Column:
    """``nominal + plus``; the columns default to ``nominal_value`` and ``tolerance_plus``."""
    return _c(nominal, "nominal_value") + _c(plus, "tolerance_plus")


def in_tolerance(value: Column | None = None, nominal: Column | None = None, minus: Column | None = None,
                 plus: Column | None = None) -> Column:
    """The verdict; the columns default to ``measured_value`` and the spec columns."""
    v = _c(value, "measured_value")
    return (lower_limit(nominal, minus) <= v) & (v <= upper_limit(nominal, plus))
