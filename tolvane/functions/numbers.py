"""Parsing typed-in numbers and printing numbers as text.

Form fields arrive as text. Spark's casts accept spellings a form parser
would refuse (``1.5d``) and refuse some it accepts, so every parse first
checks the text against an explicit pattern and then uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits, white space allowed around them.
INTEGER_TEXT = r"^(?U)\s*[+-]?[0-9]+\s*$"
# Optional '+' and decimal digits, white space allowed around them.
UNSIGNED_INTEGER_TEXT = r"^(?U)\s*\+?[0-9]+\s*$"
# Decimal or exponent notation: 12, -1.5, .5, 5., 3e2, 1.2E-3.
DECIMAL_TEXT = r"^(?U)\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_integer(c: Column) -> Column:
    """The integer a text spells, or NULL (also NULL when it overflows a bigint)."""
    return F.when(c.rlike(INTEGER_TEXT), _trimmed(c).try_cast("bigint"))


def parse_positive_integer(c: Column) -> Column:
    """Digits with an optional '+', value above 0; NULL otherwise."""
    v = F.when(c.rlike(UNSIGNED_INTEGER_TEXT), _trimmed(c).try_cast("bigint"))
    return F.when(v > 0, v)


def parse_decimal(c: Column) -> Column:
    """A finite number in decimal or exponent notation, or NULL."""
    v = F.when(c.rlike(DECIMAL_TEXT), _trimmed(c).try_cast("double"))
    return F.when(v.isNotNull() & (F.abs(v) < F.lit(float("inf"))), v)


def _decimal_digits(c: Column) -> Column:
    """Plain (non-exponent) text of a double from its shortest decimal form, trailing zeros removed.

    Where the shortest form has an exponent, its point is moved by that many
    places. Zero keeps its sign ('-0'), as a round trip needs.
    """
    text = F.regexp_replace(c.cast("double").cast("string"), r"\.0(?=E|$)", "")
    sign, whole, part = (F.regexp_extract(text, r"^(-?)(\d+)\.?(\d*)E", i) for i in (1, 2, 3))
    digits, power = F.concat(whole, part), F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    split = power + 1
    large = F.concat(sign, F.rpad(F.substring(digits, F.lit(1), split), split, F.lit("0")),
                     F.when(F.length(digits) > split, F.concat(F.lit("."), F.substring(digits, split + 1, F.length(digits))))
                     .otherwise(F.lit("")))
    return F.when(power.isNull(), text).when(power < 0, small).otherwise(large)


def plain_number(c: Column) -> Column:
    """Plain decimal text with at least one decimal place: 0.0005 -> '0.0005', 1 -> '1.0'."""
    t = _decimal_digits(c)
    return F.when(c.isNull(), None).when(t.contains("."), t).otherwise(F.concat(t, F.lit(".0")))


def compact_number(c: Column) -> Column:
    """Shortest decimal text, integers without a decimal point and zero without a sign: 1 -> '1', 0.05 -> '0.05'."""
    t = _decimal_digits(F.when(c == 0, F.lit(0.0)).otherwise(c))
    return F.when(c.isNull(), None).otherwise(t)


def thousands(c: Column) -> Column:
    """An integer with ',' every three digits: 48200 -> '48,200'."""
    return F.format_number(c, 0)
