"""Text handling with the shop's two kinds of case folding and whitespace rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; Cyrillic and other letters keep their case."""
    return F.translate(c, _UPPER, _LOWER)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_empty(c: Column) -> Column:
    """NULL or ''."""
    return c.isNull() | (c == F.lit(""))


def is_blank(c: Column) -> Column:
    """NULL, '' or only white space."""
    return c.isNull() | ~c.rlike(r"(?U)\S")


def like_literal_backslash(term: str) -> str:
    """A LIKE pattern in which only '%' and '_' are special: backslashes are doubled."""
    return term.replace("\\", "\\\\")


def contains_pattern(c: Column, term: str) -> Column:
    """``c`` contains ``term`` where '_' is any one character and '%' any run; ASCII case ignored."""
    pattern = "%" + like_literal_backslash(term.translate(str.maketrans(_UPPER, _LOWER))) + "%"
    return ascii_lower(c).like(pattern)


def contains_unicode_ci(c: Column, term: str) -> Column:
    """``c`` contains ``term`` literally, both lower-cased with full Unicode rules."""
    return F.lower(c).contains(F.lower(F.lit(term)))


def is_pdf_name(name: Column) -> Column:
    """Not empty and the last four characters are '.pdf' in any letter case."""
    return (~is_empty(name)) & (F.lower(F.substring(name, -4, 4)) == F.lit(".pdf"))
