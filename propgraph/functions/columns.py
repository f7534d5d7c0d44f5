"""Column expressions shared by the readers and operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relation labels of the follow graph, as stored after normalization.
RELATIONS = ("follows", "is-friends-with", "has-blocked", "mentions")

# Pattern of an optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, CR, LF)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def drop_trailing_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(col(c), r"\r\z", "")  # unlike $, \z does not match before a last line break


def normalize_rel(c: str | Column) -> Column:
    """Relation label trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(col(c)))


def to_bigint(c: str | Column) -> Column:
    """Integer text to BIGINT; NULL when it is not an integer or out of range."""
    text = col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def floor_div(a: str | Column, b: int) -> Column:
    """Exact floor division of a BIGINT by a positive integer constant.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal division
    below has no remainder and the cast back to BIGINT loses nothing.
    """
    a = col(a)
    exact = (a - F.pmod(a, F.lit(b).cast("bigint"))).cast("decimal(38,0)")
    return (exact / F.lit(b).cast("decimal(38,0)")).cast("bigint")


def xml_escape(c: str | Column) -> Column:
    """Escape the five XML special characters; NULL becomes ''."""
    out = F.coalesce(col(c), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
