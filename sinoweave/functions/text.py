"""String tests and splitting rules shared by the readers and corpus jobs.

White space here means the code points U+0000-U+0020 (controls and the
space). U+3000 is not white space until it is width-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_CLASS = r"[\x00-\x20]"
# A finite decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent. NaN, infinity and letters do not match.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def non_empty(col: Column | str) -> Column:
    """True when the value is not null and has at least one code point."""
    c = _c(col)
    return F.coalesce(F.char_length(c) > 0, F.lit(False))


def has_content(col: Column | str) -> Column:
    """True when the value is not null and holds a code point above U+0020."""
    c = _c(col)
    return F.coalesce(c.rlike(r"[^\x00-\x20]"), F.lit(False))


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing code points up to U+0020."""
    return F.regexp_replace(_c(col), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_ws(col: Column | str) -> Column:
    """Split a stripped string at runs of white space; '' gives []."""
    s = strip_ws(col)
    return F.when(F.char_length(s) == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(s, r"[\x00-\x20]+"))


def lower_each(col: Column | str) -> Column:
    """Lower case of every code point by itself: no final sigma, and no added dot for U+0130."""
    return F.lower(F.translate(_c(col), "\u03a3\u0130", "\u03c3i"))


def is_decimal(col: Column | str) -> Column:
    """True when the whole string is a finite decimal number."""
    c = _c(col)
    return F.coalesce(c.rlike(rf"^{DECIMAL}\z")
                      & (F.abs(c.try_cast("double")) < F.lit(float("inf"))), F.lit(False))


def decimal_or_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(is_decimal(c), c.try_cast("double"))
