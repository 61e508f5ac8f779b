"""Pairs of strings that differ by one typing error: a code point inserted, removed or replaced.

Every string is listed under hashes of what remains when one code point is taken out, so that a join on equal
hashes brings together just the strings one edit apart, and no string is compared with all others. Hashes also
cover the kind of edit and, for a replaced code point, its place, so strings that merely lost different code
points don't meet. Rows of the join are numbers; the edit distance of the few pairs found is checked at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REMOVED, REPLACED = 1, 2


def _without_one(text: str, own: int, other: int) -> Column:
    """Hashes of a string for all edits that touch it.

    ``own`` marks the string with one code point removed, ``other`` the whole string as the shorter one of a pair.
    """
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))

    def rest(place: Column) -> Column:
        return F.concat(F.substring(F.col(text), F.lit(1), place - 1), F.substring(F.col(text), place + 1, F.length(text)))

    return F.array_distinct(F.concat(
        F.array(F.xxhash64(F.lit(other), F.col(text))),
        F.transform(places, lambda i: F.xxhash64(F.lit(own), rest(i))),
        F.transform(places, lambda i: F.xxhash64(F.lit(0), i, rest(i)))))


def one_typo_apart(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """``left_col, right_col`` of all pairs one edit apart. Both sides have different, non-null strings; the
    names differ."""
    hashed = left.select(left_col, F.explode(_without_one(left_col, REMOVED, REPLACED)).alias("hash"))
    other = right.select(right_col, F.explode(_without_one(right_col, REPLACED, REMOVED)).alias("hash"))
    pairs = hashed.join(other, "hash").select(left_col, right_col).distinct()
    return pairs.where(F.levenshtein(left_col, right_col, 1) == 1)
