"""A category dictionary from which lines can be withdrawn.

Bits of a Bloom filter are shared by many terms and can't be cleared. Here each large category keeps a 64-bit hash of
every term instead, with the number of lines that gave it. Withdrawn lines lower these numbers, and a term goes
once none of its lines is left. A lookup is wrong only if a key's hash equals that of another term: for a category
of n terms the chance is n / 2^64.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..tables import read_table
from .dictionary import (DICT_LOOKUP_KEYS_SQL, Dictionary, exact_tier, lower_median, normalize_terms, parse_entries,
                         plan_tiers)


def hashed_tier(terms: DataFrame) -> DataFrame:
    """``category, hash, occurrences`` of the large categories."""
    return terms.where("tier = 'bloom'").groupBy("category", F.xxhash64("term").alias("hash")) \
        .agg(F.count("*").alias("occurrences"))


def _less(tier: DataFrame, withdrawn: DataFrame, term: str) -> DataFrame:
    """The tier without the withdrawn occurrences, and without terms that have none left."""
    gone = withdrawn.withColumnRenamed("occurrences", "gone")
    left = F.col("occurrences") - F.coalesce("gone", F.lit(0))
    return tier.join(gone, ["category", term], "left").select("category", term, left.alias("occurrences")) \
        .where("occurrences > 0")


class WithdrawableDictionary(Dictionary):
    """A dictionary whose ``filters`` hold ``category, hash, occurrences``."""

    @classmethod
    def build(cls, sizes: DataFrame, entries: DataFrame) -> WithdrawableDictionary:
        plan = plan_tiers(sizes)
        terms = normalize_terms(parse_entries(entries), plan)
        return cls(plan, exact_tier(terms), hashed_tier(terms))

    def withdraw(self, entries: DataFrame) -> WithdrawableDictionary:
        """The dictionary without these lines, each of which must have been built into it."""
        terms = normalize_terms(parse_entries(entries), self.plan)
        return WithdrawableDictionary(self.plan, _less(self.exact, exact_tier(terms), "term"),
                                      _less(self.filters, hashed_tier(terms), "hash"))

    def hits(self, keys: DataFrame, key_col: str) -> DataFrame:
        """``key_col, category`` for each holding category of each (lower-cased) key."""
        exact = keys.join(self.exact.withColumnRenamed("term", key_col), key_col)
        hashed = keys.withColumn("hash", F.xxhash64(key_col)).join(self.filters, "hash")
        return exact.select(key_col, "category").unionByName(hashed.select(key_col, "category"))


def dict_withdraw_entries(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Lookups after the lines with entry_id up to cutoff (default: the lower median) were withdrawn.

    The dictionary is built from all lines and saved. Then it is loaded, the withdrawn lines alone are taken out, and
    the updated tiers are written.
    """
    entries = read_table(spark, data_dir, "dict_entries")
    path = WithdrawableDictionary.build(read_table(spark, data_dir, "category_sizes"), entries).save(
        new_work_dir(spark, "dictionary-withdrawable"))
    if cutoff is None:
        cutoff = lower_median(entries.select("entry_id"), "entry_id")
    saved = WithdrawableDictionary.load(spark, path)
    updated = saved.withdraw(entries.where(F.col("entry_id") <= F.lit(cutoff))).save(
        new_work_dir(spark, "dictionary-after-withdrawal"))
    return WithdrawableDictionary.load(spark, updated).lookup(read_table(spark, data_dir, "lookup_keys"), "key")


# DuckDB SQL: lookups in a dictionary of the remaining lines.
DICT_WITHDRAW_ENTRIES_SQL = DICT_LOOKUP_KEYS_SQL.replace(
    "FROM dict_entries", "FROM (FROM dict_entries WHERE entry_id > "
                         "(SELECT quantile_disc(entry_id, 0.5) FROM dict_entries))")
