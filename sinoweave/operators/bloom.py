"""Bloom filters stored as tables of fixed-size blocks.

The m bits of a category's filter are cut into blocks of 32,768. One hash of a term picks its
block, larger blocks being likelier, and k further independent hashes pick bits inside it. The false-positive
rate therefore stays close to the one the sizing promises, and testing a key needs a single row of the
table for each category instead of k. Building shuffles each distinct term once, to the task that
owns its block. Both run for any number of categories at once, and no filter is ever gathered into one row.

Sizing follows the usual formulas: ``m = floor(-n ln p / (ln 2)^2)`` bits and
``k = max(1, round(m / n * ln 2))`` hashes for capacity n and rate p.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32_768     # size of the bitmaps that Spark's bitmap functions make


def filter_bits(capacity: int, fpp: float) -> int:
    return int(math.floor(-capacity * math.log(fpp) / (math.log(2) ** 2)))


def filter_hashes(capacity: int, bits: int) -> int:
    return max(1, int(round(bits / capacity * math.log(2))))


def bits_col(capacity: Column, fpp: float) -> Column:
    """Column form of filter_bits."""
    return F.floor(-capacity * F.lit(math.log(fpp)) / F.lit(math.log(2) ** 2)).cast("long")


def hashes_col(capacity: Column, bits: Column) -> Column:
    """Column form of filter_hashes (halves round up)."""
    return F.greatest(F.lit(1), F.floor(bits / capacity * F.lit(math.log(2)) + 0.5)).cast("int")


def block_of(term: Column, bits: Column) -> Column:
    """Number of the block that holds term in a filter of m bits."""
    return F.floor(F.pmod(F.xxhash64(term), bits) / BLOCK_BITS).cast("long")


def positions(term: Column, block: Column, bits: Column, hashes: Column) -> Column:
    """array<long> of the k bit positions of term inside its block; the last block may be shorter."""
    size = F.least(F.lit(BLOCK_BITS).cast("long"), bits - block * BLOCK_BITS)
    return F.transform(F.sequence(F.lit(1), hashes), lambda i: F.pmod(F.xxhash64(term, i), size))


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (position % 8).cast("int")) == 1


def build(terms: DataFrame, plan: DataFrame) -> DataFrame:
    """``category, block, bitmap`` of every filter; blocks without a term have no row.

    terms holds ``category, term``; plan holds ``category, bits, hashes``
    for each filter. Terms are de-duplicated first, so a very frequent term
    adds one row per category rather than one per entry.
    """
    planned = terms.select("category", "term").distinct() \
        .join(F.broadcast(plan.select("category", "bits", "hashes")), "category")
    # Dealt by block beforehand, since partial bitmaps would be larger than the terms behind them.
    placed = planned.withColumn("block", block_of(F.col("term"), F.col("bits"))).repartition("category", "block")
    bits = placed.select("category", "block", F.explode(
        positions(F.col("term"), F.col("block"), F.col("bits"), F.col("hashes"))).alias("position"))
    return bits.groupBy("category", "block").agg(F.bitmap_construct_agg("position").alias("bitmap"))


def merge(*filters: DataFrame) -> DataFrame:
    """OR together filters of the same plan (for example an old and a new part)."""
    union = filters[0]
    for f in filters[1:]:
        union = union.unionByName(f)
    return union.groupBy("category", "block").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def fill(filters: DataFrame, plan: DataFrame) -> DataFrame:
    """``category, set_bits, fill``: share of set bits of each filter."""
    set_bits = filters.groupBy("category").agg(
        F.sum(F.bitmap_count("bitmap")).cast("long").alias("set_bits"))
    return set_bits.join(plan.select("category", "bits"), "category").select(
        "category", "set_bits", (F.col("set_bits") / F.col("bits")).alias("fill"))


def contains(keys: DataFrame, key_col: str, filters: DataFrame, plan_rows: list) -> DataFrame:
    """``key_col, category`` for every key that a filter reports as present.

    plan_rows is the collected filter plan (``category, bits, hashes``), one
    entry per category: it is small by construction (bounded by the number of
    declared categories) and is inlined as a literal. Every key becomes one row per filter, which is
    joined with the block it would lie in; it is present when all of its bits are set there.
    """
    if not plan_rows:
        return keys.select(key_col).limit(0).withColumn("category", F.lit(None).cast("string"))
    plan_lit = F.array(*[
        F.struct(F.lit(r["category"]).alias("category"), F.lit(int(r["bits"])).cast("long").alias("bits"),
                 F.lit(int(r["hashes"])).alias("hashes")) for r in plan_rows])
    probes = keys.select(key_col, F.inline(plan_lit)) \
        .withColumn("block", block_of(F.col(key_col), F.col("bits")))
    where = positions(F.col(key_col), F.col("block"), F.col("bits"), F.col("hashes"))
    return probes.join(filters, ["category", "block"]) \
        .where(F.forall(where, lambda p: _is_set(F.col("bitmap"), p))).select(key_col, "category")
