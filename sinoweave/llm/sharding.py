"""Shards of nearly equal size that never part equal texts.

Equal texts form a group that must stay whole. Groups stand in the order of their place, a hash of the text, and
every shard takes one stretch of that order. The smallest capacity with which the shards suffice is found by binary
search: a capacity will do if shards filled greedily up to it hold everything.

The search never lists all groups. It starts from the sizes of some thousand stretches of places, which give an
upper and a lower bound for every cut, and splits only the stretches in which a cut may still lie, until each of
those is a single group. The cuts are then exactly those of a search over all groups.

A group that is large against a shard could leave it half empty when a cut falls there. Large groups are
therefore spread first, each into the shard with the most room, and the others are laid around them. Shards that
large groups fill beyond an even share are closed; the search runs over the rest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, shuffle_partitions

PLACES = 63         # places are numbers of this many bits
LARGE_PART = 64     # a group is large if it fills more than this part of an even share
DRIVER_BITS = 20    # at most about 2 ** DRIVER_BITS stretches come to the driver at a time
MOST_SHARDS = 256


def greedy_cuts(ends: np.ndarray, single: np.ndarray, shards: int, capacity: int, farthest: bool) -> list[int]:
    """Where each shard ends, in bytes from the start, if all are filled up to ``capacity``.

    ``ends`` are running sizes at the ends of stretches. A shard ends at the last of them that it reaches. With
    ``farthest`` it may end at any byte of a stretch that holds several groups.
    """
    at, cuts = 0, []
    for _ in range(shards):
        reach = at + capacity
        last = int(np.searchsorted(ends, reach, side="right"))
        if last == len(ends):
            at = int(ends[-1])
        elif farthest and not single[last]:
            at = reach
        elif last:
            at = max(at, int(ends[last - 1]))
        cuts.append(at)
    return cuts


def least_capacity(ends: np.ndarray, single: np.ndarray, shards: int, farthest: bool) -> int:
    """The smallest capacity that holds everything."""
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, single, shards, middle, farthest)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def stretch_sizes(groups: DataFrame, width: int) -> pd.DataFrame:
    """``start, width, size, single`` of the stretches of 2 ** width places that hold groups."""
    return groups.groupBy(F.expr(f"shiftleft(shiftright(place, {width}), {width})").alias("start")).agg(
        F.lit(width).alias("width"), F.sum("size").alias("size"), (F.count("*") == 1).alias("single")).toPandas()


def first_width(shards: int) -> int:
    """Width of the first stretches: some eight times the square of the number of shards must fit."""
    return PLACES - max(12, 3 + 2 * (shards - 1).bit_length())


def cut_evenly(spark: SparkSession, groups: DataFrame, large: pd.DataFrame, shards: int) -> tuple[list[int], dict]:
    """The first place of every shard but the first one, and the shard of every large group.

    ``large`` has the columns start, size and group. Large groups stand before the others of their start.
    """
    rows = pd.concat([large.assign(width=-1, single=True), stretch_sizes(groups, first_width(shards))])
    while True:
        rows = rows.sort_values(["start", "width"], kind="stable", ignore_index=True)
        if rows.empty:
            return [], {}
        ends, single = rows["size"].to_numpy(np.int64).cumsum(), rows["single"].to_numpy(bool)
        nearest = greedy_cuts(ends, single, shards, least_capacity(ends, single, shards, True), False)
        farthest = greedy_cuts(ends, single, shards, least_capacity(ends, single, shards, False), True)
        starts, unsure = np.concatenate([[0], ends[:-1]]), np.zeros(len(ends), bool)
        for a, b in zip(nearest, farthest):
            unsure |= ~single & (starts < b) & (ends > a)
        if not unsure.any():
            break
        finer = max(1, DRIVER_BITS - int(unsure.sum()).bit_length())
        parts = [rows[~unsure]]
        for width, coarse in rows[unsure].groupby("width"):
            wanted = spark.createDataFrame(coarse[["start"]].astype("int64"))
            inside = groups.withColumn("start", F.expr(f"shiftleft(shiftright(place, {width}), {width})")) \
                .join(F.broadcast(wanted), "start", "left_semi")
            parts.append(stretch_sizes(inside, max(0, int(width) - finer)))
        rows = pd.concat(parts)
    firsts = np.searchsorted(ends, nearest[:-1], side="right")
    shard = np.searchsorted(firsts, np.arange(len(rows)), side="right")
    bounds = [int(rows["start"][i]) if i < len(rows) else (1 << PLACES) - 1 for i in firsts]
    is_large = (rows["width"] < 0).to_numpy()
    return bounds, dict(zip(rows["group"][is_large].astype("int64"), shard[is_large].tolist()))


def spread_large(large: list[tuple[int, int]], rest: int, shards: int) -> tuple[list[list[int]], pd.DataFrame]:
    """Spread groups ``(place, size)`` over the shards, the largest first, each into the emptiest one.

    Returns the groups of every closed shard, and ``start, size, group`` of those in open ones. The starts leave
    each open shard a stretch of places in proportion to its room for the ``rest``.
    """
    heap = [(0, i, []) for i in range(shards)]
    for place, size in sorted(large, key=lambda g: (-g[1], g[0])):
        load, i, held = heap[0]
        heapq.heapreplace(heap, (load + size, i, held + [(place, size)]))
    bins = sorted(heap, key=lambda b: (-b[0], b[1]))
    total, closed = rest + sum(load for load, _, _ in bins), []
    while len(bins) > 1 and bins[0][0] * len(bins) > total:
        load, _, held = bins.pop(0)
        total -= load
        closed.append([place for place, _ in held])
    width = first_width(len(bins))
    spread, before = [], 0
    for load, _, held in bins:
        start = (before << PLACES) // max(1, rest * len(bins))
        start = min(start, (1 << PLACES) - 1) >> width << width
        spread += [(start, size, place) for place, size in held]
        before += total - load * len(bins)
    # A nullable integer column keeps all 63 bits where rows without a group join it.
    return closed, pd.DataFrame(spread, columns=["start", "size", "group"]).astype({"group": "Int64"})


def even_shards(spark: SparkSession, docs: DataFrame, shards: int, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key, size, text_crc32, shard, slot`` of every row, in shards of nearly equal numbers of bytes.

    ``size`` is the text's UTF-8 bytes plus one, and ``text_crc32`` the checksum of these bytes. Null texts
    count as empty ones. Equal texts share a shard, however many they are; if they exceed an even share, they
    have it to themselves. ``slot`` numbers the rows of a shard from 0 without gaps. Rows with a null or
    repeated key are kept like all others, and other columns are not carried along. An empty table gives an
    empty one. With fewer different texts than shards, some shards stay empty.
    """
    if not 1 <= shards <= MOST_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MOST_SHARDS}")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + F.lit(1).cast("long")).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(body), 64 - PLACES).alias("place")), spark, "text-sizes")
    groups = materialize(rows.groupBy("place").agg(F.sum("size").alias("size")), spark, "text-groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    is_large = F.col("size") * (LARGE_PART * shards) > total   # so there are fewer than LARGE_PART * shards
    large = [tuple(r) for r in groups.where(is_large).select("place", "size").collect()]
    closed, spread = spread_large(large, total - sum(size for _, size in large), shards)
    open_shards = shards - len(closed)
    bounds, fixed = cut_evenly(spark, groups.where(~is_large), spread, open_shards)
    fixed |= {place: open_shards + i for i, places in enumerate(closed) for place in places}
    known = spark.createDataFrame(list(fixed.items()), "place long, fixed int")
    shard = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b <= F.col("place")))
    placed = rows.join(F.broadcast(known), "place", "left").withColumn("shard", F.coalesce("fixed", shard))
    return number_rows(spark, placed, "shard", ["place", "key"]) \
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")


def number_rows(spark: SparkSession, rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Add ``slot``: the row's number within its ``part``, from 0, in the given order.

    Rows are sorted over all tasks, so a part may spread over many of them. Each task numbers its own rows, and
    a table of one row for each task and part says how many came before.
    """
    by_range = rows.repartitionByRange(shuffle_partitions(rows), part, *order).sortWithinPartitions(part, *order)
    numbered = materialize(by_range.withColumn("row", F.monotonically_increasing_id()), spark, "numbered-rows") \
        .withColumn("task", F.shiftright("row", 33))
    counts = numbered.groupBy("task", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(part).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", part, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    return numbered.join(F.broadcast(offsets), ["task", part]).withColumn("slot", F.col("row") + F.col("offset"))
