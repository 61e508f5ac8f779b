"""Running maxima and row numbers over an order, without gathering the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, shuffle_partitions


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               ranges: int | None = None) -> DataFrame:
    """Add out_col: the largest value_col over rows with a smaller order_col.

    order_col must be unique. The keys are cut into ranges by approximate
    quantiles; a small table carries each range's maximum and the maximum of
    all lower ranges, and a window partitioned by range finishes the running
    maximum inside it. Null when no row has a smaller key.
    """
    cuts = []
    ranges = ranges or shuffle_partitions(df)
    if ranges > 1:
        qs = df.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.001)
        cuts = sorted(set(q for q in qs if q is not None))
    rng = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col(order_col))) \
        if cuts else F.lit(0)
    ranged = df.withColumn("_rng", rng.cast("int"))
    per = ranged.groupBy("_rng").agg(F.max(value_col).alias("_rmax"))
    lower = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("_rng", F.max("_rmax").over(lower).alias("_omax"))
    inside = Window.partitionBy("_rng").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(F.broadcast(offsets), "_rng")
    return joined.withColumn(out_col, F.greatest(F.col("_omax"), F.max(value_col).over(inside))) \
        .drop("_rng", "_omax")


def numbered(spark: SparkSession, rows: DataFrame, order: list[Column], out: str, first: int = 0) -> DataFrame:
    """Add out: the row's number in the given order, from ``first`` on.

    Tasks number the rows of their own part of the order; a table of one row per task says how many came before.
    """
    stored = materialize(rows.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), spark, "numbered") \
        .withColumn("_task", F.shiftright("_row", 33))
    counts = stored.groupBy("_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + first).alias("_offset"))
    return stored.join(F.broadcast(offsets), "_task").withColumn(out, F.col("_row") + F.col("_offset")) \
        .drop("_task", "_row", "_offset")
