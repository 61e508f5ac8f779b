"""Low-rank factors of a large symmetric matrix, by repeated multiplication with a block of vectors.

The matrix is a table of its non-zero entries and the block a table with one short array per row of the matrix.
A product is a join and a sum, so no task or driver ever holds the rows; only products of the block with itself,
a few thousand numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import BROADCAST_LIMIT_BYTES, materialize

SPARE = 10   # vectors beyond the wanted ones, which make the wanted ones converge sooner


def _times_itself(block: DataFrame, size: int) -> np.ndarray:
    """The product of the block, as rows of the column x, with its transpose. Tasks add up their own rows first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.stack(batch["x"].to_numpy()) if len(batch) else np.zeros((0, size))
            total += rows.T @ rows
        yield pd.DataFrame({"place": np.arange(size * size), "value": total.ravel()})

    sums = block.select("x").mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for place, value in sums.collect():
        out[place] = value
    return out.reshape(size, size)


def _turn(block: DataFrame, by: np.ndarray, out: str) -> DataFrame:
    """``name`` and the array x of every row times a small matrix."""
    @F.pandas_udf("array<double>")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows.to_numpy()) @ by) if len(rows) else [])

    return block.select("name", run("x").alias(out))


def _multiply(spark: SparkSession, entries: DataFrame, block: DataFrame, size: int) -> DataFrame:
    """``name, x``: the matrix times the block. A block of moderate size is sent to the entries."""
    rows = block.withColumnRenamed("name", "b")
    if block.count() * size * 8 <= BROADCAST_LIMIT_BYTES:
        rows = F.broadcast(rows)
    sums = entries.join(rows, "b").groupBy(F.col("a").alias("name")).agg(
        *[F.sum(F.col("value") * F.col("x")[i]).alias(f"x{i}") for i in range(size)])
    return materialize(sums.select("name", F.array(*[f"x{i}" for i in range(size)]).alias("x")), spark, "matrix-times-block")


def symmetric_factors(spark: SparkSession, entries: DataFrame, rank: int, passes: int = 4) -> DataFrame:
    """``name, vector, context``: arrays of ``rank`` numbers whose dot products approximate the matrix.

    ``entries`` has the non-zero values as ``a, b, value``, each pair in both orders. The dot product of a's
    vector and b's context stands for the entry of a and b. Names without entries have no row. More ``passes``
    come closer to the best factors.
    """
    size = rank + SPARE
    start = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.xxhash64("name", i) / float(1 << 63))
    basis = materialize(entries.select(F.col("a").alias("name")).distinct().withColumn("x", start), spark, "block")
    for _ in range(passes):
        basis = materialize(_turn(basis, _whitening(_times_itself(basis, size)), "x"), spark, "basis")
        product = _multiply(spark, entries, basis, size)
        last, basis = basis, product
    # Of the directions covered, keep those in which the matrix is largest.
    values, directions = np.linalg.eigh(_times_itself(product, size))
    best = directions[:, np.argsort(-values)[:rank]]
    return _turn(product, best, "vector").join(_turn(last, best, "context"), "name")


def _whitening(square: np.ndarray) -> np.ndarray:
    """What turns the rows with this product into orthonormal columns; directions without content become zero."""
    values, directions = np.linalg.eigh(square)
    solid = values > values.max() * 1e-12
    return directions * np.where(solid, 1 / np.sqrt(np.where(solid, values, 1)), 0)
