"""Removal of lines that many documents share, with two Bloom filters.

A first pass hashes every line to a few bit positions. The once-seen filter has the bits that
some document set, the twice-seen filter those that at least two set; a line of two or more documents
has all its bits in the second. Tasks send the positions of their lines, in portions, to the owner of each
segment of the filters, so no task builds a whole filter, and only the twice-seen filter is kept.

A second pass tests every line against it. Only lines that pass are shuffled, counted exactly by
their text, and decided on. The filter has a bounded size; where a corpus outgrows it, more lines are
shuffled for the exact count, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .simhash import LOWER, UPPER, WHITE_SPACE

SEGMENT_BITS = 1 << 18
LINES_PER_DOC = 32          # expected, to choose the filter's size
BITS_PER_LINE = 16
MAX_FILTER_BITS = 1 << 31   # 256 MB, the most that is sent to every task
FLUSH_LINES = 1 << 20
SALTS = 16                  # join partitions over which one line's documents are spread


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit(WHITE_SPACE))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each 64-bit hash; bits is a power of two."""
    hashes = hashes.view(np.uint64)
    return np.stack([hashes & np.uint64(bits - 1),
                     (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - bits.bit_length())])


def twice_seen(hashes: DataFrame, bits: int) -> np.ndarray:
    """The twice-seen filter, as bytes, of a table ``hash bigint`` with one row per document and line."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch["hash"].to_numpy())
            rows += len(held[-1])
            if rows >= FLUSH_LINES:
                yield portions(np.concatenate(held))
                held, rows = [], 0
        if rows:
            yield portions(np.concatenate(held))

    def portions(values: np.ndarray) -> pa.RecordBatch:
        places = np.sort(_positions(values, bits).ravel())
        segments, starts = np.unique(places // SEGMENT_BITS, return_index=True)
        parts = np.split((places % SEGMENT_BITS).astype("<u4"), starts[1:])
        return pa.RecordBatch.from_pydict({
            "segment": segments.astype(np.int32),
            "places": pa.array([p.tobytes() for p in parts], pa.binary())})

    def merge(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once = np.zeros(SEGMENT_BITS, bool)
        twice = np.zeros(SEGMENT_BITS, bool)
        for frame in frames:
            for places in frame["places"]:
                new, counts = np.unique(np.frombuffer(places, "<u4"), return_counts=True)
                twice[new[once[new] | (counts > 1)]] = True
                once[new] = True
        yield pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(twice).tobytes()]})

    sent = hashes.mapInArrow(collect, "segment int, places binary")
    merged = sent.groupBy("segment").applyInPandas(merge, "segment int, bits binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row["segment"] * SEGMENT_BITS // 8
        out[start:start + SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def shared_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 10, min_length: int = 1,
                 doc_id: str = "doc_id", text: str = "text",
                 filter_bits: int | None = None) -> DataFrame:
    """``doc_id, key, first_doc`` for every document and line key found in ``min_docs`` or more rows.

    ``first_doc`` is the smallest doc_id that has the line. Keys shorter than ``min_length`` code points
    don't count. Each row of ``docs`` counts once for a line, however often it holds it.
    """
    if filter_bits is None:
        wanted = docs.count() * LINES_PER_DOC * BITS_PER_LINE
        filter_bits = min(MAX_FILTER_BITS, max(SEGMENT_BITS, 1 << wanted.bit_length()))
    keys = F.array_distinct(F.transform(_lines(F.col(text)), line_key))
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.explode(keys).alias("key")) \
        .where(F.length("key") >= min_length)
    seen = spark.sparkContext.broadcast(
        twice_seen(lines.select(F.xxhash64("key").alias("hash")), filter_bits))

    @F.pandas_udf("boolean")
    def suspected(hashes: pd.Series) -> pd.Series:
        places = _positions(hashes.to_numpy(np.int64), filter_bits)
        hit = seen.value[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8) & 1
        return pd.Series(hit.all(0))

    suspects = materialize(lines.where(suspected(F.xxhash64("key"))), spark, "suspected-lines")
    counts = suspects.groupBy("key").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_doc"))
    repeated = materialize(counts.where(F.col("docs") >= min_docs).drop("docs"), spark, "repeated-lines")
    # Each repeated line stands once for every salt, so the documents of a very common one meet in many tasks.
    salted = suspects.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    every_salt = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(every_salt, ["key", "salt"]).select("doc_id", "key", "first_doc")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 10, min_length: int = 1,
                      keep_first: bool = False, doc_id: str = "doc_id", text: str = "text",
                      filter_bits: int | None = None) -> DataFrame:
    """The rows of ``docs`` with shared lines gone, and ``n_lines, n_dropped bigint`` added.

    Lines are compared by ``line_key``. A line found in ``min_docs`` or more documents is dropped from all of
    them or, with ``keep_first``, from all but the one with the smallest doc_id. The other lines stay in
    order, joined by line ends. A null or empty text is one empty line and becomes empty. Rows that
    share a doc_id, null included, lose the lines that any of them would lose. Columns named ``n_lines`` or ``n_dropped``
    are replaced.
    """
    found = shared_lines(spark, docs, min_docs, min_length, doc_id, text, filter_bits)
    if keep_first:
        found = found.where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    gone = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias("_gone"))
    joined = docs.drop("n_lines", "n_dropped").join(gone, F.col(doc_id).eqNullSafe(F.col("_doc")), "left")
    kept = F.filter(_lines(F.col(text)), lambda x: ~F.array_contains("_gone", line_key(x)))
    out = joined.withColumn("_kept", F.when(F.col("_gone").isNull(), _lines(F.col(text))).otherwise(kept)) \
        .withColumn("n_lines", F.size(_lines(F.col(text))).cast("long")) \
        .withColumn("n_dropped", F.col("n_lines") - F.size("_kept")) \
        .withColumn(text, F.array_join("_kept", "\n"))
    return out.drop("_doc", "_gone", "_kept")
