"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import matching_names


MAX_FILES = 1_000          # files in a batch: a stop loses no more work than this


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream of the Parquet files in folder, at most max_files in a batch.

    With glob, the stream reads the tables in folder whose names match, be they files or folders of part files.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files or MAX_FILES) \
        .parquet(os.path.join(folder, glob) if glob else folder)


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All written batches with their batch_id column (empty when none yet)."""
    if not matching_names(spark, os.path.join(out_dir, "batch_id=*")):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.parquet(out_dir)


def latest_per_key(batches: DataFrame, key: str) -> DataFrame:
    """One row per key: the one from the highest batch id (an upsert on read)."""
    cols = [c for c in batches.columns if c not in (key, "batch_id")]
    latest = batches.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("row"))
    return latest.select(key, *[F.col(f"row.{c}").alias(c) for c in cols])


def run_available(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through foreachBatch, then stop."""
    query = stream.writeStream.outputMode(output_mode).foreachBatch(process) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
