"""Streaming dictionary lookup: tag each arriving request with its categories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.dictionary import Dictionary, built_dictionary
from ..session import new_work_dir
from .common import file_stream, latest_per_key, read_batches, run_available, write_batch

TAGGED_SCHEMA = "key_id bigint, ts timestamp, key string, categories array<string>"


def lookup_stream(spark: SparkSession, source_dir: str, dictionary_dir: str, out_dir: str,
                  checkpoint: str, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Tag every request that has landed in source_dir; return one row per key_id.

    The saved dictionary is loaded once. Each micro-batch drops null keys and
    repeated deliveries within the batch, looks up the batch's distinct keys
    and writes ``key_id, ts, key, categories`` to its batch folder; a request
    delivered again in a later batch resolves to one row on read.
    """
    schema = spark.read.parquet(source_dir if glob is None else os.path.join(source_dir, glob)).schema
    d = Dictionary.load(spark, dictionary_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        reqs = batch.where(F.col("key").isNotNull()).dropDuplicates(["key_id"]) \
            .select("key_id", "ts", "key")
        tagged = reqs.join(d.lookup(reqs, "key"), "key")
        write_batch(tagged.select("key_id", "ts", "key", "categories"), out_dir, batch_id)

    run_available(file_stream(spark, source_dir, schema, glob, max_files), process, checkpoint)
    return latest_per_key(read_batches(spark, out_dir, TAGGED_SCHEMA), "key_id")


def stream_dict_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming lookup of the lookup_keys table against the saved dictionary."""
    root = new_work_dir(spark, "stream-lookup")
    return lookup_stream(spark, data_dir, built_dictionary(spark, data_dir),
                         os.path.join(root, "table"), os.path.join(root, "checkpoint"),
                         glob="lookup_keys.parque[t]")
