"""Streaming corpus segmentation: keep a segmented table current as documents land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.segmentation import Segmenter
from ..session import new_work_dir
from ..tables import read_table
from .common import file_stream, latest_per_key, read_batches, run_available, write_batch

SEGMENTED_SCHEMA = "doc_id bigint, tokens array<string>, segmented string"


def segment_stream(spark: SparkSession, source_dir: str, lexicon: DataFrame,
                   stop_words: DataFrame, out_dir: str, checkpoint: str,
                   glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Segment every document that has landed in source_dir; return the current table.

    Each micro-batch keeps one row per doc_id, folds, segments and removes
    stop words exactly as the batch corpus job, and writes its rows to its
    batch folder. The table read back keeps, per doc_id, the row of the
    newest batch, so a document delivered again replaces its row.
    """
    schema = spark.read.parquet(source_dir if glob is None else os.path.join(source_dir, glob)).schema
    seg = Segmenter(spark, lexicon, stop_words)

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("doc_id", "body").dropDuplicates(["doc_id"])
        tokens = docs.select("doc_id", seg.tokens("body").alias("tokens"))
        write_batch(tokens.withColumn("segmented", F.array_join("tokens", " ")), out_dir, batch_id)

    run_available(file_stream(spark, source_dir, schema, glob, max_files), process, checkpoint)
    return segmented_table(spark, out_dir)


def segmented_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current segmented table: one row per doc_id."""
    return latest_per_key(read_batches(spark, out_dir, SEGMENTED_SCHEMA), "doc_id")


def stream_corpus_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming corpus segmentation over the news_docs table of a data folder."""
    root = new_work_dir(spark, "stream-corpus")
    return segment_stream(spark, data_dir, read_table(spark, data_dir, "lexicon"),
                          read_table(spark, data_dir, "stop_words"),
                          os.path.join(root, "table"), os.path.join(root, "checkpoint"),
                          glob="news_docs.parque[t]")
