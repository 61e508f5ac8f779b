"""Streaming document vectors: the mean word vector of each document as it arrives."""

from __future__ import annotations

import os

from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from ..operators.segmentation import Segmenter
from ..plans.embeddings import word2vec_model
from ..session import new_work_dir
from ..tables import read_table
from .common import file_stream, latest_per_key, read_batches, run_available, write_batch

VECTOR_SCHEMA = "doc_id bigint, doc_vector array<double>"


def doc_vector_stream(spark: SparkSession, source_dir: str, model_path: str, lexicon: DataFrame,
                      stop_words: DataFrame, out_dir: str, checkpoint: str, glob: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Vectors of all documents that have landed in source_dir, under the embedding model saved at model_path.

    A document delivered again replaces its row; one without tokens has a vector of zeros.
    """
    schema = spark.read.parquet(source_dir if glob is None else os.path.join(source_dir, glob)).schema
    seg = Segmenter(spark, lexicon, stop_words)
    model = Word2VecModel.load(model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("doc_id", "body").dropDuplicates(["doc_id"])
        vectors = model.transform(docs.select("doc_id", seg.tokens("body").alias("tokens")))
        write_batch(vectors.select("doc_id", vector_to_array("doc_vector").alias("doc_vector")), out_dir, batch_id)

    run_available(file_stream(spark, source_dir, schema, glob, max_files), process, checkpoint)
    return latest_per_key(read_batches(spark, out_dir, VECTOR_SCHEMA), "doc_id")


def stream_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming vectors of the news_docs table, under the model that word2vec_train saves."""
    root = new_work_dir(spark, "stream-vectors")
    _, model_path, _ = word2vec_model(spark, data_dir)
    return doc_vector_stream(spark, data_dir, model_path, read_table(spark, data_dir, "lexicon"),
                             read_table(spark, data_dir, "stop_words"), os.path.join(root, "table"),
                             os.path.join(root, "checkpoint"), glob="news_docs.parque[t]")
