"""The segmented corpus in the file format that the model jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..operators.running import numbered
from ..session import materialize, new_work_dir
from .corpus import segmented_corpus
from .embeddings import vocabulary


def corpus_libsvm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled LIBSVM line of word counts for every document with a channel.

    Labels number the channels from 0 by falling number of documents, features the words of the embedding
    vocabulary from 1 by falling count; ties go by text. The lines are written as text, and the two lists of
    numbers as tables beside them.
    """
    corpus = segmented_corpus(spark, data_dir)[0]
    docs = corpus.where(F.col("channel").isNotNull()).select(
        "doc_id", F.lower(strip_ws("channel")).alias("channel"), "tokens")
    sizes = docs.groupBy("channel").agg(F.count("*").alias("documents"))
    labels = numbered(spark, sizes, [F.col("documents").desc(), F.col("channel")], "label")
    features = numbered(spark, vocabulary(corpus), [F.col("count").desc(), F.col("word")], "feature", first=1)
    counts = docs.select("doc_id", F.explode("tokens").alias("word")).groupBy("doc_id", "word").agg(F.count("*").alias("n"))
    fields = counts.join(features, "word").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("feature", "n"))).alias("fields"))
    written = F.transform("fields", lambda f: F.concat_ws(":", f["feature"].cast("string"), f["n"].cast("string")))
    # concat_ws skips the null of a document without listed words.
    lines = materialize(docs.select("doc_id", "channel").join(labels, "channel").join(fields, "doc_id", "left").select(
        "doc_id", F.concat_ws(" ", F.col("label").cast("string"), written).alias("line")), spark, "libsvm-lines")
    root = new_work_dir(spark, "libsvm-export")
    lines.select("line").write.text(os.path.join(root, "lines"))
    features.select("feature", "word").write.parquet(os.path.join(root, "words"))
    labels.select("label", "channel").write.parquet(os.path.join(root, "channels"))
    print(f"corpus_libsvm_export: lines, words and channels written to {root}")
    return lines
