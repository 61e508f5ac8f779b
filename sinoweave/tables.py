"""Access to the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder. The
project tables are raw line dumps and crawled rows; repeated deliveries of the
same row are removed where a job needs one row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .session import materialize, memoized


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def distinct_docs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per doc_id of news_docs, with the requested columns.

    Rows that share a doc_id are identical copies, and the first of them by file and
    row number is kept. Only ids and row places are shuffled, to list the repeated ids;
    texts stay in the task that reads them as long as that list is small enough for Spark to
    broadcast.
    """
    cols = ["doc_id", *[c for c in columns if c != "doc_id"]]
    docs = read_table(spark, data_dir, "news_docs")
    place = F.struct("_metadata.file_path", "_metadata.row_index")

    def repeated_ids():
        return materialize(docs.select("doc_id", place.alias("place")).groupBy("doc_id")
                           .agg(F.min("place").alias("first_place"), F.count("*").alias("copies"))
                           .where("copies > 1").drop("copies"), spark, "repeated-docs")

    repeated = memoized(spark, ("repeated-docs", data_dir), repeated_ids)
    return docs.select(*cols, place.alias("place")).join(repeated, "doc_id", "left") \
        .where(F.col("first_place").isNull() | (F.col("place") == F.col("first_place"))).select(*cols)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key_id of lookup_keys (repeated deliveries are copies)."""
    return read_table(spark, data_dir, "lookup_keys").dropDuplicates(["key_id"])
