"""Corpus jobs over a folder of tables: clean, fold, segment, tag, preview.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
produce files write them under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import has_content, non_empty
from ..functions.width import to_fullwidth, to_halfwidth
from ..operators.segmentation import Segmenter, StatisticalSegmenter, segment_documents
from ..operators.tagging import best_tags
from ..session import memoized, new_work_dir
from ..tables import distinct_docs, distinct_requests, read_table


def segmented_corpus(spark: SparkSession, data_dir: str,
                     method: type[Segmenter] = Segmenter) -> tuple[DataFrame, str]:
    """The segmented corpus as a written table, plus its text-line folder.

    Computed once per application and folder: one row per distinct doc_id with its
    channel, tokens and segmented text, written as Parquet (which cuts lineage), and
    the segmented text written as one line per document, empty lines kept.
    """
    def build():
        docs = distinct_docs(spark, data_dir, "channel", "body")
        seg = segment_documents(spark, docs, read_table(spark, data_dir, "lexicon"),
                                read_table(spark, data_dir, "stop_words"), keep=("channel",), method=method)
        root = new_work_dir(spark, "segmented-corpus")
        table_dir = os.path.join(root, "table")
        text_dir = os.path.join(root, "text")
        seg.write.mode("overwrite").parquet(table_dir)
        table = spark.read.parquet(table_dir)
        table.select("segmented").write.mode("overwrite").text(text_dir)
        return table_dir, text_dir

    table_dir, text_dir = memoized(spark, ("segmented-corpus", data_dir, method.__name__), build)
    return spark.read.parquet(table_dir), text_dir


def corpus_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width-fold, segment and stop-word-filter every distinct document."""
    table, _ = segmented_corpus(spark, data_dir)
    return table.select("doc_id", "tokens", "segmented")


def corpus_segment_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus cut into its likeliest words by their frequency, and written as one line of text per document."""
    table, text_dir = segmented_corpus(spark, data_dir, StatisticalSegmenter)
    print(f"segmented text written to {text_dir}")
    return table.select("doc_id", "tokens", "segmented")


def text_to_halfwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and body of each distinct document with full-width forms folded."""
    docs = distinct_docs(spark, data_dir, "title", "body")
    return docs.select("doc_id", to_halfwidth("title").alias("title"),
                       to_halfwidth("body").alias("body"))


def text_to_fullwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and body of each distinct document widened to full-width forms."""
    docs = distinct_docs(spark, data_dir, "title", "body")
    return docs.select("doc_id", to_fullwidth("title").alias("title"),
                       to_fullwidth("body").alias("body"))


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both blank rules per distinct document: any code point, or any content."""
    docs = distinct_docs(spark, data_dir, "body")
    return docs.select("doc_id", non_empty("body").alias("non_empty"),
                       has_content("body").alias("has_content"))


def text_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each distinct non-null lookup key (no stop-word removal)."""
    keys = distinct_requests(spark, data_dir).where(F.col("key").isNotNull())
    seg = Segmenter(spark, read_table(spark, data_dir, "lexicon"), None)
    return keys.select("key_id", seg.tokens("key").alias("tokens"))


def term_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-speech tag of every word of every distinct headline.

    Titles are folded and segmented as lookup keys are; each token gets the
    lexicon tag chosen by priority, then frequency, then tag text. The tag
    table has one row per word, so the join is a plain equi-join that the
    optimizer may broadcast when the lexicon is small.
    """
    docs = distinct_docs(spark, data_dir, "title")
    seg = Segmenter(spark, read_table(spark, data_dir, "lexicon"), None)
    tokens = docs.select("doc_id", F.posexplode(seg.tokens("title")).alias("pos", "word"))
    tags = best_tags(read_table(spark, data_dir, "lexicon"))
    return tokens.join(tags, "word", "left").select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "word", "tag")


def preview_limit(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n smallest distinct doc_ids with source, channel and title.

    Only the doc_id column is shuffled to find the n smallest distinct ids
    (a per-task top-n, then one small merge); the text columns of just those
    rows are then picked by a broadcast join of n ids.
    """
    docs = read_table(spark, data_dir, "news_docs").select("doc_id", "source", "channel", "title")
    first_ids = docs.select("doc_id").distinct().orderBy("doc_id").limit(n)
    picked = docs.join(F.broadcast(first_ids), "doc_id").dropDuplicates(["doc_id"])
    return picked.orderBy("doc_id")


# DuckDB SQL (checks) for the corpus jobs that SQL can state.
_HALF = "".join(chr(c) for c in range(0x21, 0x7F)).replace("'", "''") + " "
_FULL = "".join(chr(c + 0xFEE0) for c in range(0x21, 0x7F)) + "　"
DOCS_CTE = "docs AS (SELECT DISTINCT doc_id, source, channel, title, body FROM news_docs)"

TEXT_TO_HALFWIDTH_SQL = f"""WITH {DOCS_CTE}
SELECT doc_id, translate(title, '{_FULL}', '{_HALF}') AS title,
       translate(body, '{_FULL}', '{_HALF}') AS body FROM docs"""

TEXT_TO_FULLWIDTH_SQL = f"""WITH {DOCS_CTE}
SELECT doc_id, translate(title, '{_HALF}', '{_FULL}') AS title,
       translate(body, '{_HALF}', '{_FULL}') AS body FROM docs"""

FILTER_BLANK_SQL = rf"""WITH {DOCS_CTE}
SELECT doc_id, coalesce(length(body) > 0, false) AS non_empty,
       coalesce(regexp_matches(body, '[^\x00-\x20]'), false) AS has_content FROM docs"""

PREVIEW_LIMIT_SQL = f"""WITH {DOCS_CTE}
SELECT doc_id, source, channel, title FROM docs ORDER BY doc_id LIMIT 20"""
