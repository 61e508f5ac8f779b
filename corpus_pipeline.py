"""Cleans a corpus for language-model training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last keep the columns
of ``documents``. Each result is written to shared storage before the next stage reads it,
so a stage never repeats the work of earlier ones, and survives lost executors.

    run(spark, data_dir)    applies all stages to the documents of a data folder
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sinoweave.llm.byte_bpe import ByteBpe
from sinoweave.llm.decontamination import find_leaks
from sinoweave.llm.jobs import RANK_FILE, question_and_answer
from sinoweave.llm.language_id import RAW_BITS, LanguageModel, identify
from sinoweave.llm.line_dedup import drop_shared_lines
from sinoweave.llm.simhash_dedup import near_duplicates
from sinoweave.session import materialize
from sinoweave.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language.

    Those without letters go, null and empty ones among them, and those that every language's model codes worse
    than raw bytes. If no document has a ``lang``, no language is known, and all with letters stay.
    """
    if docs.where("lang is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(spark, docs, LanguageModel.train(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("byte_bits") < RAW_BITS)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines found in ten or more documents stay only in the first of them; n_chars follows the new text."""
    cleaned = drop_shared_lines(spark, docs, min_docs=10, keep_first=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Rows that repeat a doc_id stay or go together; those without one stay.
    """
    copies = near_duplicates(spark, docs, radius=2, shingle=3).where("doc_id <> component_id")
    return docs.join(materialize(copies.select("doc_id"), spark, "copies"), "doc_id", "left_anti") \
        .select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; rows without doc_id stay."""
    items = question_and_answer(read_table(spark, data_dir, "benchmark"))
    leaks = find_leaks(spark, docs, items, one_text=True).select("doc_id").distinct()
    return docs.join(materialize(leaks, spark, "leaks"), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids, restored``: token ids, and whether decoding gives the text back."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), restore=True)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                        (F.col("restored") == text).alias("restored"))


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
