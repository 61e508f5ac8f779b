"""The operators applied to whole tables of a data folder, one function ``(spark, data_dir)`` per job.

Tables: ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality), ``pages`` (page_id,
url), ``benchmark`` (item_id, text). Jobs add digests of texts, ids and spans, so that results can be compared
without storing them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import read_table
from . import language_id, quality, simhash
from .byte_bpe import ByteBpe
from .decontamination import find_leaks
from .line_dedup import drop_shared_lines
from .secret_scan import scan_secrets
from .sharding import even_shards
from .simhash_dedup import near_duplicates
from .token_alignment import align_tokens, count_links
from .token_counts import count_tokens
from .url_filter import Rule, judge_urls

TOKEN_LIMIT = 2048
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"),
             Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"),
             Rule("block", "net", "/fr/")]


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row, the same in every run."""
    return F.crc32(key.cast("string")) % folds


def byte_bpe_roundtrip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    ``vocabulary`` is a rank file, by default that of many languages in the folder TOKENIZER_DIR.
    """
    bpe = ByteBpe(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                      packed=True, restore=True)
    return docs.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("restored", 256).alias("decoded_sha256"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word runs differ in two bits at most."""
    found = near_duplicates(spark, read_table(spark, data_dir, "documents"), radius=2, shingle=3)
    return found.select("doc_id", simhash.hex_string(F.col("f0")).alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = drop_shared_lines(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"),
                             min_docs=10, min_length=1)
    return docs.select("doc_id", "n_lines", "n_dropped", text_digest(F.col("text")).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a training sequence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(spark, docs, tokenizer).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    spans = F.col("secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    fixed = F.filter(spans, lambda s: s["kind"] != "guess")
    return docs.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                       number("hex").alias("n_hex"), text_digest(listed(fixed)).alias("base_sha256"),
                       listed(spans).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    model = language_id.LanguageModel.train(docs.where("not held_out"))
    found = language_id.identify(spark, docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the ratings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = quality.train_quality(docs.where(fold(F.col("doc_id"), 5) != 0), ratings)
    return quality.score_quality(spark, docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """``item_id, question, answer`` of a benchmark with one text per item: its last sentence is the answer.

    An item of one sentence is all question.
    """
    parts = r"(?s)\A(.*[.!?])\s+(\S.*)\z"
    cut = F.regexp_extract("text", parts, 1)
    return benchmark.select("item_id", F.when(cut == "", F.col("text")).otherwise(cut).alias("question"),
                            F.when(cut != "", F.regexp_extract("text", parts, 2)).alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row for each document and item."""
    return find_leaks(spark, read_table(spark, data_dir, "documents"),
                      question_and_answer(read_table(spark, data_dir, "benchmark")), one_text=True)


def aligned_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                   model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are.

    By default the tokenizers are an English byte-level one and a sentencepiece model in the folder TOKENIZER_DIR. The
    listing of a document's groups is given by its digest, which is empty for documents without tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    found = align_tokens(spark, read_table(spark, data_dir, "documents"),
                         vocabulary or os.path.join(folder, "byte_bpe_50k.json"),
                         model or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(text_digest(F.col("groups")))
    stored = materialize(found.withColumn("groups", digest), spark, "aligned-tokens")
    return count_links(spark, stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards of nearly equal numbers of bytes, equal texts together.

    The law says what the shards are even in; with this one, more shards would move documents anywhere, so there is no
    grown_shard.
    """
    placed = even_shards(spark, read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
