"""Word vectors from counts of which words stand near each other, without a model on Spark's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.factorize import symmetric_factors
from ..session import materialize
from .corpus import corpus_segment
from .embeddings import VECTOR_SIZE, WINDOW, word2vec_vocabulary


def listed_tokens(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``kept``: each document's tokens without those that aren't listed.

    Only the tokens to leave out, usually few, are matched with their documents; the texts stay where they are read.
    """
    tokens = docs.select("doc_id", F.explode("tokens").alias("word"))
    unlisted = tokens.select("word").distinct().join(words.select("word"), "word", "left_anti")
    left_out = tokens.join(unlisted, "word").groupBy("doc_id").agg(F.collect_set("word").alias("left_out"))
    kept = F.filter("tokens", lambda t: ~F.array_contains("left_out", t))
    return docs.select("doc_id", "tokens").join(left_out, "doc_id", "left") \
        .select(F.when(F.col("left_out").isNull(), F.col("tokens")).otherwise(kept).alias("kept"))


def near_counts(docs: DataFrame, words: DataFrame, window: int = WINDOW) -> DataFrame:
    """``a, b, n``: how often b stands at most ``window`` places from a, among the listed words of each
    document's tokens.

    Tasks add up all their pairs, in one order only, before any are shuffled. All rows of one a end up together.
    """
    pairs = F.flatten(F.array(*[F.arrays_zip(
        F.expr(f"slice(kept, 1, greatest(size(kept) - {d}, 0))").alias("a"),
        F.expr(f"slice(kept, {d + 1}, size(kept))").alias("b")) for d in range(1, window + 1)]))
    counts = listed_tokens(docs, words).select(F.explode(pairs).alias("pair")) \
        .groupBy(F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b")) \
        .agg(F.count("*").alias("n"))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", (2 * F.col("n")).alias("n")))) \
        .otherwise(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n")))
    return counts.select(F.inline(both)).repartition("a")


def association(counts: DataFrame) -> DataFrame:
    """``a, b, value``: the logarithm of how much oftener two words meet than by chance, where it is above 0."""
    single = materialize(counts.groupBy("a").agg(F.sum("n").alias("total")), counts.sparkSession, "word-totals")
    n = single.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    value = F.log(F.col("n").cast("double") * n / (F.col("total").cast("double") * F.col("other")))
    return counts.join(single, "a").join(single.select(F.col("a").alias("b"), F.col("total").alias("other")), "b") \
        .select("a", "b", value.alias("value")).where("value > 0")


def word_cooccurrence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two vectors for each word of the embedding vocabulary, fitted to how often words stand near each other.

    The dot product of one word's vector and another's context approximates their association. Words that stand
    near no other have zeros.
    """
    words = materialize(word2vec_vocabulary(spark, data_dir), spark, "vocabulary")
    counts = materialize(near_counts(corpus_segment(spark, data_dir), words), spark, "near-counts")
    entries = materialize(association(counts), spark, "association")
    found = symmetric_factors(spark, entries, VECTOR_SIZE).withColumnRenamed("name", "word")
    zeros = F.array_repeat(F.lit(0.0), VECTOR_SIZE)
    return words.join(found, "word", "left").select(
        "word", F.coalesce("vector", zeros).alias("vector"), F.coalesce("context", zeros).alias("context"))
