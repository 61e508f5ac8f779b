"""Jobs about the words and texts of the corpus: coverage, quality, keywords, new words, copies."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ideographs import BITS, LONGEST, count_neighbours, count_words, spell
from ..functions.text import has_content, split_ws, strip_ws
from ..functions.width import to_halfwidth
from ..operators.segmentation import Segmenter, StatisticalSegmenter, lexicon_words
from ..session import materialize
from ..tables import distinct_docs, read_table
from .corpus import corpus_segment, segmented_corpus

PORTION_WORDS = 8_000_000   # new words whose neighbours are counted in one pass over the texts


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, tokens and the share of tokens that the lexicon knows, per channel.

    Tokens are counted per channel and word before the lexicon is joined, so a common word is one row.
    Channels are compared trimmed and in lower case; documents without one form a group of their own.
    """
    docs = segmented_corpus(spark, data_dir)[0].select(F.lower(strip_ws("channel")).alias("channel"), "tokens")
    known = lexicon_words(read_table(spark, data_dir, "lexicon")).withColumn("known", F.lit(True))
    words = docs.select("channel", F.explode("tokens").alias("word")).groupBy("channel", "word") \
        .agg(F.count("*").alias("n")).join(known, "word", "left")
    # Documents and words are summed as rows of one shape, which keeps channels without tokens.
    counts = docs.groupBy("channel").agg(F.count("*").alias("documents")).select(
        "channel", "documents", F.lit(0).alias("tokens"), F.lit(0).alias("known_tokens"))
    both = counts.unionByName(words.select(
        "channel", F.lit(0).alias("documents"), F.col("n").alias("tokens"),
        F.when(F.col("known"), F.col("n")).otherwise(0).alias("known_tokens")))
    sums = both.groupBy("channel").agg(*[F.sum(c).alias(c) for c in ("documents", "tokens", "known_tokens")])
    return sums.withColumn("coverage", F.when(F.col("tokens") > 0, F.col("known_tokens") / F.col("tokens")))


def corpus_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose width-folded body also stands under another doc_id, with their group's size.

    Bodies are compared by their SHA-256 digest, so texts are read once and never shuffled.
    """
    docs = distinct_docs(spark, data_dir, "source", "body").withColumn("body", to_halfwidth("body"))
    digests = materialize(docs.where(has_content("body")).select(
        "doc_id", "source", F.sha2("body", 256).alias("digest")), spark, "body-digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id"), F.count("*").alias("documents"),
        F.countDistinct("source").alias("sources")).where("documents > 1")
    return digests.join(groups, "digest").select("doc_id", "source", "first_doc_id", "documents", "sources")


def _spans(words: Column) -> Column:
    """``start, end`` of each word when the words are joined without a separator."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(words, start, lambda acc, w: F.struct(
        (acc["end"] + F.length(w)).alias("end"),
        F.concat(acc["spans"], F.array(F.struct(
            acc["end"].alias("start"), (acc["end"] + F.length(w)).alias("end")))).alias("spans")))["spans"]


def segmentation_score(spark: SparkSession, data_dir: str, method: type[Segmenter] = Segmenter) -> DataFrame:
    """Precision, recall and F1 of lexicon segmentation on sentences split by hand.

    A word is right when the segmenter finds the same code points as one word. Words that the lexicon lacks
    are also scored by themselves.
    """
    lexicon = read_table(spark, data_dir, "lexicon")
    lines = read_table(spark, data_dir, "gold_sentences") \
        .select(split_ws(to_halfwidth("line")).alias("gold")).where(F.size("gold") > 0)
    found = lines.select("gold", method(spark, lexicon).tokens(F.array_join("gold", ""), fold=False).alias("found"))
    spans = found.select("gold", _spans(F.col("gold")).alias("gold_spans"), _spans(F.col("found")).alias("spans"))
    words = spans.select("spans", F.posexplode(F.arrays_zip("gold", "gold_spans")).alias("pos", "word"))
    first = F.col("pos") == 0  # the first word of a sentence also counts the sentence and its found words
    counts = words.groupBy(F.col("word.gold").alias("word")).agg(
        F.count_if(first).alias("sentences"), F.count("*").alias("gold_words"),
        F.sum(F.when(first, F.size("spans")).otherwise(0)).alias("found_words"),
        F.count_if(F.array_contains("spans", F.col("word.gold_spans"))).alias("correct_words"))
    unknown = F.col("known").isNull()
    joined = counts.join(lexicon_words(lexicon).withColumn("known", F.lit(True)), "word", "left")
    sums = joined.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sentences", "gold_words", "found_words", "correct_words")],
        F.coalesce(F.sum(F.when(unknown, F.col("gold_words"))), F.lit(0)).alias("unknown_words"),
        F.sum(F.when(unknown, F.col("correct_words"))).alias("unknown_correct"))

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole)

    right, gold, found_words = F.col("correct_words"), F.col("gold_words"), F.col("found_words")
    return sums.select(
        "sentences", "gold_words", "found_words", "correct_words",
        ratio(right, found_words).alias("precision"), ratio(right, gold).alias("recall"),
        ratio(2 * right, gold + found_words).alias("f1"), "unknown_words",
        ratio(F.col("unknown_correct"), F.col("unknown_words")).alias("unknown_recall"))


def segmentation_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of segmentation_score for both ways to segment, to choose one for a corpus."""
    longest, likeliest = (segmentation_score(spark, data_dir, method).select(F.lit(name).alias("method"), "*")
                          for name, method in (("longest", Segmenter), ("likeliest", StatisticalSegmenter)))
    return longest.unionByName(likeliest)


def doc_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n words of each document with the highest count times inverse document frequency.

    Ties go to the word that sorts first.
    """
    tokens = corpus_segment(spark, data_dir).where(F.size("tokens") > 0)
    total = tokens.count()
    spread = materialize(tokens.select(F.explode(F.array_distinct("tokens")).alias("word"))
                         .groupBy("word").agg(F.count("*").alias("docs")), spark, "document-frequencies")
    counts = tokens.select("doc_id", F.explode("tokens").alias("word")).groupBy("doc_id", "word") \
        .agg(F.count("*").alias("n"))
    weighted = counts.join(spread, "word").select(
        "doc_id", "word", (F.col("n") * F.log(F.lit(total + 1.0) / (F.col("docs") + 1))).alias("weight"))
    order = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), "word")
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n) \
        .select("doc_id", "rank", "word", "weight")


def _freedom(bodies: DataFrame, words: DataFrame) -> DataFrame:
    """``word, freedom``: the entropy of the characters next to each word, on the side where it is lower.

    Tasks look up a portion of the words at a time, so their memory doesn't grow with the list.
    """
    portions = math.ceil(words.count() / PORTION_WORDS) or 1

    def count(portion: int) -> DataFrame:
        part = words.where(F.pmod(F.xxhash64("word"), F.lit(portions)) == portion).select("word")
        wanted = bodies.sparkSession.sparkContext.broadcast(np.sort(part.toArrow().column("word").to_numpy()))
        return bodies.mapInArrow(lambda batches: count_neighbours(batches, wanted.value),
                                 "word bigint, side int, neighbour int, n bigint")

    counts = reduce(DataFrame.unionByName, map(count, range(portions))).groupBy("word", "side", "neighbour").agg(F.sum("n").alias("n"))
    # -sum(p ln p) with p = n / N equals ln N - sum(n ln n) / N.
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    return counts.groupBy("word", "side").agg(entropy.alias("entropy")).groupBy("word").agg(F.min("entropy").alias("freedom"))


def corpus_new_words(spark: SparkSession, data_dir: str, min_count: int = 5, min_cohesion: float = 100.0,
                     min_freedom: float = 0.5) -> DataFrame:
    """Words of two to four ideographs that the lexicon lacks, judged by cohesion and freedom.

    Cohesion compares how often the characters stand together with what their parts' counts would
    give by chance, at the weakest split. Freedom is the entropy of the characters next to the word, on the
    side where it is lower. A word's parts are at least as frequent as the word, so rare runs are dropped
    once they are counted. Neighbours are then looked at for cohesive words alone. Until then words are numbers
    (see functions.ideographs), and each task adds up its own counts first.
    """
    bodies = distinct_docs(spark, data_dir, "body").select("body")
    counts = materialize(bodies.mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
                         .where(F.col("n") >= min_count), spark, "ideograph-counts")
    total = (counts.where("word = 0").first() or (0, 0))[1]
    heads = counts.select(F.col("word").alias("head"), F.col("n").alias("head_n"))
    tails = counts.select(F.col("word").alias("tail"), F.col("n").alias("tail_n"))
    # A cut after which 1, 2 or 3 characters follow; shorter words have no head there.
    cuts = F.explode(F.array(*[F.struct(F.shiftright("word", BITS * k).alias("head"),
                                        F.col("word").bitwiseAND((1 << BITS * k) - 1).alias("tail"))
                               for k in range(1, LONGEST)]))
    splits = counts.select("word", "n", cuts.alias("cut")).select("word", "n", "cut.*").where("head > 0")
    bond = F.col("n").cast("double") * total / (F.col("head_n").cast("double") * F.col("tail_n"))
    cohesive = splits.join(heads, "head").join(tails, "tail").groupBy("word").agg(
        F.first("n").alias("occurrences"), F.min(bond).alias("cohesion")).where(F.col("cohesion") >= min_cohesion)
    spelt = F.pandas_udf(spell, "string")("word").alias("spelt")
    listed = lexicon_words(read_table(spark, data_dir, "lexicon")).withColumnRenamed("word", "spelt")
    new = materialize(cohesive.select("*", spelt).join(listed, "spelt", "left_anti"), spark, "cohesive-words")
    return new.join(_freedom(bodies, new), "word").where(F.col("freedom") >= min_freedom) \
        .select(F.col("spelt").alias("word"), "occurrences", "cohesion", "freedom")


# DuckDB SQL (check) for repeated texts.
_HALF = "".join(chr(c) for c in range(0x21, 0x7F)).replace("'", "''") + " "
_FULL = "".join(chr(c + 0xFEE0) for c in range(0x21, 0x7F)) + "\u3000"

CORPUS_DUPLICATE_TEXTS_SQL = rf"""WITH docs AS (
  SELECT DISTINCT doc_id, source, translate(body, '{_FULL}', '{_HALF}') AS folded FROM news_docs
),
texts AS (
  SELECT folded, min(doc_id) AS first_doc_id, count(*) AS documents, count(DISTINCT source) AS sources
  FROM docs WHERE regexp_matches(folded, '[^\x00-\x20]') GROUP BY folded HAVING count(*) > 1
)
SELECT doc_id, source, first_doc_id, documents, sources FROM docs JOIN texts USING (folded)"""
