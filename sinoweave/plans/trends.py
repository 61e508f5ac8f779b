"""Words that rise in the news from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import distinct_docs
from .corpus import corpus_segment

WEEK = 7 * 86_400
FIRST_MONDAY = 4 * 86_400   # 1970-01-05 00:00 UTC, in seconds
RISING_WORDS = 20


def week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the timestamp's week, whatever the session's time zone."""
    weeks = F.floor((F.unix_seconds(ts) - FIRST_MONDAY) / WEEK)
    return F.timestamp_seconds(weeks * WEEK + FIRST_MONDAY)


def rising_words(docs: DataFrame, spark: SparkSession, n: int = RISING_WORDS) -> DataFrame:
    """The n words of each week that most exceed the share of documents they had in all earlier weeks.

    ``docs`` has one row per document: ``week_start, tokens``. A word in e of E earlier documents is expected in
    x = D * e / E of a week's D, and its rise is (d - x) / sqrt(x + 1) if d hold it. Documents without tokens don't
    count, nor do repeats within a document. The first week has nothing to compare with and gives no rows.

    Words are counted by week before anything else, so what follows has one row per week and word at most.
    """
    held = docs.where(F.size("tokens") > 0)
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)  # over one row per week
    weeks = held.groupBy("week_start").agg(F.count("*").alias("week_documents")) \
        .withColumn("all_earlier", F.sum("week_documents").over(earlier))
    counts = materialize(held.select("week_start", F.explode(F.array_distinct("tokens")).alias("word"))
                         .groupBy("week_start", "word").agg(F.count("*").alias("documents")), spark, "weekly-words")
    before = Window.partitionBy("word").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    seen = counts.withColumn("earlier_documents", F.coalesce(F.sum("documents").over(before), F.lit(0)))
    expected = F.col("week_documents") * F.col("earlier_documents") / F.col("all_earlier")
    rise = (F.col("documents") - expected) / F.sqrt(expected + 1)
    scored = seen.join(weeks.where("all_earlier > 0"), "week_start").withColumn("rise", rise).where("rise > 0")
    best = Window.partitionBy("week_start").orderBy(F.col("rise").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n) \
        .select("week_start", "rank", "word", "documents", "earlier_documents", "rise")


def weekly_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words of each week that most exceed their earlier frequency in the news.

    A document belongs to the week it was published in, or fetched in if that is unknown.
    """
    dates = distinct_docs(spark, data_dir, "published_at", "fetched_at").select(
        "doc_id", week_start(F.coalesce("published_at", "fetched_at")).alias("week_start"))
    return rising_words(corpus_segment(spark, data_dir).select("doc_id", "tokens").join(dates, "doc_id"), spark)
