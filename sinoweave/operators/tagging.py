"""Part-of-speech tags from a lexicon table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws


def best_tags(lexicon: DataFrame) -> DataFrame:
    """One ``word, tag`` row per trimmed lexicon word that has a tag.

    The tag comes from the row with the highest priority, then the highest
    freq (null lowest), then the smallest tag. That order is the minimum of
    the struct (-priority, freq is null, -freq, tag), so it is one hash
    aggregate with a partial step: a word listed many times never gathers its
    rows in one place.
    """
    rows = lexicon.where(F.col("tag").isNotNull() & F.col("word").isNotNull())
    key = F.struct(
        (-F.col("priority")).alias("p"),
        F.col("freq").isNull().alias("no_freq"),
        (-F.coalesce(F.col("freq"), F.lit(0))).alias("f"),
        F.col("tag").alias("tag"))
    return rows.select(strip_ws("word").alias("word"), key.alias("k")) \
        .groupBy("word").agg(F.min("k").getField("tag").alias("tag"))
