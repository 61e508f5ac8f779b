"""Corpus preparation: width folding, lexicon segmentation, stop-word removal.

The whole chain is one narrow stage: folding is a JVM ``translate``, and the
segmentation and stop-word test run in a single Arrow-batched Python UDF per
partition. The lexicon and the stop-word list are fixed-size lookup tables;
they are collected once after a byte-size check and shipped to each executor as
broadcast variables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lattice import build_costs, join_cheapest
from ..functions.segmenter import build_index, join_batches
from ..functions.text import strip_ws
from ..functions.width import to_halfwidth
from ..session import checked_collect


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """Distinct segmentation words: lexicon.word trimmed of white space, non-empty."""
    w = strip_ws(F.col("word"))
    return lexicon.select(w.alias("word")).where(F.char_length("word") > 0).distinct()


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words exactly as stored (untrimmed, case-sensitive)."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def word_frequencies(lexicon: DataFrame) -> DataFrame:
    """``word, freq``: every word of lexicon_words with its largest frequency, 0 if it has none above."""
    words = lexicon.select(strip_ws("word").alias("word"), "freq").where(F.char_length("word") > 0)
    return words.groupBy("word").agg(F.greatest(F.max("freq"), F.lit(0)).cast("long").alias("freq"))


class Segmenter:
    """A reusable segmentation UDF bound to one lexicon and stop-word list.

    It takes the longest word at every place.
    """

    # (batches of texts, broadcast index, broadcast stop words or None) to tokens joined by single spaces.
    joined = staticmethod(join_batches)

    def index(self, lexicon: DataFrame) -> tuple:
        """What ``joined`` needs beside the texts and stop words."""
        return build_index(r["word"] for r in checked_collect(lexicon_words(lexicon), what="lexicon"))

    def __init__(self, spark: SparkSession, lexicon: DataFrame,
                 stop_words: DataFrame | None = None):
        sc = spark.sparkContext
        self.index_bc = sc.broadcast(self.index(lexicon))
        self.stop_bc = None
        if stop_words is not None:
            stops = frozenset(r["word"] for r in
                              checked_collect(stop_word_set(stop_words), what="stop words"))
            self.stop_bc = sc.broadcast(stops)
        joined, index_bc, stop_bc = self.joined, self.index_bc, self.stop_bc

        # Tokens hold no white space. As one string they take less time and memory on the way out of Python than as a list.
        @F.pandas_udf("string")
        def _segment(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            return joined(texts, index_bc, stop_bc)

        self._udf = _segment

    def segmented(self, text: Column | str, fold: bool = True) -> Column:
        """Tokens joined by single spaces; null or blank text gives an empty string."""
        c = F.col(text) if isinstance(text, str) else text
        return self._udf(to_halfwidth(c) if fold else c)

    def tokens(self, text: Column | str, fold: bool = True) -> Column:
        """array<string> of tokens; null or blank text gives []."""
        return F.array_remove(F.split(self.segmented(text, fold), " "), "")


class StatisticalSegmenter(Segmenter):
    """A segmenter that takes the likeliest cut into words, by their frequencies in the lexicon."""

    joined = staticmethod(join_cheapest)

    def index(self, lexicon: DataFrame) -> tuple:
        return build_costs(map(tuple, checked_collect(word_frequencies(lexicon), what="lexicon")))


def segment_documents(spark: SparkSession, docs: DataFrame, lexicon: DataFrame,
                      stop_words: DataFrame | None, text_col: str = "body", key_col: str = "doc_id",
                      keep: tuple[str, ...] = (), method: type[Segmenter] = Segmenter) -> DataFrame:
    """``key, tokens, segmented`` for each row of docs, after the columns named in ``keep``.

    Text is width-folded, segmented with the lexicon and stripped of stop
    words; segmented joins the tokens with single spaces.
    """
    seg = method(spark, lexicon, stop_words)
    return docs.select(key_col, *keep, seg.tokens(text_col).alias("tokens"), seg.segmented(text_col).alias("segmented"))


def split_segmented(lines: DataFrame, col: str = "value") -> DataFrame:
    """Token arrays from segmented text lines: blank lines dropped, split on
    single spaces, empty tokens dropped."""
    kept = lines.where(F.col(col).rlike(r"[^\x00-\x20]"))
    return kept.select(F.array_remove(F.split(F.col(col), " "), "").alias("tokens"))
