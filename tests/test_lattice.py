"""Segmentation into the likeliest words, against a search through all cuts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sinoweave.functions.lattice import build_costs, cut_cheapest
from sinoweave.operators.segmentation import StatisticalSegmenter, word_frequencies
from sinoweave.plans.corpus import corpus_segment_statistical
from sinoweave.plans.corpus_words import segmentation_methods


def all_cuts(text: str, words: dict) -> list[list[str]]:
    if not text:
        return [[]]
    return [[text[:k], *rest] for k in range(1, len(text) + 1) if k == 1 or text[:k] in words
            for rest in all_cuts(text[k:], words)]


def best_cut(text: str, costs: dict, unknown: int) -> list[str]:
    return min(all_cuts(text, costs), key=lambda cut: (
        sum(costs.get(w, unknown) for w in cut), len(cut), [-len(w) for w in cut]))


def test_cheapest_path_equals_a_search_through_all_cuts():
    rnd = random.Random(2)
    for _ in range(300):
        words = {"".join(rnd.choices("甲乙丙", k=rnd.randrange(1, 5))): rnd.choice([0, 0, 3, 50]) for _ in range(8)}
        costs, beginnings, unknown = build_costs(words.items())
        text = "".join(rnd.choices("甲乙丙丁", k=rnd.randrange(11)))
        assert cut_cheapest(text, costs, beginnings, unknown) == best_cut(text, costs, unknown)


def test_spaces_letters_and_odd_texts(spark):
    lexicon = spark.createDataFrame([("甲乙 ", 5), ("甲乙", None), ("乙丙", 9), ("a甲", 99), ("", 7), ("乙丙", 1), ("丁", -4)],
                                    "word string, freq long")
    assert {tuple(r) for r in word_frequencies(lexicon).collect()} == {("甲乙", 5), ("乙丙", 9), ("a甲", 99), ("丁", 0)}
    texts = [None, "", " \t", "ａ1甲 乙丙", "甲乙丙x-丁", "丙" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = dict(rows.select("id", StatisticalSegmenter(spark, lexicon).tokens("text")).collect())
    assert [found[i] for i in range(5)] == [[], [], [], ["a1", "甲", "乙丙"], ["甲", "乙丙", "x", "-", "丁"]]
    assert found[5] == ["丙"] * 5000


def test_no_lexicon_gives_single_characters(spark):
    empty = spark.createDataFrame([], "word string, freq long")
    rows = spark.createDataFrame([("甲乙",)], "text string")
    assert rows.select(StatisticalSegmenter(spark, empty).tokens("text")).first()[0] == ["甲", "乙"]


def test_job_keeps_texts_and_drops_stop_words(spark, sf0001):
    stops = {r["word"] for r in spark.read.parquet(f"{sf0001}/stop_words.parquet").collect()}
    found = corpus_segment_statistical(spark, sf0001)
    rows = found.collect()
    ids = spark.read.parquet(f"{sf0001}/news_docs.parquet").select("doc_id").distinct()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in ids.collect())
    for row in rows:
        assert row["segmented"] == " ".join(row["tokens"]) and not stops & set(row["tokens"])


def test_likeliest_cut_scores_higher_on_split_sentences(spark, sf001):
    scores = {r["method"]: r for r in segmentation_methods(spark, sf001).select(
        "method", "f1", "gold_words", F.col("precision")).collect()}
    assert scores["longest"]["gold_words"] == scores["likeliest"]["gold_words"]
    assert scores["likeliest"]["f1"] > scores["longest"]["f1"]
