"""Co-occurrence counts and their factors, against numpy."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sinoweave.plans.cooccurrence import association, near_counts, word_cooccurrence_vectors
from sinoweave.plans.corpus import corpus_segment
from sinoweave.plans.embeddings import word2vec_vocabulary


def count_plainly(lines: list[list[str]], words: set, window: int = 5) -> Counter:
    out = Counter()
    for line in lines:
        kept = [w for w in line if w in words]
        for i, a in enumerate(kept):
            for j in range(max(0, i - window), min(len(kept), i + window + 1)):
                if i != j:
                    out[a, kept[j]] += 1
    return out


def test_counts_on_small_lines(spark):
    lines = [["a", "b", "skip", "a", "c"], ["a"], [], ["a"] * 9, ["b", "a"]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, tokens array<string>")
    words = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    found = {(r["a"], r["b"]): r["n"] for r in near_counts(docs, words).collect()}
    assert found == count_plainly(lines, {"a", "b", "c"})
    assert association(near_counts(docs.limit(0), words)).collect() == []


def test_vectors_come_close_to_the_best_factors(spark, sf0001):
    lines = [r["tokens"] for r in corpus_segment(spark, sf0001).select("tokens").collect()]
    words = sorted(r["word"] for r in word2vec_vocabulary(spark, sf0001).collect())
    place = {w: i for i, w in enumerate(words)}
    n = np.zeros((len(words), len(words)))
    for (a, b), count in count_plainly(lines, set(words)).items():
        n[place[a], place[b]] = count
    with np.errstate(divide="ignore", invalid="ignore"):
        m = np.nan_to_num(np.maximum(0, np.log(n * n.sum() / np.outer(n.sum(1), n.sum(1)))), nan=0, neginf=0)
    rows = word_cooccurrence_vectors(spark, sf0001).collect()
    assert sorted(r["word"] for r in rows) == words
    vector, context = np.zeros((len(words), 50)), np.zeros((len(words), 50))
    for r in rows:
        vector[place[r["word"]]], context[place[r["word"]]] = r["vector"], r["context"]
    explained = (m ** 2).sum() - ((m - vector @ context.T) ** 2).sum()
    best = (np.sort(np.linalg.eigvalsh(m) ** 2)[-50:]).sum()
    assert 0.95 * best <= explained <= best * (1 + 1e-9)


def test_rows_of_a_word_stay_together(spark):
    """Later steps sum by the first word, and would otherwise shuffle a part of the sum for every task."""
    docs = spark.createDataFrame([(i, [f"w{i}", f"w{i * 7 % 40}", f"w{i * 3 % 40}"]) for i in range(40)],
                                 "doc_id long, tokens array<string>")
    words = spark.createDataFrame([(f"w{i}",) for i in range(40)], "word string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")   # small partitions would be joined into one
    try:
        places = near_counts(docs, words).select("a", F.spark_partition_id().alias("part")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len({r["part"] for r in places}) > 1
    assert len(places) == len({r["a"] for r in places})
