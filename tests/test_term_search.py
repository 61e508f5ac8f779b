"""Terms in running text and typing errors, against plain Python versions. All words are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sinoweave.operators.mentions import find_terms
from sinoweave.operators.typos import one_typo_apart
from sinoweave.plans.dictionary_audit import clean_terms, corpus_dict_mentions, dict_missing_terms, dict_suggest_terms


def places(text: str, term: str) -> list[int]:
    return [i for i in range(len(text)) if text.startswith(term, i)]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_terms_are_found_everywhere(spark):
    rnd = random.Random(4)
    terms = sorted({"".join(rnd.choices("甲乙a 😀", k=rnd.randrange(1, 4))) for _ in range(40)})
    texts = [None, "", "甲" * 3000] + ["".join(rnd.choices("甲乙a 😀丙", k=rnd.randrange(60))) for _ in range(80)] * 2
    listed = spark.createDataFrame([(t, [t, "x"]) for t in terms] + [("", ["no"]), (None, None)],
                                   "term string, categories array<string>")
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id long")
    expected = {(i, t): (places(x, t), [t, "x"]) for i, x in enumerate(texts) if x for t in terms if t in x}
    for portion in (7, 500_000):
        rows = find_terms(spark, docs, listed, portion_terms=portion).collect()
        assert len(rows) == len(expected)
        assert {(r["doc_id"], r["term"]): (r["positions"], r["categories"]) for r in rows} == expected


def test_texts_are_made_once_for_all_portions(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count(text):
        made.add(1)
        return text

    docs = spark.createDataFrame([(i, "甲乙丙") for i in range(20)], "doc_id long, text string")
    terms = spark.createDataFrame([(t, ["x"]) for t in "甲乙丙丁戊"], "term string, categories array<string>")
    assert find_terms(spark, docs.select("doc_id", count("text").alias("text")), terms, portion_terms=1).count() == 60
    assert made.value == 20


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "term string, categories array<string>")
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert find_terms(spark, docs, none).collect() == []
    some = spark.createDataFrame([("a", ["x"])], "term string, categories array<string>")
    assert find_terms(spark, docs.limit(0), some).collect() == []


def test_typos_equal_brute_force(spark):
    rnd = random.Random(8)
    words = sorted({"".join(rnd.choices("ab😀", k=rnd.randrange(0, 6))) for _ in range(150)})
    left, right = words[::2] + ["y" * 300], words[1::2] + ["y" * 299, "y" * 302]
    found = one_typo_apart(spark.createDataFrame([(w,) for w in left], "key string"),
                           spark.createDataFrame([(w,) for w in right], "term string"), "key", "term").collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in left for b in right if one_edit(a, b))


def test_jobs_on_the_tables(spark, sf0001):
    terms = {r["term"]: r["categories"] for r in clean_terms(spark, sf0001).collect()}
    keys = [r["key"] for r in dict_missing_terms(spark, sf0001).collect()]
    expected = {(k, t): c for k in keys for t, c in terms.items() if abs(len(k) - len(t)) < 2 and one_edit(k, t)}
    assert {(r["key"], r["term"]): r["categories"] for r in dict_suggest_terms(spark, sf0001).collect()} == expected
    fold = {c + 0xFEE0: c for c in range(0x21, 0x7F)} | {0x3000: 0x20}
    docs = dict(spark.read.parquet(f"{sf0001}/news_docs.parquet").select("doc_id", "body").collect())
    found = {(r["doc_id"], r["term"]): r["positions"] for r in corpus_dict_mentions(spark, sf0001).collect()}
    texts = {i: "".join(c.lower() if len(c.lower()) == 1 else c for c in (body or "").translate(fold))
             for i, body in docs.items()}
    assert found == {(i, t): places(x, t) for i, x in texts.items() for t in terms if t in x}
