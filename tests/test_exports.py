"""The LIBSVM export of the corpus, against a plain Python version."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from sinoweave.operators.running import numbered
from sinoweave.plans.corpus import segmented_corpus
from sinoweave.plans.exports import corpus_libsvm_export


def test_numbers_follow_the_order(spark):
    rows = spark.range(0, 1000, 1, 7).select((F.col("id") * 37 % 1000).alias("x"))
    assert all(r["x"] + 1 == r["place"] for r in numbered(spark, rows, [F.col("x")], "place", first=1).collect())
    assert numbered(spark, rows.limit(0), [F.col("x")], "place").collect() == []


def test_lines_equal_a_plain_export(spark, sf0001, capsys):
    docs = segmented_corpus(spark, sf0001)[0].collect()
    words = Counter(w for d in docs for w in d["tokens"])
    order = sorted((w for w in words if words[w] >= 5), key=lambda w: (-words[w], w))
    feature = {w: i + 1 for i, w in enumerate(order)}
    channel = {d["doc_id"]: re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", d["channel"]).lower()
               for d in docs if d["channel"] is not None}
    sizes = Counter(channel.values())
    label = {c: i for i, c in enumerate(sorted(sizes, key=lambda c: (-sizes[c], c)))}
    expected = {}
    for d in docs:
        if d["doc_id"] in channel:
            found = sorted(Counter(feature[w] for w in d["tokens"] if w in feature).items())
            expected[d["doc_id"]] = " ".join([str(label[channel[d["doc_id"]]]), *(f"{i}:{n}" for i, n in found)])
    assert dict(map(tuple, corpus_libsvm_export(spark, sf0001).collect())) == expected
    folder = capsys.readouterr().out.split("written to ")[-1].strip()
    assert sorted(r["value"] for r in spark.read.text(f"{folder}/lines").collect()) == sorted(expected.values())
    assert {r["word"]: r["feature"] for r in spark.read.parquet(f"{folder}/words").collect()} == feature
    assert {r["channel"]: r["label"] for r in spark.read.parquet(f"{folder}/channels").collect()} == label
