"""Streams equal their batch jobs, also across a stop and a restart."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sinoweave.plans import corpus, embeddings
from sinoweave.streaming.corpus_stream import segment_stream
from sinoweave.streaming.requests_stream import hourly_counts, hourly_stream
from sinoweave.streaming.vector_stream import doc_vector_stream
from sinoweave.tables import read_table


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp_" + name))
    src = os.path.join(folder, "_tmp_" + name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.replace(os.path.join(src, part), os.path.join(folder, name + ".parquet"))


def test_corpus_stream_restart(spark, sf001, scratch_dir):
    docs = read_table(spark, sf001, "news_docs")
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    first, second = docs.where(F.pmod("doc_id", F.lit(2)) == 0), docs.where(F.pmod("doc_id", F.lit(2)) == 1)
    _land(first, src, "part-a")
    _land(first.limit(50), src, "part-b")  # a repeated delivery of some documents
    lex, stops = read_table(spark, sf001, "lexicon"), read_table(spark, sf001, "stop_words")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    segment_stream(spark, src, lex, stops, out, ck, max_files=1)
    _land(second, src, "part-c")
    table = segment_stream(spark, src, lex, stops, out, ck, max_files=1)
    expected = corpus.corpus_segment(spark, sf001)
    assert table.count() == expected.count()
    assert table.exceptAll(expected).count() == 0


def brute_hourly(rows):
    seen, kept, prior = set(), [], None
    for key_id, ts, client, key in sorted(rows, key=lambda r: r[0]):
        if key_id in seen:
            continue
        seen.add(key_id)
        if prior is None or (prior - ts).total_seconds() <= 72 * 3600:
            kept.append((ts.replace(minute=0, second=0, microsecond=0), client, key_id, key))
        prior = ts if prior is None else max(prior, ts)
    out = {}
    for w, c, k, key in kept:
        ids, keys = out.setdefault((w, c), (set(), set()))
        ids.add(k)
        if key is not None:
            keys.add(key)
    return {k: (len(v[0]), len(v[1])) for k, v in out.items()}


def test_hourly_stream_matches_brute_force(spark, sf001, scratch_dir):
    reqs = read_table(spark, sf001, "lookup_keys")
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    ids = sorted(r[0] for r in reqs.select("key_id").distinct().collect())
    cut = ids[len(ids) // 2]
    _land(reqs.where(F.col("key_id") <= cut), src, "part-a")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    hourly_stream(spark, src, out, ck, max_files=1)
    _land(reqs.where(F.col("key_id") > cut), src, "part-b")
    got = hourly_stream(spark, src, out, ck, max_files=1).collect()
    rows = [(r["key_id"], r["ts"], r["client"], r["key"]) for r in reqs.collect()]
    expected = brute_hourly(rows)
    assert {(r["window_start"], r["client"]): (r["requests"], r["distinct_keys"]) for r in got} == expected


def test_windows_close_for_good(spark, scratch_dir):
    """Made-up requests over ten days: old windows are counted once and their requests let go."""
    start = datetime(2026, 3, 1)
    rows = [(i, start + timedelta(hours=3 * i), "web", f"k{i % 5}") for i in range(80)]
    src, out, ck = (os.path.join(scratch_dir, part) for part in ("src", "out", "ck"))
    os.makedirs(src)
    got = []
    for name, part in (("a", rows[:40]), ("b", rows[40:] + rows[:1])):
        _land(spark.createDataFrame(part, "key_id bigint, ts timestamp, client string, key string"), src, name)
        got = hourly_stream(spark, src, out, ck, max_files=1).collect()
    assert len(got) == 80 and {r["requests"] for r in got} == {1}
    still_open = spark.read.parquet(os.path.join(out, "open")).where("batch_id = 1")
    assert still_open.count() == 25
    assert hourly_counts(spark, out, closed_only=True).count() == 55


def test_vector_stream_restart(spark, sf001, scratch_dir):
    docs = read_table(spark, sf001, "news_docs")
    _, model_path, _ = embeddings.word2vec_model(spark, sf001)
    src, out, ck = (os.path.join(scratch_dir, part) for part in ("src", "out", "ck"))
    os.makedirs(src)
    for name, half in (("a", docs.where("doc_id % 2 = 0")), ("b", docs.where("doc_id % 2 = 1 OR doc_id % 5 = 0"))):
        _land(half, src, name)
        table = doc_vector_stream(spark, src, model_path, read_table(spark, sf001, "lexicon"),
                                  read_table(spark, sf001, "stop_words"), out, ck, max_files=1)
    want = {r["doc_id"]: r["doc_vector"] for r in embeddings.word2vec_doc_vectors(spark, sf001).collect()}
    got = table.collect()
    assert len(got) == len(want)
    assert all(r["doc_vector"] == pytest.approx(want[r["doc_id"]], rel=1e-9) for r in got)
