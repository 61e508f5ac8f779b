"""Behaviour on tables that grow, come as folders of part files, or hold lines at the edge of a format.

All lines here are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sinoweave.operators import bloom, metrics
from sinoweave.plans import dictionary, embeddings, evaluation, models
from sinoweave.sources.libsvm import parse_libsvm
from sinoweave.sources.profiles import parse_profiles
from sinoweave.streaming.corpus_stream import stream_corpus_segment
from sinoweave.streaming.lookup_stream import stream_dict_lookup_keys
from sinoweave.streaming.requests_stream import stream_key_requests_hourly


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, each written as a folder of three part files."""
    source, target = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in ("news_docs", "lexicon", "stop_words", "category_sizes", "dict_entries", "lookup_keys"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return source, target


@pytest.mark.parametrize("stream", [stream_corpus_segment, stream_dict_lookup_keys, stream_key_requests_hourly])
def test_streams_read_tables_of_many_files(spark, split_tables, stream):
    rows = [stream(spark, folder).drop("batch_id") for folder in split_tables]
    assert rows[1].count() > 0
    if stream is not stream_key_requests_hourly:  # lateness depends on the order in which files arrive
        assert {r[0] for r in rows[0].collect()} == {r[0] for r in rows[1].collect()}


def test_results_follow_appended_rows_and_new_features(spark, tmp_path):
    folder = str(tmp_path)
    lines = spark.createDataFrame([(1, "spam", "1 1:0.5"), (2, "spam", "0 2:1")],
                                  "sample_id bigint, dataset string, line string")
    lines.write.parquet(f"{folder}/sample_lines.parquet")
    assert models.samples(spark, folder, "spam", 300).first()["features"].size == 300
    lines.limit(1).select(F.lit(3).cast("bigint").alias("sample_id"), "dataset", F.lit("1 301:2").alias("line")) \
        .write.mode("append").parquet(f"{folder}/sample_lines.parquet")
    rows = {r["sample_id"]: r["features"] for r in models.samples(spark, folder, "spam", 300).collect()}
    assert len(rows) == 3 and rows[3].size == 301 and rows[3][300] == 2


def test_bloom_filter_keeps_its_rate(spark):
    terms = spark.range(2000).select(F.lit("c").alias("category"), F.concat(F.lit("term"), "id").alias("term"))
    bits = bloom.filter_bits(2000, 0.02)
    plan = spark.createDataFrame([("c", bits, bloom.filter_hashes(2000, bits))],
                                 "category string, bits bigint, hashes int")
    keys = spark.range(22000).select(F.concat(F.lit("term"), "id").alias("key"))
    found = bloom.contains(keys, "key", bloom.build(terms, plan), plan.collect()).count()
    assert 2000 + 300 < found < 2000 + 500


def test_lines_at_the_edge_of_their_format(spark):
    samples = spark.createDataFrame([("1 2:3\n 4:5",), ("1 2:3 4:5",)], "line string")
    assert [r["valid"] for r in parse_libsvm(samples).collect()] == [False, True]
    entries = spark.createDataFrame([(1, "song,1,keyword:x,\r")], "entry_id bigint, line string")
    assert dictionary.parse_entries(entries).first()["keyword"] == "keyword:x"
    profiles = spark.createDataFrame([(1, '{"name":"a"}]}'), (2, '{"name":"a","tags":["b",null]}'),
                                      (3, '{"name":"a","tags":[]}')], "record_id bigint, line string")
    rows = {r["record_id"]: r for r in parse_profiles(profiles).collect()}
    assert rows[1]["corrupt"] and rows[2]["tags"] is None and rows[3]["tags"] == []
    plan = spark.createDataFrame([("song", "exact")], "category string, tier string")
    parsed = spark.createDataFrame([(1, "song", "keyword:ΑΣ"), (2, "song", "İeyword:x")],
                                   "entry_id bigint, category string, keyword string")
    terms = {r["entry_id"]: r["term"] for r in dictionary.normalize_terms(parsed, plan).collect()}
    assert terms == {1: "ασ", 2: "x"}


def test_area_of_billions_of_rows(spark):
    n = 3_000_000_000
    curve = spark.createDataFrame([(n, 0, 0, 0, n, n), (n, n, n, 0, n, n)],
                                  "tp bigint, fp bigint, prev_tp bigint, prev_fp bigint, P bigint, N bigint")
    assert metrics.roc_area_of(curve).first()["auc"] == 1.0


def test_saved_chain_is_scored_by_its_path(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    chains, _ = models.tree_models(spark, folder)
    by_path = models.saved_model_score(spark, folder, chains["forest"][1])
    assert by_path.count() == evaluation.read_samples(spark, folder, "spam").count()


def test_document_vector_is_the_mean_of_its_word_vectors(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    model, _, _ = embeddings.word2vec_model(spark, folder)
    vectors = {r["word"]: r["vector"].toArray() for r in model.getVectors().collect()}
    docs = {r["doc_id"]: r["tokens"] for r in embeddings.corpus_segment(spark, folder).collect()}
    for row in embeddings.word2vec_doc_vectors(spark, folder).limit(20).collect():
        words = docs[row["doc_id"]]
        mean = sum((vectors[w] for w in words if w in vectors), 0 * model.getVectors().first()["vector"].toArray())
        assert list(row[1]) == pytest.approx(list(mean / max(len(words), 1)), abs=1e-6)
