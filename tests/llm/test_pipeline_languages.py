"""The language stage of the cleaning pipeline on corpora without labels. All texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_corpus_keeps_texts_with_letters(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123 !", None), (3, None, None), (4, "", None), (1, "some words", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, scratch_dir)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1] and kept.columns == docs.columns
    assert corpus_pipeline.keep_languages(spark, docs.limit(0), scratch_dir).collect() == []
