"""The likelihood bound of topic models: equal to the model's own, without its cost per document."""

from __future__ import annotations

import pytest
from pyspark.ml.clustering import LDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sinoweave.plans import clustering, embeddings
from sinoweave.plans.clustering import fit_lda, likelihood_bound


def _documents(spark, rows: int, words: int):
    """Documents of up to five different words out of a vocabulary, and one without words."""
    data = [(i, Vectors.sparse(words, {(i * 7 + j * (1 + i % 3)) % words: 1.0 + (i + j) % 4 for j in range(5)}))
            for i in range(rows)]
    return spark.createDataFrame([*data, (rows, Vectors.sparse(words, {}))], ["doc_id", "features"]).cache()


def test_equals_the_models_own_bound(spark):
    docs = _documents(spark, 200, 40)
    model = fit_lda(docs, 4)
    bound, words = likelihood_bound(model, docs)
    assert bound == pytest.approx(model.logLikelihood(docs), rel=1e-4)
    assert -bound / words == pytest.approx(model.logPerplexity(docs), rel=1e-4)
    dense = docs.select("doc_id", array_to_vector(F.array(*[F.lit(float(i % 3)) for i in range(40)])).alias("features"))
    assert likelihood_bound(model, dense)[0] == pytest.approx(model.logLikelihood(dense), rel=1e-4)


def test_topic_jobs_avoid_the_models_own_bound(spark, sf0001, monkeypatch):
    """It goes through the whole vocabulary for every document."""
    def refuse(*_):
        raise AssertionError("the cost of a document follows the vocabulary")

    for name in ("logLikelihood", "logPerplexity"):
        monkeypatch.setattr(LDAModel, name, refuse)
    rows = embeddings.corpus_topic_count(spark, sf0001).collect()
    assert [r["topics"] for r in rows] == [5, 10, 20, 40] and all(r["log_perplexity"] > 0 for r in rows)
    assert clustering.lda_likelihood(spark, sf0001).first()["log_likelihood"] < 0
