"""Save every kind of fitted model, load it in a new session, compare answers.

Each model is written under the shared root, loaded through a fresh
SparkSession (same cluster, separate SQL state), and asked the same
questions as the original: vectors for the embedding model, cluster ids,
topic mixtures, predictions and probabilities. Comparisons are joins on the
item key followed by one aggregate, so nothing but the counts reaches the
driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel, LocalLDAModel
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import clustering, embeddings, models


def _compare(a: DataFrame, b: DataFrame, key: str, same) -> tuple[int, bool]:
    joined = a.join(b, key, "full")
    r = joined.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)).alias("bad")).first()
    return int(r["n"]), int(r["bad"] or 0) == 0


def _close(x: str, y: str, tol: float = 1e-9):
    return F.forall(F.zip_with(x, y, lambda p, q: F.abs(p - q) <= tol), lambda v: v) \
        & (F.size(x) == F.size(y))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model kind: items compared and whether the loaded copy agrees."""
    fresh = spark.newSession()
    out = []

    w2v, w2v_path, _ = embeddings.word2vec_model(spark, data_dir)
    a = w2v.getVectors().select("word", vector_to_array("vector").alias("v1"))
    b = Word2VecModel.read().session(fresh).load(w2v_path).getVectors().select(
        "word", vector_to_array("vector").alias("v2"))
    out.append(("word2vec", *_compare(a, b, "word", F.col("v1") == F.col("v2"))))

    km, _ = clustering.points_model(spark, data_dir)
    km_path = new_work_dir(spark, "kmeans-points-model")
    km.write().overwrite().save(km_path)
    pts = clustering.valid_points(spark, data_dir).select(
        "point_id", array_to_vector("features").alias("features"))
    a = km.transform(pts).select("point_id", F.col("prediction").alias("c1"))
    pts2 = clustering.valid_points(fresh, data_dir).select(
        "point_id", array_to_vector("features").alias("features"))
    b = KMeansModel.read().session(fresh).load(km_path).transform(pts2).select("point_id", F.col("prediction").alias("c2"))
    out.append(("kmeans", *_compare(a, b, "point_id", F.col("c1") == F.col("c2"))))

    lda, _, lda_path = clustering.lda_model(spark, data_dir)
    docs, _ = clustering.term_documents(spark, data_dir)
    a = lda.transform(docs).select("sample_id", vector_to_array("topicDistribution").alias("m1"))
    docs2, _ = clustering.term_documents(fresh, data_dir)
    b = LocalLDAModel.read().session(fresh).load(lda_path).transform(docs2).select("sample_id", vector_to_array("topicDistribution").alias("m2"))
    out.append(("lda", *_compare(a, b, "sample_id", _close("m1", "m2"))))

    lin, _, lin_path = models.linear_model(spark, data_dir)
    reg = models.samples(spark, data_dir, "regress", models.REGRESS_FEATURES)
    a = lin.transform(reg).select("sample_id", F.col("prediction").alias("p1"))
    b = LinearRegressionModel.read().session(fresh).load(lin_path).transform(
        models.samples(fresh, data_dir, "regress", models.REGRESS_FEATURES)).select(
        "sample_id", F.col("prediction").alias("p2"))
    out.append(("linear", *_compare(a, b, "sample_id", F.col("p1") == F.col("p2"))))

    log, _, log_path = models.logistic_model(spark, data_dir)
    spam = models.samples(spark, data_dir, "spam", models.SPAM_FEATURES)
    spam2 = models.samples(fresh, data_dir, "spam", models.SPAM_FEATURES)
    a = log.transform(spam).select("sample_id", F.col("prediction").alias("p1"),
                                   vector_to_array("probability")[1].alias("q1"))
    b = LogisticRegressionModel.read().session(fresh).load(log_path).transform(spam2).select(
        "sample_id", F.col("prediction").alias("p2"), vector_to_array("probability")[1].alias("q2"))
    out.append(("logistic", *_compare(a, b, "sample_id",
                                      (F.col("p1") == F.col("p2")) & (F.col("q1") == F.col("q2")))))

    trees, _ = models.tree_models(spark, data_dir)
    forest, forest_path = trees["forest"]
    a = forest.transform(spam).select("sample_id", F.col("predicted_label").alias("l1"),
                                      vector_to_array("probability").alias("r1"))
    b = PipelineModel.read().session(fresh).load(forest_path).transform(spam2).select(
        "sample_id", F.col("predicted_label").alias("l2"), vector_to_array("probability").alias("r2"))
    out.append(("forest", *_compare(a, b, "sample_id",
                                    (F.col("l1") == F.col("l2")) & (F.col("r1") == F.col("r2")))))

    return spark.createDataFrame(out, "model string, rows bigint, same boolean")
