"""Clustering and topic-model jobs: k-means on dense points and samples, LDA.

k-means and LDA are the ``pyspark.ml`` estimators. Cluster ids from a fit are
arbitrary, so every job renumbers them by a stated rule. Assignment to a given
list of centres is an expression over the point arrays: the centres are a
short literal list, so each point's nearest centre is computed where the
point lives, without a join.
"""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans, KMeansModel, LDA, LDAModel, LocalLDAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.topic_bound import documents_bound, topics_bound
from ..session import memoized, new_work_dir
from ..sources.libsvm import feature_count, read_vectors, write_vectors
from ..sources.points import parse_points
from ..tables import read_table
from .evaluation import read_samples as valid_samples
from .models import persisted, samples, SPAM_FEATURES

KMEANS_SEED = 1
LDA_SEED = 11
LDA_TOPICS = 10


# ---------------------------------------------------------------- points

def scan_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point line parsed: valid, and three numbers when valid."""
    return parse_points(read_table(spark, data_dir, "point_lines")).select(
        "point_id", "valid", "features")


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, line, features`` (array) of the valid point lines."""
    return parse_points(read_table(spark, data_dir, "point_lines")).where("valid").select(
        "point_id", "line", "features")


def squared_distance(a: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    return F.aggregate(F.zip_with(a, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def nearest(features: Column, centres: list[list[float]]) -> Column:
    """struct(d2, cluster) of the nearest centre; ties go to the lower index."""
    cands = [F.struct(squared_distance(features, c).alias("d2"), F.lit(i).alias("cluster"))
             for i, c in enumerate(centres)]
    return F.array_min(F.array(*cands))


def _renumbered(centres: list[list[float]], order_key) -> dict[int, int]:
    ranked = sorted(range(len(centres)), key=order_key)
    return {old: new for new, old in enumerate(ranked)}


def points_model(spark: SparkSession, data_dir: str):
    """(model, centres in new order, old->new id map) of the two-cluster fit."""
    def fit():
        pts = valid_points(spark, data_dir).select(
            array_to_vector("features").alias("features"))
        with persisted(pts) as train:
            model = KMeans(k=2, maxIter=20, seed=KMEANS_SEED, distanceMeasure="euclidean").fit(train)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        remap = _renumbered(centres, lambda i: (centres[i][0], i))
        ordered = [None] * len(centres)
        for old, new in remap.items():
            ordered[new] = centres[old]
        return model, ordered
    return memoized(spark, ("points-kmeans", data_dir), fit)


def assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, line, cluster, d2`` under the fitted model's centres."""
    _, centres = points_model(spark, data_dir)
    pts = valid_points(spark, data_dir)
    near = nearest(F.col("features"), centres)
    return pts.select("point_id", "line", near["cluster"].cast("int").alias("cluster"),
                      near["d2"].alias("d2"))


def kmeans_text_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster id of every valid point line; writes the two text outputs.

    Outputs under a fresh folder of the shared root: ``ids`` (one cluster id
    per line) and ``lines`` (the input line, a space and its id). The total
    squared distance to the centres is printed.
    """
    assigned = assign_points(spark, data_dir)
    with persisted(assigned) as a:
        out = new_work_dir(spark, "kmeans-points")
        a.select(F.col("cluster").cast("string").alias("value")).write.mode("overwrite").text(
            os.path.join(out, "ids"))
        a.select(F.concat_ws(" ", "line", F.col("cluster").cast("string")).alias("value")) \
            .write.mode("overwrite").text(os.path.join(out, "lines"))
        cost = a.agg(F.sum("d2")).first()[0]
    print(f"k-means on points: total squared distance {cost}")
    return assigned.select("point_id", "line", "cluster")


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the two-cluster points model in long form."""
    _, centres = points_model(spark, data_dir)
    rows = [(i, d, float(v)) for i, c in enumerate(centres) for d, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, dim int, value double")


def default_centres(spark: SparkSession, data_dir: str, n: int = 2) -> list[list[float]]:
    """Features of the n valid points with the lowest point_id (a top-n)."""
    rows = valid_points(spark, data_dir).orderBy("point_id").limit(n).collect()
    return [list(r["features"]) for r in rows]


def kmeans_predict_given(spark: SparkSession, data_dir: str,
                         centres: list[list[float]] | None = None) -> DataFrame:
    """Nearest given centre and its distance for every valid point."""
    centres = centres or default_centres(spark, data_dir)
    pts = valid_points(spark, data_dir)
    if not centres:
        return pts.select("point_id", F.lit(None).cast("int").alias("cluster"),
                          F.lit(None).cast("double").alias("distance")).limit(0)
    near = nearest(F.col("features"), centres)
    return pts.select("point_id", near["cluster"].cast("int").alias("cluster"),
                      F.sqrt(near["d2"]).alias("distance"))


def kmeans_cost_given(spark: SparkSession, data_dir: str,
                      centres: list[list[float]] | None = None) -> DataFrame:
    """Sum of squared distances of all valid points to their nearest given centre."""
    centres = centres or default_centres(spark, data_dir)
    pts = valid_points(spark, data_dir)
    d2 = nearest(F.col("features"), centres)["d2"] if centres else F.lit(0.0)
    return pts.agg(F.count(F.lit(1)).alias("points"),
                   F.coalesce(F.sum(d2), F.lit(0.0)).alias("cost"))


def kmeans_libsvm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two clusters of the spam samples: size and cost per cluster.

    Saves the model, reloads it and checks that it assigns every sample the
    same cluster.
    """
    data = samples(spark, data_dir, "spam", SPAM_FEATURES)
    with persisted(data) as train:
        model = KMeans(k=2, maxIter=20, seed=1, distanceMeasure="euclidean").fit(train)
        path = new_work_dir(spark, "kmeans-spam")
        model.write().overwrite().save(path)
        scored = model.transform(train)
        again = KMeansModel.load(path).transform(train).select(
            "sample_id", F.col("prediction").alias("p2"))
        diff = scored.join(again, "sample_id").where(F.col("prediction") != F.col("p2")).count()
        if diff:
            raise AssertionError(f"reloaded k-means model differs on {diff} samples")
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        centre_arr = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
        x = vector_to_array("features")
        c = F.element_at(centre_arr, F.col("prediction") + 1)
        d2 = F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                         lambda acc, v: acc + v)
        per = scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"),
                                               F.sum(d2).alias("cost")).collect()
    sizes = {int(r["prediction"]): (int(r["size"]), float(r["cost"])) for r in per}
    order = sorted(range(len(centres)), key=lambda i: (-sizes.get(i, (0, 0.0))[0], centres[i][0], i))
    rows = [(new, *sizes.get(old, (0, 0.0))) for new, old in enumerate(order)]
    return spark.createDataFrame(rows, "cluster int, size bigint, cost double")


# ---------------------------------------------------------------- topic models

def term_documents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """``sample_id, features`` of valid 'terms' samples, and the vocabulary size.

    The vocabulary is 1 + the largest term index present (below 2000);
    vectors are stored sparse. The table is written once per application and
    folder under the shared root, so the fit, the likelihood and the mixtures
    read the parsed vectors instead of parsing the lines again.
    """
    def build():
        parsed = valid_samples(spark, data_dir, "terms")
        vocab = feature_count(parsed, 1)
        path = new_work_dir(spark, "term-documents")
        write_vectors(parsed, vocab, path, "sample_id")
        return path, vocab
    path, vocab = memoized(spark, ("term-documents", data_dir), build)
    return read_vectors(spark, path), vocab


def fit_lda(train: DataFrame, k: int = LDA_TOPICS, seed: int = LDA_SEED):
    lda = LDA(k=k, maxIter=10, optimizer="online", subsamplingRate=0.05,
              topicConcentration=1.0 / k, seed=seed)
    return lda.fit(train)


def likelihood_bound(model: LDAModel, docs: DataFrame) -> tuple[float, float]:
    """The model's lower bound on the log-likelihood of the documents' ``features``, and their number of words.

    The model's own ``logLikelihood`` goes through the whole vocabulary for every document. Here a document costs as
    much as it has different words.
    """
    spark = docs.sparkSession
    logs, topics_part = topics_bound(model.topicsMatrix().toArray(), model.getTopicConcentration())
    shared = spark.sparkContext.broadcast((logs, model.estimatedDocConcentration().toArray()))
    vector = F.unwrap_udt("features")
    places = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    mixtures = model.transform(docs.where(F.aggregate(vector["values"], F.lit(0.0), lambda a, v: a + v) > 0)).select(
        places.alias("indices"), vector["values"].alias("counts"), vector_to_array("topicDistribution").alias("mixture"))
    sums = mixtures.mapInPandas(lambda batches: documents_bound(batches, *shared.value), "bound double, words double") \
        .agg(F.coalesce(F.sum("bound"), F.lit(0.0)), F.coalesce(F.sum("words"), F.lit(0.0))).first()
    return sums[0] + topics_part, sums[1]


def lda_model(spark: SparkSession, data_dir: str):
    """(model, vocabulary size, saved path) of the ten-topic fit on term counts."""
    def fit():
        docs, vocab = term_documents(spark, data_dir)
        with persisted(docs) as train:
            model = fit_lda(train)
        path = new_work_dir(spark, "lda-model")
        model.write().overwrite().save(path)
        return model, vocab, path
    return memoized(spark, ("lda", data_dir), fit)


def lda_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three heaviest term indices and weights of every topic.

    Also reports the likelihood bound and perplexity, and writes the topic
    mixture of each document, as the whole topic-model job does.
    """
    model, _, _ = lda_model(spark, data_dir)
    fit_row = lda_likelihood(spark, data_dir).first()
    print(f"LDA: log-likelihood {fit_row['log_likelihood']}, "
          f"log-perplexity {fit_row['log_perplexity']}")
    lda_doc_topics(spark, data_dir).write.mode("overwrite").parquet(
        new_work_dir(spark, "lda-doc-topics"))
    topics = model.describeTopics(3)
    return topics.select(F.col("topic").cast("int").alias("topic"),
                         F.col("termIndices").cast("array<int>").alias("term_indices"),
                         F.col("termWeights").cast("array<double>").alias("term_weights"))


def lda_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, log-likelihood bound and log-perplexity of the term documents."""
    model, _, _ = lda_model(spark, data_dir)
    docs, _ = term_documents(spark, data_dir)
    parsed = valid_samples(spark, data_dir, "terms")
    tokens = parsed.agg(F.sum(F.aggregate("values", F.lit(0.0), lambda a, v: a + v))).first()[0]
    ll, _ = likelihood_bound(model, docs)
    tokens = int(round(tokens or 0))
    return spark.createDataFrame(
        [(tokens, ll, -ll / tokens if tokens else None)],
        "tokens bigint, log_likelihood double, log_perplexity double")


def lda_doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of every valid term document."""
    model, _, _ = lda_model(spark, data_dir)
    docs, _ = term_documents(spark, data_dir)
    return model.transform(docs).select(
        "sample_id", vector_to_array("topicDistribution").alias("mixture"))


def lda_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-by-topic matrix in long form with the document and topic priors."""
    model, vocab, _ = lda_model(spark, data_dir)
    matrix = model.topicsMatrix().toArray()
    doc_prior = model.estimatedDocConcentration().toArray()
    topic_prior = float(model.getTopicConcentration())
    rows = [(t, k, float(matrix[t][k]), float(doc_prior[k]), topic_prior)
            for t in range(matrix.shape[0]) for k in range(matrix.shape[1])]
    return spark.createDataFrame(
        rows, "term int, topic int, weight double, doc_prior double, topic_prior double")


def lda_reload_check(spark: SparkSession, data_dir: str) -> tuple[int, bool]:
    """(documents compared, same mixtures within 1e-9) after saving and loading."""
    model, _, path = lda_model(spark, data_dir)
    docs, _ = term_documents(spark, data_dir)
    a = model.transform(docs).select("sample_id", vector_to_array("topicDistribution").alias("m1"))
    b = LocalLDAModel.load(path).transform(docs).select(
        "sample_id", vector_to_array("topicDistribution").alias("m2"))
    worst = F.array_max(F.zip_with("m1", "m2", lambda x, y: F.abs(x - y)))
    r = a.join(b, "sample_id").agg(F.count(F.lit(1)).alias("n"),
                                   F.max(worst).alias("d")).first()
    return int(r["n"]), (r["d"] or 0.0) <= 1e-9


# DuckDB SQL (checks) for point parsing and assignment to given centres.
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
POINTS_CTE = rf"""
stripped AS (
  SELECT point_id, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM point_lines
),
fields AS (
  SELECT point_id, line,
         CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, '[\x00-\x20]+') END AS f
  FROM stripped
),
scan AS (
  SELECT point_id, line,
         len(f) = 3 AND list_bool_and(list_transform(f, lambda x:
             regexp_full_match(x, '{_DEC}') AND isfinite(TRY_CAST(x AS DOUBLE)))) AS valid,
         list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS nums
  FROM fields
),
points AS (SELECT point_id, nums AS features FROM scan WHERE valid),
centres AS (
  SELECT features AS c, row_number() OVER (ORDER BY point_id) - 1 AS cid
  FROM points ORDER BY point_id LIMIT 2
),
dists AS (
  SELECT p.point_id, c.cid,
         list_sum(list_transform(range(1, 4), lambda i: (p.features[i] - c.c[i]) ^ 2)) AS d2
  FROM points p, centres c
),
best AS (SELECT point_id, arg_min(cid, (d2, cid)) AS cluster, min(d2) AS d2 FROM dists GROUP BY point_id)"""

SCAN_DENSE_VECTORS_SQL = f"""WITH {POINTS_CTE}
SELECT point_id, coalesce(valid, false) AS valid, CASE WHEN valid THEN nums END AS features FROM scan"""

KMEANS_PREDICT_GIVEN_SQL = f"""WITH {POINTS_CTE}
SELECT point_id, CAST(cluster AS INTEGER) AS cluster, sqrt(d2) AS distance FROM best"""

KMEANS_COST_GIVEN_SQL = f"""WITH {POINTS_CTE}
SELECT (SELECT count(*) FROM points) AS points, coalesce((SELECT sum(d2) FROM best), 0.0) AS cost"""
