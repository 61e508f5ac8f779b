"""Model jobs: k-means laws, splits, LDA laws, round trips."""

from __future__ import annotations

import math

from sinoweave.plans import clustering, models


def test_split_repeatable_and_partition_free(spark, sf001):
    a = models.train_test_split(spark, sf001)
    b = models.train_test_split(spark, sf001).repartition(5)
    assert a.exceptAll(b).count() == 0
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"}
    assert a.count() == a.select("sample_id").distinct().count()


def test_kmeans_points_laws(spark, sf001):
    assigned = clustering.assign_points(spark, sf001).collect()
    centres = clustering.kmeans_centers(spark, sf001).collect()
    c = {}
    for r in centres:
        c.setdefault(r["cluster"], [0.0] * 3)[r["dim"]] = r["value"]
    assert c[0][0] < c[1][0]
    pts = {r["point_id"]: r for r in clustering.valid_points(spark, sf001).collect()}
    for r in assigned:
        x = pts[r["point_id"]]["features"]
        d = [sum((a - b) ** 2 for a, b in zip(x, c[k])) for k in (0, 1)]
        assert d[r["cluster"]] <= min(d)
    for k in (0, 1):
        members = [pts[r["point_id"]]["features"] for r in assigned if r["cluster"] == k]
        mean = [sum(v[i] for v in members) / len(members) for i in range(3)]
        assert all(abs(mean[i] - c[k][i]) <= 1e-4 * max(1.0, abs(mean[i])) for i in range(3))


def test_given_centres_brute_force(spark, sf001):
    centres = [[0.0, 0.0, 0.0], [9.0, 9.0, 9.0], [0.0, 0.0, 0.0]]
    got = {r["point_id"]: r for r in clustering.kmeans_predict_given(spark, sf001, centres).collect()}
    for r in clustering.valid_points(spark, sf001).collect():
        d = [math.dist(r["features"], c) for c in centres]
        best = min(range(3), key=lambda i: (d[i], i))
        assert got[r["point_id"]]["cluster"] == best
        assert math.isclose(got[r["point_id"]]["distance"], d[best], rel_tol=1e-12, abs_tol=1e-12)


def test_lda_laws(spark, sf001):
    mix = clustering.lda_doc_topics(spark, sf001).collect()
    assert all(abs(sum(r["mixture"]) - 1.0) < 1e-6 and min(r["mixture"]) >= 0 for r in mix)
    lk = clustering.lda_likelihood(spark, sf001).first()
    assert lk["log_likelihood"] < 0
    assert math.isclose(lk["log_perplexity"], -lk["log_likelihood"] / lk["tokens"], rel_tol=1e-9)
    topics = clustering.lda_topic_model(spark, sf001).collect()
    assert len(topics) == 10
    for t in topics:
        w = t["term_weights"]
        assert all(x > 0 for x in w) and all(a >= b for a, b in zip(w, w[1:]))


def test_model_roundtrip(spark, sf001):
    from sinoweave.plans.roundtrip import model_roundtrip
    rows = {r["model"]: r for r in model_roundtrip(spark, sf001).collect()}
    assert set(rows) == {"word2vec", "kmeans", "lda", "linear", "logistic", "forest"}
    assert all(r["same"] and r["rows"] > 0 for r in rows.values())


def test_tree_importances_and_nodes(spark, sf001):
    imp = models.decision_tree_fit(spark, sf001).collect()
    total = sum(r["importance"] for r in imp)
    assert len(imp) == 300 and (abs(total - 1) < 1e-9 or total == 0)
    nodes = models.tree_describe(spark, sf001).collect()
    ids = {r["node"] for r in nodes}
    for r in nodes:
        assert r["depth"] <= 5
        if r["left"] is not None:
            assert r["left"] in ids and r["right"] in ids and r["feature"] is not None
    scored = models.saved_model_score(spark, sf001).collect()
    assert all((r["predicted_label"] == 1.0) == (r["probability"] > 0.5) for r in scored)
