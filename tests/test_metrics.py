"""Binary, multi-class and regression metrics against brute force and Spark's evaluators."""

from __future__ import annotations

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sinoweave.operators import metrics


def scored_rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rnd.random() < 0.4 else 0
        score = round(rnd.random() * 0.6 + 0.3 * label, 2)  # coarse: many ties
        rows.append((i, label, score))
    rows += [(n, 1, 0.5), (n + 1, 1, 0.5), (n + 2, 0, 0.5)]  # repeated scores across classes
    return rows


def test_auc_is_rank_probability(spark):
    rows = scored_rows()
    df = spark.createDataFrame(rows, "id long, label int, score double")
    pos = [s for _, l, s in rows if l == 1]
    neg = [s for _, l, s in rows if l == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    auc = metrics.area_under_roc(df).first()["auc"]
    assert math.isclose(auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_curves_match_spark_evaluator(spark):
    rows = scored_rows()
    df = spark.createDataFrame(rows, "id long, label int, score double")
    ev_df = df.select(F.col("label").cast("double").alias("label"),
                      array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("raw"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0)
    assert math.isclose(metrics.area_under_roc(df).first()["auc"],
                        ev.setMetricName("areaUnderROC").evaluate(ev_df), rel_tol=1e-9)
    assert math.isclose(metrics.area_under_pr(df).first()["auc_pr"],
                        ev.setMetricName("areaUnderPR").evaluate(ev_df), rel_tol=1e-9)


def test_roc_points_and_f1(spark):
    rows = scored_rows(120)
    df = spark.createDataFrame(rows, "id long, label int, score double")
    roc = sorted(metrics.roc_curve(df).collect(), key=lambda r: r["point"])
    assert roc[0]["fpr"] == 0.0 and roc[0]["tpr"] == 0.0 and roc[0]["threshold"] is None
    assert roc[-1]["fpr"] == 1.0 and roc[-2]["fpr"] == 1.0 and roc[-1]["threshold"] is None
    for a, b in zip(roc, roc[1:]):
        assert b["fpr"] >= a["fpr"] and b["tpr"] >= a["tpr"]
    P = sum(1 for r in rows if r[1] == 1)
    f1 = {r["threshold"]: r for r in metrics.f1_by_threshold(df).collect()}
    for t, r in f1.items():
        tp = sum(1 for _, l, s in rows if l == 1 and s >= t)
        fp = sum(1 for _, l, s in rows if l != 1 and s >= t)
        assert (r["tp"], r["fp"]) == (tp, fp)
        assert math.isclose(r["f1"], 0.0 if tp == 0 else 2 * tp / (tp + fp + P))
    best = metrics.best_threshold(df).first()
    top = max(f1.values(), key=lambda r: (r["f1"], r["threshold"]))
    assert best["threshold"] == top["threshold"]
    predicted = {i for i, _, s in rows if s > best["model_threshold"]}
    assert predicted == {i for i, _, s in rows if s >= best["threshold"]}


def test_ranges_do_not_change_counts(spark):
    df = spark.createDataFrame(scored_rows(300), "id long, label int, score double")
    one = {r["threshold"]: (r["tp"], r["fp"], r["point"])
           for r in metrics.cumulative_counts(df, ranges=1).collect()}
    many = {r["threshold"]: (r["tp"], r["fp"], r["point"])
            for r in metrics.cumulative_counts(df.repartition(7), ranges=16).collect()}
    assert one == many


def test_one_class_gives_nulls(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.4)], "id long, label int, score double")
    assert metrics.area_under_roc(df).first()["auc"] is None
    roc = metrics.roc_curve(df).collect()
    assert all(r["fpr"] is None for r in roc)


def test_multiclass_matches_evaluator(spark):
    rnd = random.Random(5)
    rows = [(i, float(rnd.choice([1, 2, 3])), float(rnd.choice([1, 2, 3, 4]))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, label double, prediction double")
    w = metrics.weighted_class_metrics(df).first()
    acc = metrics.accuracy(df).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert math.isclose(w["weighted_precision"], ev.setMetricName("weightedPrecision").evaluate(df))
    assert math.isclose(w["weighted_recall"], ev.setMetricName("weightedRecall").evaluate(df))
    assert math.isclose(w["f1"], ev.setMetricName("f1").evaluate(df))
    assert math.isclose(acc["accuracy"], ev.setMetricName("accuracy").evaluate(df))
    assert math.isclose(w["weighted_recall"], acc["accuracy"])


def test_regression_metrics(spark):
    rows = [(1, 3.0, 2.5), (2, -0.5, 0.0), (3, 2.0, 2.0), (4, 7.0, 8.0)]
    df = spark.createDataFrame(rows, "id long, label double, prediction double")
    r = metrics.regression_metrics(df).first()
    e = [l - p for _, l, p in rows]
    mean = sum(l for _, l, _ in rows) / 4
    assert math.isclose(r["rmse"], math.sqrt(sum(x * x for x in e) / 4))
    assert math.isclose(r["mae"], sum(abs(x) for x in e) / 4)
    assert math.isclose(r["r2"], 1 - sum(x * x for x in e) / sum((l - mean) ** 2 for _, l, _ in rows))
    same = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 3.0)], "id long, label double, prediction double")
    assert metrics.regression_metrics(same).first()["r2"] is None
    empty = spark.createDataFrame([], "id long, label double, prediction double")
    e0 = metrics.regression_metrics(empty).first()
    assert e0["n"] == 0 and e0["rmse"] is None and e0["r2"] is None
