"""Contributions of features to tree scores, against all orders in which features can become known."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np

from sinoweave.operators.shapley import Ensemble
from sinoweave.plans import models


def node(samples, value=0.0, feature=-1, threshold=None, categories=None, left=-1, right=-1):
    return {"samples": samples, "value": value, "feature": feature, "threshold": threshold, "categories": categories,
            "left": left, "right": right}


# Feature 0 is asked twice on one path, feature 2 by category, and feature 3 never.
TREES = [{0: node(20, feature=0, threshold=0.5, left=1, right=4), 1: node(12, feature=1, threshold=2.0, left=2, right=3),
          2: node(5, 1.0), 3: node(7, -2.0), 4: node(8, feature=0, threshold=0.8, left=5, right=6), 5: node(2, 3.0),
          6: node(6, feature=2, categories=[0.0, 2.0], left=7, right=8), 7: node(1, 4.0), 8: node(5, -1.0)},
         {0: node(20, 0.25)}]
WEIGHTS = [0.5, 2.0]


def expected_score(row, known, tree, number=0):
    n = tree[number]
    if n["left"] < 0:
        return n["value"]
    if n["feature"] in known:
        x = row[n["feature"]]
        goes_left = x in n["categories"] if n["categories"] is not None else x <= n["threshold"]
        return expected_score(row, known, tree, n["left"] if goes_left else n["right"])
    return sum(tree[c]["samples"] / n["samples"] * expected_score(row, known, tree, c) for c in (n["left"], n["right"]))


def test_contributions_equal_the_mean_over_all_orders():
    rows = np.array([[a, b, c, 9.0] for a in (0.1, 0.7, 0.9) for b in (1.0, 3.0) for c in (0.0, 1.0, 2.0)])
    ensemble = Ensemble(TREES, WEIGHTS)
    scores, found = ensemble.explain(rows)

    def total(row, known):
        return sum(w * expected_score(row, known, t) for w, t in zip(WEIGHTS, TREES))

    orders = list(permutations(range(4)))
    for row, score, contributions in zip(rows, scores, found):
        mean = np.zeros(4)
        for order in orders:
            for i, f in enumerate(order):
                mean[f] += (total(row, order[:i + 1]) - total(row, order[:i])) / len(orders)
        assert np.allclose(contributions, mean) and contributions[3] == 0
        assert math.isclose(score, total(row, range(4))) and math.isclose(ensemble.base, total(row, ()))


def test_contributions_add_up_to_the_saved_model_score(spark, sf0001):
    fitted, path = models.tree_models(spark, sf0001)[0]["boosted"]
    predicted = {r["sample_id"]: (r["prediction"], r["probability"][1]) for r in
                 fitted.transform(models.samples(spark, sf0001, "spam", 300)).collect()}
    rows = models.tree_explain_scores(spark, sf0001, path).collect()
    assert len(rows) == len(predicted) and len({r["base"] for r in rows}) == 1
    for r in rows:
        label, probability = predicted[r["sample_id"]]
        assert len(r["contributions"]) == 300
        assert abs(r["base"] + sum(r["contributions"]) - r["score"]) < 1e-6
        assert (r["score"] > 0) == (label == 1)
        assert math.isclose(probability, 1 / (1 + math.exp(-2 * r["score"])), rel_tol=1e-9)
