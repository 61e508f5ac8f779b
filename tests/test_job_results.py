"""Results of whole jobs, worked out again in plain Python from the tables or from the reported model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from sinoweave.plans import clustering, corpus, dictionary, embeddings, evaluation, models, profiles
from sinoweave.tables import read_table


def _dense(spark, folder, dataset, width):
    """(labels, feature matrix, ids) of the valid samples, in order of their ids."""
    rows = evaluation.read_samples(spark, folder, dataset).orderBy("sample_id").collect()
    matrix = np.zeros((len(rows), width))
    for row, sample in zip(matrix, rows):
        row[sample["indices"]] = sample["values"]
    return np.array([r["label"] for r in rows]), matrix, [r["sample_id"] for r in rows]


def test_tags_follow_priority_frequency_and_name(spark, sf001):
    best = {}
    for r in read_table(spark, sf001, "lexicon").where("tag is not null and word is not null").collect():
        rank = (-r["priority"], -(r["freq"] if r["freq"] is not None else -1), r["tag"])
        word = r["word"].strip()
        best[word] = min(best.get(word, rank), rank)
    tagged = corpus.term_tagging(spark, sf001).collect()
    assert len({r["tag"] for r in tagged}) > 3
    assert all(r["tag"] == best.get(r["word"], (None,))[-1] for r in tagged)
    places = defaultdict(list)
    for r in tagged:
        places[r["doc_id"]].append(r["pos"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_vocabulary_and_written_text_follow_the_tokens(spark, sf001):
    docs = corpus.corpus_segment(spark, sf001).collect()
    counts = Counter(t for r in docs for t in r["tokens"])
    found = {r["word"]: r["count"] for r in embeddings.word2vec_vocabulary(spark, sf001).collect()}
    assert found == {w: n for w, n in counts.items() if n >= 5}
    lines = Counter(r["value"] for r in spark.read.text(corpus.segmented_corpus(spark, sf001)[1]).collect())
    assert +lines == Counter(" ".join(r["tokens"]) for r in docs)


def test_synonyms_and_exported_vectors(spark, sf001):
    vectors = {r["word"]: np.array(r["vector"]) for r in embeddings.word_vectors(spark, sf001).collect()}
    word = embeddings.default_query_word(spark, sf001)
    own = vectors[word] / np.linalg.norm(vectors[word])
    near = sorted(((-(v @ own) / np.linalg.norm(v), w) for w, v in vectors.items() if w != word))[:40]
    found = embeddings.word2vec_synonyms(spark, sf001).orderBy("rank").collect()
    assert np.allclose([r["similarity"] for r in found], [-s for s, _ in near], atol=1e-9)
    assert len({r["word"] for r in found} & {w for _, w in near}) >= len(near) - 1
    written = spark.read.text(embeddings.word2vec_model(spark, sf001)[2]).collect()
    parsed = dict(r["value"].rsplit(":", 1) for r in written)
    assert parsed.keys() == vectors.keys()
    assert all(np.allclose(np.array(parsed[w].split(), float), v) for w, v in vectors.items())


def test_indexers(spark, sf001):
    labels = evaluation.read_samples(spark, sf001, "grade").select("label").collect()
    order = sorted(Counter(r["label"] for r in labels).items(), key=lambda x: (-x[1], str(x[0])))
    assert {(r["label"], r["label_index"], r["n"]) for r in models.index_labels(spark, sf001).collect()} == {
        (label, float(i), n) for i, (label, n) in enumerate(order)}
    rows = evaluation.read_samples(spark, sf001, "spam").collect()
    _, matrix, _ = _dense(spark, sf001, "spam", 1 + max(max(r["indices"], default=-1) for r in rows))
    expected = set()
    for feature, column in enumerate(matrix.T):
        values = sorted(set(column), key=lambda v: (v != 0, v))
        if len(values) <= 4:
            expected |= {(feature, v, i) for i, v in enumerate(values)}
    assert {tuple(r) for r in models.index_features(spark, sf001).collect()} == expected


def test_linear_fit_is_optimal_and_predicts_by_its_coefficients(spark, sf001):
    report = models.linear_regression_report(spark, sf001).first()
    weights = np.array(report["coefficients"])
    label, x, ids = _dense(spark, sf001, "regress", len(weights))
    expected = x @ weights + report["intercept"]
    found = {r["sample_id"]: r["prediction"] for r in models.linear_predict(spark, sf001).collect()}
    assert np.allclose([found[i] for i in ids], expected, rtol=1e-9)
    assert math.isclose(report["rmse"], math.sqrt(((label - expected) ** 2).mean()), rel_tol=1e-9)
    # At the minimum, the slope of the squared error balances that of the penalty, feature by feature.
    spread, penalty, mixing = label.std(), 0.1 / label.std(), 0.5
    slope = ((x - x.mean(0)) / x.std(0)).T @ (label - expected) / len(label) / spread
    scaled = weights * x.std(0) / spread
    used = weights != 0
    assert used.any()
    assert np.allclose(slope[used], penalty * (mixing * np.sign(scaled) + (1 - mixing) * scaled)[used], atol=1e-3)
    assert (np.abs(slope[~used]) <= penalty * mixing + 1e-3).all()


def test_logistic_fit_history_and_predictions(spark, sf001):
    fit = models.logistic_fit(spark, sf001).first()
    weights = np.array(fit["coefficients"])
    label, x, ids = _dense(spark, sf001, "spam", len(weights))
    chance = 1 / (1 + np.exp(-(x @ weights + fit["intercept"])))
    found = {r["sample_id"]: r for r in models.logistic_predict(spark, sf001).collect()}
    assert np.allclose([found[i]["probability"] for i in ids], chance, rtol=1e-9)
    assert all(r["prediction"] == float(r["probability"] > 0.5) for r in found.values())
    history = [r["objective"] for r in models.training_history(spark, sf001).orderBy("iteration").collect()]
    share = label.mean()
    assert math.isclose(history[0], -share * math.log(share) - (1 - share) * math.log(1 - share), rel_tol=1e-6)
    assert 1 <= len(history) <= 11 and all(b <= a for a, b in zip(history, history[1:]))


def test_tree_report_agrees_with_the_saved_forest(spark, sf001):
    for fit in (models.random_forest_fit, models.gbt_fit):
        shares = [r["importance"] for r in fit(spark, sf001).collect()]
        assert min(shares) >= 0 and math.isclose(sum(shares), 1)
    report = {r["model"]: r for r in models.tree_classifiers_report(spark, sf001).collect()}
    assert report.keys() == {"tree", "forest", "boosted"}
    split = {r["sample_id"]: r["split"] for r in models.train_test_split(spark, sf001).collect()}
    label = {r["sample_id"]: r["label"] for r in evaluation.read_samples(spark, sf001, "spam").collect()}
    right = [r["predicted_label"] == label[r["sample_id"]] for r in models.saved_model_score(spark, sf001).collect()
             if split[r["sample_id"]] == "test"]
    assert report["forest"]["test_rows"] == len(right)
    assert math.isclose(report["forest"]["accuracy"], sum(right) / len(right))


def test_topic_parameters_give_the_topics(spark, sf001):
    weights = defaultdict(dict)
    for r in clustering.lda_parameters(spark, sf001).collect():
        assert r["weight"] > 0 and r["doc_prior"] > 0 and math.isclose(r["topic_prior"], 0.1)
        weights[r["topic"]][r["term"]] = r["weight"]
    assert len(weights) == 10 and len({len(w) for w in weights.values()}) == 1
    for topic in clustering.lda_topic_model(spark, sf001).collect():
        own = weights[topic["topic"]]
        heaviest = sorted(own.values(), reverse=True)[:len(topic["term_weights"])]
        assert np.allclose(topic["term_weights"], np.array(heaviest) / sum(own.values()), rtol=1e-6)


def test_channels_are_predicted_for_held_out_documents_only(spark, sf001):
    rows = embeddings.channel_classifier(spark, sf001).collect()
    channels = {r["channel"] for r in rows}
    assert {r["split"] for r in rows} == {"train", "test"}
    assert all((r["predicted"] in channels) if r["split"] == "test" else r["predicted"] is None for r in rows)


def test_term_categories_and_estimates(spark, sf001):
    holding = defaultdict(set)
    for r in dictionary.dict_normalize_terms(spark, sf001).collect():
        holding[r["term"]].add(r["category"])
    tokens = Counter(t for r in corpus.corpus_segment(spark, sf001).collect() for t in r["tokens"])
    found = {r["token"]: (r["occurrences"], r["categories"])
             for r in dictionary.corpus_term_categories(spark, sf001).collect()}
    assert found == {t: (n, sorted(holding[t.lower()])) for t, n in tokens.items() if t.lower() in holding}
    exact = Counter(c for categories in holding.values() for c in categories)
    for r in dictionary.category_distinct_terms_approx(spark, sf001).collect():
        assert abs(r["approx_terms"] - exact[r["category"]]) <= max(1, 0.05 * exact[r["category"]])


def test_profile_query_in_columns_equals_sql(spark, sf001):
    a, b = profiles.profile_udf_query(spark, sf001), profiles.profile_udf_columns(spark, sf001)
    assert a.schema == b.schema and a.count() > 0
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_embedding_settings_train_other_models(spark, sf0001):
    rows = {(r["vector_size"], r["min_count"]): r for r in embeddings.word2vec_tuning(spark, sf0001).collect()}
    assert rows.keys() == {(3, 0), (3, 5), (50, 0), (50, 5)} and sum(r["chosen"] for r in rows.values()) == 1
    assert rows[3, 0]["words"] == rows[50, 0]["words"] > rows[3, 5]["words"] == rows[50, 5]["words"]
    assert all(0 <= r["accuracy"] <= 1 for r in rows.values())
    few = embeddings.word2vec_model(spark, sf0001, embeddings.EmbeddingSettings(partitions=1))[0]
    assert few is not embeddings.word2vec_model(spark, sf0001)[0]
