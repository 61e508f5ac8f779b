"""Training of word vectors: one step against plain loops, and rounds that take every line once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import Word2Vec

from sinoweave.functions.skipgram import NOISE_WORDS, changes, learn, mean_change
from sinoweave.operators.embedding import SHARES, TASK_BYTES, fit_word_vectors, training_rounds
from sinoweave.plans import embeddings


def step_plainly(model, words, lines, noise, window, step, rng):
    half, size = len(model) // 2, model.shape[1] - 1
    foretell, foretold = model[:half, :size].astype(float), model[half:, :size].astype(float)
    drawn = np.searchsorted(noise, rng.random(NOISE_WORDS))
    total = np.zeros((len(model), size))

    def pair(a, b, right, weight):
        g = weight * (right - 1 / (1 + math.exp(-foretell[a] @ foretold[b])))
        total[a] += g * foretold[b]
        total[half + b] += g * foretell[a]

    for i, a in enumerate(words):
        for j in range(max(0, i - window), min(len(words), i + window + 1)):
            if i != j and lines[i] == lines[j]:
                weight = (window + 1 - abs(i - j)) / window
                pair(a, words[j], 1, weight)
                for b in drawn:
                    pair(a, b, 0, weight / NOISE_WORDS)
    squares = model[:, -1] + (total ** 2).mean(1)
    return np.column_stack([model[:, :-1] + step * total / np.sqrt(np.maximum(squares, 1e-30))[:, None], squares])


def test_a_step_equals_plain_loops():
    rng = np.random.default_rng(3)
    for count, window in ((1, 5), (7, 5), (83, 5), (40, 2)):
        model = rng.normal(size=(24, 5)).astype(np.float32)
        model[:, -1] = 1
        words, lines = rng.integers(0, 12, count), np.sort(rng.integers(0, 4, count))
        noise = np.arange(1, 13) / 12
        expected = step_plainly(model, words, lines, noise, window, 0.025, np.random.default_rng(5))
        learn(model, words, lines, noise, window, 0.025, np.random.default_rng(5))
        assert np.allclose(model, expected, rtol=1e-3, atol=1e-5)


def test_changes_are_averaged_over_the_tasks_that_made_them():
    before = np.zeros((3, 2), np.float32)
    one, two = np.array([[2, 1], [4, 1], [0, 0]], np.float32), np.array([[4, 3], [0, 0], [0, 0]], np.float32)
    merged = mean_change(pd.concat([*changes(before, one), *changes(before, two)]))
    assert np.frombuffer(merged["change"][0], np.float32).reshape(3, 2).tolist() == [[3, 2], [4, 1], [0, 0]]


def test_rounds_take_every_part_once_and_few_tasks_for_little_text():
    for text_bytes in (0, 1, TASK_BYTES, 9 * TASK_BYTES, 1000 * TASK_BYTES, 10 ** 12):
        rounds = training_rounds(text_bytes, 12)
        assert [r[0] for r in rounds] == [0, *[r[1] for r in rounds[:-1]]] and rounds[-1][1] == SHARES
        assert rounds[0][2] == 1 and all(1 <= r[2] <= 12 for r in rounds) and len(rounds) < 20


def test_words_of_one_subject_come_close(spark):
    """Several rounds and tasks, as for a large corpus."""
    rng = np.random.default_rng(1)
    lines = [" ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 20, 30)) for i in range(2000)]
    text = spark.createDataFrame([(line,) for line in [*lines, "", "unknown"]], "value string")
    counts = spark.createDataFrame([(f"{s}{w}", 1500) for s in "ab" for w in range(20)], "word string, count long")
    settings = Word2Vec(vectorSize=10, stepSize=0.025, seed=42, numPartitions=3, inputCol="tokens", outputCol="vector")
    model = fit_word_vectors(text, counts, settings, 9 * TASK_BYTES)
    vectors = {r["word"]: r["vector"].toArray() for r in model.getVectors().collect()}
    assert len(vectors) == 40
    unit = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    same = np.mean([unit[f"a{i}"] @ unit[f"a{j}"] for i in range(20) for j in range(i)])
    other = np.mean([unit[f"a{i}"] @ unit[f"b{j}"] for i in range(20) for j in range(20)])
    assert same > 0.8 and other < 0.2
    with pytest.raises(ValueError, match="frequent enough"):
        fit_word_vectors(text, counts.limit(0), settings, 1)


def test_models_of_one_corpus_share_its_word_counts(spark, sf0001, monkeypatch):
    listed, counted = [], embeddings.vocabulary
    monkeypatch.setattr(embeddings, "vocabulary", lambda *args: listed.append(args) or counted(*args))
    monkeypatch.setattr("sinoweave.session._MEMO", {})
    words = [embeddings.word2vec_model(spark, sf0001, embeddings.EmbeddingSettings(vector_size=2, min_count=n))[0]
             .getVectors().count() for n in (0, 3)]
    assert len(listed) == 1 and words[0] > words[1] > 0
