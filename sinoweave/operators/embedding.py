"""Training of word vectors on lines of segmented text, as a model that Spark ML can apply, save and load.

Every line is trained on once. Tasks learn side by side on their own lines and their changes are averaged. That only
helps once the vectors have taken their directions, so one task learns alone from the first share of the text, and
each later round takes several times as much as the one before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.skipgram import BLOCK_ROWS, changes, learn, mean_change, new_model, numbered
from ..session import checked_collect, new_work_dir

TASK_BYTES = 8 << 20   # least text for another task
GROWTH = 4             # how many times the text of a round is that of the one before
SHARES = 1_000_000     # parts into which lines fall at random


def training_rounds(text_bytes: int, most_tasks: int) -> list[tuple[int, int, int]]:
    """(first part, end, tasks) of each round; together they take every part once."""
    rounds, done, take = [], 0, TASK_BYTES
    while done < SHARES:
        end = min(SHARES, done + max(1, take * SHARES // max(text_bytes, 1)))
        tasks = math.ceil((end - done) / SHARES * text_bytes / TASK_BYTES)
        rounds.append((done, end, max(1, min(tasks, most_tasks))))
        done, take = end, take * GROWTH
    return rounds


def fit_word_vectors(lines: DataFrame, vocabulary: DataFrame, settings: Word2Vec, text_bytes: int) -> Word2VecModel:
    """Skip-gram vectors for the words of ``vocabulary`` (``word, count``), learned from ``value`` of lines.

    Vector size, window, step size, seed and the largest number of tasks come from ``settings``. The model passes
    through Spark's driver after each round, so its size must suit one machine.
    """
    spark = lines.sparkSession
    sc = spark.sparkContext
    rows = checked_collect(vocabulary, what="embedding vocabulary")
    rows.sort(key=lambda r: (-r["count"], r["word"]))
    words = [r["word"] for r in rows]
    if not words:
        raise ValueError("no word is frequent enough to train on")
    size, seed = settings.getVectorSize(), settings.getSeed()
    window, step = settings.getWindowSize(), settings.getStepSize()
    model = new_model(len(words), size, seed)
    noise = np.cumsum([r["count"] for r in rows], dtype=float)
    noise /= noise[-1:]
    words_bc = sc.broadcast((words, noise))
    part = F.pmod(F.xxhash64("value"), F.lit(SHARES))
    for first, end, tasks in training_rounds(text_bytes, settings.getNumPartitions()):
        model_bc = sc.broadcast(model)

        def train(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, shares = words_bc.value
            before = model_bc.value
            after, rng = before.copy(), np.random.default_rng([seed, first])
            for numbers, line in numbered(texts, {w: i for i, w in enumerate(known)}):
                learn(after, numbers, line, shares, window, step, rng)
            yield from changes(before, after)

        learned = lines.where((part >= first) & (part < end)).repartition(tasks) \
            .mapInPandas(train, "block int, changed binary, total binary") \
            .groupBy("block").applyInPandas(mean_change, "block int, change binary")
        for row in learned.toLocalIterator():
            block = model[row["block"]:row["block"] + BLOCK_ROWS]
            block += np.frombuffer(row["change"], np.float32).reshape(block.shape)
        model_bc.unpersist()

    vectors_bc = sc.broadcast(model[:len(words), :size])

    def export(ids: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in ids:
            yield pd.DataFrame({"word": [words_bc.value[0][i] for i in batch["id"]],
                                "vector": list(vectors_bc.value[batch["id"]])})

    # The layout in which Spark ML saves the model.
    path = new_work_dir(spark, "trained-vectors")
    DefaultParamsWriter.saveMetadata(settings, path, spark, {"class": "org.apache.spark.ml.feature.Word2VecModel"})
    spark.range(len(words)).mapInPandas(export, "word string, vector array<float>").write.parquet(f"{path}/data")
    return Word2VecModel.load(path)
