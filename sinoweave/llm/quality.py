"""Quality classifier learned from trusted positives and unlabelled texts.

Known good documents are the positives; everything else is unlabelled, a mixture of good and bad. With
the share of good documents (the class prior) known, the loss on bad documents follows from the loss on
the unlabelled ones less that on the positives. That difference can't be negative in truth, so
training never lets it fall below zero (non-negative unbiased risk), which keeps the model from
memorising the positives.

A text is described by how kinds of characters follow each other, and by how repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import text_bytes, text_slices, with_columns

SAMPLE_ROWS = 5_000        # texts of each kind that training uses, about
MARKS = (b".,;:", b"!", b"?", b"'\"()-", b"|", b"#$%&*+/<=>@[\\]^_`{}~")


def _kinds() -> np.ndarray:
    """Kind of each byte: controls, space, line end, digit, lower, upper, non-ASCII, groups of marks."""
    kinds = np.zeros(256, np.uint16)
    kinds[32], kinds[10], kinds[48:58], kinds[97:123], kinds[65:91], kinds[128:] = 1, 2, 3, 4, 5, 6
    for i, marks in enumerate(MARKS):
        kinds[list(marks)] = 7 + i
    return kinds


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS * N_KINDS + 3


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: root shares of the pairs of kinds, log length, repeated words and lines."""
    data, offsets = text_bytes(texts)
    kinds = KINDS[data]
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for i, text in enumerate(texts.to_pylist()):
        own = kinds[offsets[i]:offsets[i + 1]]
        if len(own) > 1:
            pairs = np.bincount(own[:-1] * N_KINDS + own[1:], minlength=N_KINDS * N_KINDS)
            out[i, :-3] = np.sqrt(pairs / (len(own) - 1))
        words, lines = (text or "").split(), (text or "").split("\n")
        out[i, -3:] = (np.log1p(len(own)) / 10, 1 - len(set(words)) / max(len(words), 1),
                       1 - len(set(lines)) / len(lines))
    return out


class QualityModel:
    """Logistic model over scaled text features."""

    def __init__(self, weights: np.ndarray, bias: float, prior: float):
        self.weights, self.bias, self.prior = weights, bias, prior

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))

    @classmethod
    def fit(cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800,
            rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
        """Minimise the non-negative risk with Adam.

        Without positives or unlabelled texts, every text gets the prior as its probability.
        """
        weights = np.zeros(N_FEATURES + 1)
        weights[-1] = np.log(prior / (1 - prior))
        if not len(positive) or not len(unlabelled):
            return cls(weights[:-1], weights[-1], prior)
        scale = np.maximum(unlabelled.std(0), 0.01)
        centre = unlabelled.mean(0)
        p, u = ((np.hstack([(x - centre) / scale, np.ones((len(x), 1))])).astype(np.float32)
                for x in (positive, unlabelled))
        m, v = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            zp, zu = (np.clip(x @ weights, -30, 30) for x in (p, u))
            sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
            negative = np.log1p(np.exp(zu)).mean() - prior * np.log1p(np.exp(zp)).mean()
            bad = su @ u / len(u) - prior * (sp @ p) / len(p)
            good = -prior * ((1 - sp) @ p) / len(p)
            slope = (good + bad if negative >= 0 else -bad) + decay * np.append(weights[:-1], 0)
            m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
            weights -= rate * (1 - step / steps) * (m / (1 - 0.9 ** step)) \
                / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        own = weights[:-1] / scale
        return cls(own, float(weights[-1] - own @ centre), prior)


def _features_of(rows: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = [x.tobytes() for x in text_features(part["text"])]
                yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.binary())})

    found = rows.select("text").mapInArrow(run, "x binary").toPandas()["x"]
    return np.frombuffer(b"".join(sorted(found)), np.float32).reshape(-1, N_FEATURES)


def train_quality(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  prior: float | None = None) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` and ``ratings(doc_id, quality)``.

    Documents rated 1 are the trusted positives; documents without a rating are the unlabelled
    texts. Ratings of 0 serve only to estimate the prior where it isn't given: the share of 1 among
    all ratings, with one of each added. Each kind is drawn by a hash of id and text to about ``sample_rows``
    whole texts, whose features the driver holds; copies under other ids are drawn one by one, and a row that is
    repeated whole counts once. Rows with null ids or ratings are left out.
    """
    rated = ratings.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good, rows = rated.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count("*")).first()
    joined = docs.select("doc_id", "text").where("doc_id is not null").join(rated, "doc_id", "left")
    sizes = dict(docs.select("doc_id").join(rated, "doc_id", "left").groupBy("quality").count().collect())

    def drawn(of: int | None) -> np.ndarray:
        share = int(min(1.0, sample_rows / max(sizes.get(of, 0), 1)) * (1 << 30))
        return _features_of(joined.where(F.col("quality").eqNullSafe(F.lit(of)) & (
            F.pmod(F.xxhash64("doc_id", "text", F.lit("draw")), F.lit(1 << 30)) <= share))
            .select("doc_id", "text").distinct())

    return QualityModel.fit(drawn(1), drawn(None), prior or (good + 1) / (rows + 2))


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel,
                  text: str = "text") -> DataFrame:
    """Add ``score double``, the probability that the text is good, to every row.

    Null and empty texts are scored like any other, as texts without characters. A column of that name is replaced.
    """
    shared = spark.sparkContext.broadcast(model)
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != "score"),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text):
                scores = shared.value.probability(text_features(rows[text]))
                yield with_columns(rows, score=pa.array(scores.astype(np.float64)))

    return docs.mapInArrow(run, schema)
