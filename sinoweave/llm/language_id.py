"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts, up to ORDER bytes long. A byte seen in a context
costs the logarithm of its share there; one not seen costs an escape and is coded
by the next shorter context, without the bytes the longer one had (escape method C with exclusion).
Statistics are frozen after training, so the cost of each byte depends only on the bytes
before it, and the trees are laid out as tables: from context and byte to the next context, and
to the cost in each language. A text's language is the one that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import text_bytes, text_slices, with_columns

ORDER = 3                  # longest context, in bytes
SAMPLE_DOCS = 1_000        # training documents of each language, about
MIN_COUNT = 8              # rarer contexts are left to shorter ones
RAW_BITS = 8.0


def _folded() -> np.ndarray:
    """A-Z to a-z and digits to 0, so that neither case nor numbers tell languages apart."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[48:58] = 48
    return table


FOLDED = _folded()


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of ORDER + 1 bytes in a row, by language; texts start after line ends."""
    for batch in batches:
        for rows in text_slices(batch, "text"):
            langs = np.array(rows["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                data, offsets = text_bytes(rows["text"].filter(pa.array(langs == lang)))
                pad = np.zeros(len(data) + ORDER * (len(offsets) - 1), np.uint8) + 10
                pad[np.arange(len(data)) + ORDER * np.repeat(
                    np.arange(1, len(offsets)), np.diff(offsets))] = FOLDED[data]
                codes = np.zeros(max(0, len(pad) - ORDER), np.uint32)
                for i in range(ORDER + 1):
                    codes = codes << 8 | pad[i:len(pad) - ORDER + i]
                grams, counts = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(grams), pa.string()),
                    "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})


class LanguageModel:
    """Frozen context trees of several languages."""

    def __init__(self, langs: list[str], step: np.ndarray, bits: np.ndarray):
        self.langs, self.step, self.bits = langs, step, bits

    @classmethod
    def train(cls, docs: DataFrame, text: str = "text", lang: str = "lang",
              sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
        """Fit on a bounded sample of the rows that have a language and a text.

        About ``sample_docs`` whole documents of each language are drawn by a hash of their text. Counting
        runs in Spark; the driver receives counts, whose number the sample bounds.
        """
        known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")) \
            .where("lang is not null and text is not null")
        sizes = known.groupBy("lang").count()
        share = (F.lit(float(sample_docs)) / F.col("count") * (1 << 30)).cast("long")
        sample = known.join(F.broadcast(sizes), "lang") \
            .where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= share).select("lang", "text")
        counts = sample.mapInArrow(_gram_counts, "lang string, gram bigint, n bigint") \
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
        langs = sorted(counts["lang"].unique())
        return cls(langs, *_tables([
            (part["gram"].to_numpy(np.int64), part["n"].to_numpy(np.int64))
            for part in (counts[counts["lang"] == name] for name in langs)]))

    def score(self, data: np.ndarray) -> np.ndarray:
        """Bits that each byte costs in each language, one row per byte; a text starts as after a line end."""
        data = FOLDED[data]
        padded = np.concatenate([np.full(ORDER, 10, np.uint8), data])
        state = np.zeros(len(data), np.int32)
        for i in range(ORDER):
            state = self.step[state, padded[i:i + len(data)]]
        return self.bits[state, data]


def _tables(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Next context for (context, byte), and bits for (context, byte, language)."""
    numbers: dict[tuple[int, int], int] = {(0, 0): 0}
    levels = [np.zeros(1, np.int64)]
    for order in range(1, ORDER + 1):
        found = []
        for grams, n in counted:
            contexts, where = np.unique(grams >> 8 & (1 << 8 * order) - 1, return_inverse=True)
            found.append(contexts[np.bincount(where, n) >= MIN_COUNT])
        levels.append(np.unique(np.concatenate([*found, np.zeros(0, np.int64)])))
        for context in levels[-1].tolist():
            numbers[order, context] = len(numbers)
    size = len(numbers)
    step = np.zeros((size, 256), np.int32)
    bits = np.full((size, 256, len(counted)), RAW_BITS, np.float32)
    for (order, context), row in numbers.items():
        if order:
            step[row] = step[numbers[_shorter(numbers, order, context)]]
        if order < ORDER:
            for byte in range(256):
                longer = numbers.get((order + 1, context << 8 | byte))
                if longer is not None:
                    step[row, byte] = longer
    for k, (grams, n) in enumerate(counted):
        chance = np.full((size, 256), 1 / 256)
        for order, contexts in enumerate(levels):
            rows = np.array([numbers[order, c] for c in contexts.tolist()], np.int64)
            if not len(rows):
                continue
            own = grams >> 8 & (1 << 8 * order) - 1
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            there = contexts[at] == own
            seen = np.zeros((len(rows), 256))
            np.add.at(seen, (at[there], grams[there] & 255), n[there])
            if order:
                below = chance[[numbers[_shorter(numbers, order, c)] for c in contexts.tolist()]]
            else:
                below = np.full((1, 256), 1 / 256)
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            unseen = np.where(seen > 0, 0, below)
            escape = kinds / np.maximum(total + kinds, 1)
            coded = np.where(seen > 0, seen / np.maximum(total + kinds, 1),
                             escape * unseen / np.maximum(unseen.sum(1, keepdims=True), 1e-12))
            chance[rows] = np.where(total > 0, coded, below)
        bits[:, :, k] = -np.log2(np.maximum(chance, 1e-12))
    return step, bits


def _shorter(numbers: dict, order: int, context: int) -> tuple[int, int]:
    """The longest kept context that ends this one."""
    while order:
        order -= 1
        context &= (1 << 8 * order) - 1
        if (order, context) in numbers:
            return order, context
    return 0, 0


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel,
             text: str = "text") -> DataFrame:
    """Add ``lang_pred string, score double, byte_bits double`` to every row.

    ``score`` is the probability of the language given the code lengths, all languages being equally
    likely beforehand; ``byte_bits`` is the mean cost of a byte in that language (8 is no better than no model).
    A text that is null or has no letter, and any text if the model has no language, gets ``und`` with score 0.
    Ties go to the first name. Columns of these names are replaced.
    """
    shared = spark.sparkContext.broadcast((model.langs, model.step, model.bits.astype(np.float16)))
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "byte_bits": T.DoubleType()}
    schema = T.StructType([*(f for f in docs.schema.fields if f.name not in added),
                           *(T.StructField(k, v) for k, v in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, step, bits = shared.value
        frozen = LanguageModel(langs, step, bits)
        for batch in batches:
            for rows in text_slices(batch, text):
                known = np.array([any(map(str.isalpha, t or "")) for t in rows[text].to_pylist()], bool)
                data, offsets = text_bytes(rows[text])
                cost = np.zeros((len(known), len(langs)))
                for i in np.flatnonzero(known) if langs else ():
                    for start in range(offsets[i], offsets[i + 1], 1 << 20):
                        back = min(ORDER, start - offsets[i])
                        part = frozen.score(data[start - back:min(start + (1 << 20), offsets[i + 1])])
                        cost[i] += part[back:].sum(0, dtype=np.float64)
                known &= bool(langs)
                names, scores, spent = ["und"] * len(known), np.zeros(len(known)), np.zeros(len(known))
                if langs:
                    best = cost.argmin(1)
                    names = [langs[b] if k else "und" for b, k in zip(best, known, strict=True)]
                    least = cost.min(1)
                    odds = np.exp2(np.maximum(least[:, None] - cost, -1000)).sum(1)
                    scores = np.where(known, 1 / odds, 0.0)
                    spent = np.where(known, least / np.maximum(np.diff(offsets), 1), 0.0)
                yield with_columns(rows, lang_pred=pa.array(names, pa.string()),
                                   score=pa.array(scores), byte_bits=pa.array(spent))

    return docs.mapInArrow(run, schema)
