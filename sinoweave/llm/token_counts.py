"""Token counts of whole texts with bounded memory, for a tokenizer file.

Texts longer than a window are encoded in overlapping windows. Inside an overlap, the two
encodings are spliced at a character where both begin a token and which follows white
space: there the tokenizer starts afresh, so the tokens before are final in the left window
and those after it are right in the right one. If an overlap has no such character (a very long word), it is
widened, and the window itself grows if need be.

The tokenizer must drop white space and treat the words between it alone, as vocabularies with word-end marks do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .batches import text_slices, with_columns

WINDOW_CHARS = 32_768
OVERLAP_CHARS = 256
KEPT_WORDS = 200_000      # words whose token starts a task remembers
PLAIN_WORD = re.compile("[a-z]+")


class _Words(dict):
    """Starts of each word's tokens (characters, 32 bits each), encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        tokenizer.no_truncation()
        tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if PLAIN_WORD.fullmatch(word):  # needs no normalising or splitting
            offsets = [token.offsets for token in self.model.tokenize(word)]
        else:
            offsets = self.tokenizer.encode(word, add_special_tokens=False).offsets if word else []
        self[word] = out = np.array([start for start, _ in offsets], np.uint32).tobytes()
        return out

    def starts(self, text: str) -> np.ndarray:
        """The character at which each token of the text begins."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self.__getitem__, words))
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.uint32) \
            + np.repeat(np.cumsum(lengths) - lengths, counts)

    def count(self, text: str) -> int:
        return sum(map(len, map(self.__getitem__, text.replace("\n", " ").split(" ")))) // 4


def _splice_point(text: str, left: np.ndarray, right: np.ndarray, start: int) -> int | None:
    """First character after start where both encodings begin a token after white space."""
    for at in np.intersect1d(left, right):
        if at > start and text[at - 1] in " \n":
            return int(at)
    return None


def count_long(text: str, words: _Words, window: int = WINDOW_CHARS,
               overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of a text, encoded window by window."""
    total, start, end = 0, 0, min(window, len(text))
    starts = words.starts(text[:end])
    while end < len(text):
        wide, at = overlap, None
        while at is None and end - wide > start:
            begin, stop = end - wide, min(end - wide + window, len(text))
            following = words.starts(text[begin:stop]) + begin if stop > end else None
            at = following is not None and _splice_point(
                text, starts[starts >= begin], following[following < end], begin) or None
            wide *= 2
        if at is None:
            end = min(start + 2 * (end - start), len(text))
            starts = words.starts(text[start:end]) + start
            continue
        total += int(np.searchsorted(starts, at))
        starts, start, end = following[following >= at], at, stop
    return total + len(starts)


_LOADED: dict[int, _Words] = {}


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None,
                 text: str = "text", window: int = WINDOW_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``n_tokens bigint`` to every row: the tokens of its whole text, 0 if null or empty.

    ``tokenizer`` is the path of a tokenizers JSON file (default: ``word_bpe_49k.json`` in the folder
    TOKENIZER_DIR). Counts are those of one call on the whole text, without begin or
    end tokens. A column of that name is replaced.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != "n_tokens"),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(spec.value)
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = _Words(Tokenizer.from_str(spec.value))
        words = _LOADED[key]
        for batch in batches:
            for rows in text_slices(batch, text):
                counts = [0 if not t else words.count(t) if len(t) <= window
                          else count_long(t, words, window, overlap) for t in rows[text].to_pylist()]
                yield with_columns(rows, n_tokens=pa.array(counts, pa.int64()))

    return docs.mapInArrow(run, schema)
