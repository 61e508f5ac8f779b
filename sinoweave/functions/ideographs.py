"""Short runs of ideographs as numbers, which are counted and compared faster than strings.

An ideograph (U+4E00-U+9FFF) is a number from 1 in 15 bits, and a word of up to four is its characters' numbers
side by side. The module depends on numpy, pandas and pyarrow only and is pickled by value, so executors need no
copy of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

BITS = 15
FIRST, LAST = 0x4E00, 0x9FFF
LONGEST = 4
PLACES_AT_ONCE = 1 << 20   # places in the text whose words a task holds


def words_in(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``size, words, before, after``: all words of one size in a piece of the texts, with the characters beside them.

    Neighbours that are no ideographs are 0, as are those beyond a text's ends.
    """
    text = "\n".join(t or "" for t in texts.to_pylist())
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    chars = np.zeros(1 + len(points) + LONGEST, np.int64)
    chars[1:len(points) + 1] = np.where((points >= FIRST) & (points <= LAST), points - FIRST + 1, 0)
    for start in range(1, len(points) + 1, PLACES_AT_ONCE):
        end = min(start + PLACES_AT_ONCE, len(points) + 1)
        words, whole = np.zeros(end - start, np.int64), np.ones(end - start, bool)
        for size in range(1, LONGEST + 1):
            last = chars[start + size - 1:end + size - 1]
            words = words << BITS | last
            whole &= last > 0
            yield size, words[whole], chars[start - 1:end - 1][whole], chars[start + size:end + size][whole]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n`` of the texts in the first column, counted by pieces. The word 0 counts all ideographs."""
    for batch in batches:
        for size, words, _, _ in words_in(batch.column(0)):
            if size == 1:
                yield pa.RecordBatch.from_pydict({"word": np.zeros(1, np.int64), "n": np.array([len(words)])})
            found, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": found, "n": n})


def count_neighbours(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``word, side, neighbour, n`` of the wanted words, which are sorted, counted by pieces. Side 0 is before the word."""
    for batch in batches if len(wanted) else ():
        for _, words, *sides in words_in(batch.column(0)):
            place = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
            held = wanted[place] == words
            for side, beside in enumerate(sides):
                both, n = np.unique(place[held] << BITS | beside[held], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "word": wanted[both >> BITS], "side": np.full(len(both), side, np.int32),
                    "neighbour": (both & (1 << BITS) - 1).astype(np.int32), "n": n})


def spell(words: pd.Series) -> pd.Series:
    """The words as strings."""
    shifts = range(BITS * (LONGEST - 1), -1, -BITS)
    return words.map(lambda w: "".join(chr((w >> s & (1 << BITS) - 1) + FIRST - 1) for s in shifts if w >> s)).astype(object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
