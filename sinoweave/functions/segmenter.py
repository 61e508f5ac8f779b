"""Greedy longest-match word segmentation for unspaced Chinese or mixed text.

The rule, applied to each white-space-separated piece from the left:
a maximal run of ASCII letters and digits is one token; otherwise the longest
lexicon word starting at that point; otherwise one code point. White space
(U+0000-U+0020) separates pieces and is never a token.

Many texts are cut at once, as one array of code points. Words form a tree that numpy walks down from all places of the
text side by side, so neither time nor memory goes into Python objects for single tokens. The module is pickled by
value, so executors need no copy of the package to run it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from .alphabet import code_points

_NEVER_TAKEN = re.compile(r"[A-Za-z0-9]|.*[\x00-\x20]", re.DOTALL)
_ALNUM = np.array([chr(c).isalnum() for c in range(128)] + [False])
_ROOT, _FREE = 0, -1
CHARACTERS_AT_ONCE = 50_000   # text that a task cuts at once, and at most one text more


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    """First place to look for each key in a table of ``size`` places, a power of two."""
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def word_tree(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """(branches, ends) of the tree of all beginnings of words, as a hash table with open places.

    A beginning is known by its place. ``branches`` holds there the place of the beginning one character shorter, and the
    last character; ``ends`` tells whether it is a word.
    """
    words = sorted(set(words) - {""})
    beginnings = sum(map(len, words))
    size = 1 << max(4, (2 * beginnings).bit_length())
    branches, ends = np.full(size, _FREE, np.int64), np.zeros(size, bool)
    branches[_ROOT] = -2    # taken, and equal to no key
    codes = [code_points(w).astype(np.int64) for w in words]
    places, left, depth = np.full(len(words), _ROOT, np.int64), np.arange(len(words)), 0
    while len(left):
        keys, which = np.unique(places[left] << 21 | np.array([codes[i][depth] for i in left]), return_inverse=True)
        found = _slots(keys, size)
        for i, (key, slot) in enumerate(zip(keys.tolist(), found.tolist())):
            while branches[slot] != _FREE:
                slot = (slot + 1) % size
            branches[slot], found[i] = key, slot
        places[left] = found[which]
        depth += 1
        whole = np.array([len(codes[i]) == depth for i in left])
        ends[places[left[whole]]] = True
        left = left[~whole]
    return branches, ends


def _longer(branches: np.ndarray, places: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Places of the beginnings that are one character longer; -1 where no word begins so."""
    keys = places << 21 | codes
    slots = _slots(keys, len(branches))
    held = branches[slots]
    open_ = np.flatnonzero((held != keys) & (held != _FREE))
    while len(open_):
        slots[open_] = (slots[open_] + 1) % len(branches)
        held[open_] = branches[slots[open_]]
        open_ = open_[(held[open_] != keys[open_]) & (held[open_] != _FREE)]
    return np.where(held == _FREE, -1, slots)


def build_index(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tree of the words of several characters, and which code points are ASCII letters or digits.

    Words that start with an ASCII letter or digit or contain white space are left out, since the rule never takes them.
    """
    return *word_tree(w for w in words if len(w) > 1 and not _NEVER_TAKEN.match(w)), _ALNUM


def _next_starts(codes: np.ndarray, branches: np.ndarray, ends: np.ndarray, alnum: np.ndarray) -> np.ndarray:
    """Where the token ends that would start at each place. The last code point is white space."""
    after = np.arange(1, len(codes) + 1)
    runs = alnum[np.minimum(codes, len(alnum) - 1)]
    edges = np.flatnonzero(np.diff(runs, prepend=False))
    after[runs] = np.repeat(edges[1::2], edges[1::2] - edges[::2])
    at, depth = np.flatnonzero(~runs & (codes > ord(" "))), 0
    places = np.full(len(at), _ROOT, np.int64)
    while len(at):
        places = _longer(branches, places, codes[at + depth])
        known = places >= 0
        at, places, depth = at[known], places[known], depth + 1
        after[at[ends[places]]] = at[ends[places]] + depth
    return after


def _token_starts(after: np.ndarray) -> np.ndarray:
    """Places of the tokens, going from the first place to where its token ends, and so on."""
    starts = np.ones(len(after) + 1, bool)
    # Where no earlier token could reach across, one starts for certain. The ways from there are short, and go side by side.
    starts[1:] = np.maximum.accumulate(after) <= np.arange(1, len(after) + 1)
    at = after[starts[:-1]]
    at = at[~starts[at]]
    while len(at):
        starts[at] = True
        at = after[at]
        at = at[~starts[at]]
    return np.flatnonzero(starts[:-1])


def _are_words(codes: np.ndarray, first: np.ndarray, after: np.ndarray, branches: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the tokens between ``first`` and ``after`` are words of the tree."""
    found = np.zeros(len(first), bool)
    left, depth = np.arange(len(first)), 0
    places = np.full(len(first), _ROOT, np.int64)
    while len(left):
        places = _longer(branches, places, codes[first[left] + depth])
        depth += 1
        whole = first[left] + depth == after[left]
        known = places >= 0
        found[left[known & whole]] = ends[places[known & whole]]
        left, places = left[known & ~whole], places[known & ~whole]
    return found


def segment_texts(texts: Iterable[str | None], index: tuple, stops: tuple | None = None) -> list[str]:
    """Tokens of each text, joined by single spaces; words of the tree ``stops`` are left out."""
    texts = [t or "" for t in texts]
    codes = code_points("\n".join([*texts, ""])).astype(np.int64)
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    after = _next_starts(codes, *index)
    first = _token_starts(after)
    between = np.zeros(len(codes), bool)
    between[text_ends] = True
    kept = codes[first] > ord(" ")
    if stops:
        words = np.flatnonzero(kept)
        kept[words[_are_words(codes, first[words], after[first[words]], *stops)]] = False
    kept |= between[first]
    characters = np.repeat(kept, np.diff(first, append=len(codes)))
    first = first[kept]
    spaces = np.zeros(len(codes), bool)
    spaces[first[1:]] = ~between[first[1:]] & ~between[first[:-1]]
    codes, spaces = codes[characters], spaces[characters]
    out = np.full(len(codes) + np.count_nonzero(spaces), ord(" "), np.uint32)
    out[np.arange(len(codes)) + np.cumsum(spaces)] = codes
    return out.tobytes().decode("utf-32-le").split("\n")[:-1]


def segment(text: str | None, *index: np.ndarray) -> list[str]:
    """Tokens of text in order; None or blank text gives []."""
    return [token for token in segment_texts([text], index)[0].split(" ") if token]


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Batches cut into parts of moderate length, as texts take many times their memory while they are cut."""
    for texts in batches:
        ends = texts.map(lambda t: len(t or "")).cumsum().to_numpy()
        for _, part in texts.groupby(ends // CHARACTERS_AT_ONCE):
            yield part


def segment_batches(batches: Iterator[pd.Series], split: Callable[..., list[str]], index_bc,
                    stop_bc) -> Iterator[pd.Series]:
    """Segment each text with ``split(text, *index)`` and drop stop words."""
    index = index_bc.value
    stops = stop_bc.value if stop_bc is not None else frozenset()
    for part in _parts(batches):
        yield part.map(lambda t: [w for w in split(t, *index) if w not in stops])


def join_batches(batches: Iterator[pd.Series], index_bc, stop_bc) -> Iterator[pd.Series]:
    """Tokens of each text without stop words, joined by single spaces, by the rule of this module."""
    index = index_bc.value
    stops = word_tree(stop_bc.value) if stop_bc is not None else None
    for part in _parts(batches):
        yield pd.Series(segment_texts(part, index, stops), part.index, dtype=object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
