"""Word segmentation by the cheapest path through all possible words.

Every word of the lexicon that stands in a text is an edge from its first to behind its last character, and so
is every single character. The cheapest path from start to end gives the words. White space separates pieces,
and runs of ASCII letters and digits are one token each.

This module is pickled by value, so executors need no copy of the package to run it.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle

from .segmenter import segment_batches

_STRETCH = re.compile(r"([A-Za-z0-9]+)|[^\x00-\x20A-Za-z0-9]+")


def build_costs(frequencies: Iterable[tuple[str, int]]) -> tuple[dict[str, int], frozenset, int]:
    """Cost of every word, all beginnings of words, and the cost of a character that the lexicon lacks.

    A word's cost is a thousand times the negative logarithm of its share of all occurrences, each word having
    one more than counted; words are given once, with their frequency.
    """
    counts = dict(frequencies)
    total = sum(counts.values()) + len(counts) or 1
    costs = {word: round(-1000 * math.log((n + 1) / total)) for word, n in counts.items()}
    beginnings = frozenset(word[:k] for word in counts for k in range(1, len(word)))
    return costs, beginnings, round(1000 * math.log(total))


def cut_cheapest(text: str | None, costs: dict[str, int], beginnings: frozenset, unknown: int) -> list[str]:
    """Tokens of text in order; None or blank text gives [].

    Of equally cheap cuts the one with fewest tokens counts, then the one with the longer token where they first differ.
    """
    out: list[str] = []
    for found in _STRETCH.finditer(text or ""):
        piece = found.group()
        if found.group(1):
            out.append(piece)
            continue
        n = len(piece)
        # From each place to the end: cost, number of tokens and where the first token ends.
        cost, count, step = [0] * (n + 1), [0] * (n + 1), [n] * (n + 1)
        for i in range(n - 1, -1, -1):
            j = i + 1
            word = piece[i]
            best, tokens, end = costs.get(word, unknown) + cost[j], count[j] + 1, j
            while word in beginnings and j < n:
                j += 1
                word = piece[i:j]
                if word in costs:
                    price = costs[word] + cost[j]
                    if price < best or price == best and count[j] + 1 <= tokens:
                        best, tokens, end = price, count[j] + 1, j
            cost[i], count[i], step[i] = best, tokens, end
        i = 0
        while i < n:
            out.append(piece[i:step[i]])
            i = step[i]
    return out


def join_cheapest(batches: Iterator[pd.Series], index_bc, stop_bc) -> Iterator[pd.Series]:
    """Tokens of each text without stop words, joined by single spaces."""
    return (part.map(" ".join) for part in segment_batches(batches, cut_cheapest, index_bc, stop_bc))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
