"""Text in a small alphabet, for search automata.

An automaton looks through the branches of a state one after another, and thousands of different characters can start
a Chinese word. With two symbols for each character, no state has more than a few hundred branches.

This module is pickled by value, so executors need no copy of the package to run it.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

SYMBOLS = 2   # for each character


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def spread(codes: np.ndarray) -> str:
    """Two symbols for each code point: one above 255 for its upper bits, and one up to 255 for the others.

    So a text holds a term, spread alike, at twice the places where it held it before, and nowhere else.
    """
    out = np.empty((len(codes), SYMBOLS), np.uint16)
    out[:, 0] = (codes >> 8) + 256
    out[:, 1] = codes & 255
    return out.tobytes().decode("utf-16-le")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
