"""Skip-gram word vectors with negative sampling, learned from thousands of words at a time with numpy.

A word foretells each word up to ``window`` places away in its line, and the nearer ones count more. Every such pair
stands against one drawn at random, and all words of a batch share the words drawn. Each row's steps shrink with the
gradients that it has seen, so rare words learn as fast as frequent ones.

A model is one array. Its first half has a row per word as the one that foretells, its second half as the one
foretold, and its last column sums the squared gradients of each row.

This module is pickled by value, so executors need no copy of the package to run it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

BATCH_WORDS = 2_000       # words whose gradients make one step
NOISE_WORDS = 64          # words drawn at random for a batch
WORDS_AT_ONCE = 100_000   # words that a task holds as numbers, and at most one line more
BLOCK_ROWS = 2_000        # rows of a model that travel together


def new_model(words: int, size: int, seed: int) -> np.ndarray:
    model = np.zeros((2 * words, size + 1), np.float32)
    model[:words, :size] = (np.random.default_rng(seed).random((words, size), np.float32) - 0.5) / size
    return model


def learn(model: np.ndarray, words: np.ndarray, lines: np.ndarray, noise: np.ndarray, window: int, step: float,
          rng: np.random.Generator) -> None:
    """Train the model in place on words, given by number, with the line of each.

    ``noise`` is the running share of each word in the corpus.
    """
    half, size = len(model) // 2, model.shape[1] - 1
    # Runs of words are compared with all words around them at once; weights pick the pairs within the window.
    run, wide = 4 * window, 6 * window
    apart = np.abs(np.arange(wide) - window - np.arange(run)[:, None])
    weights = np.where((apart > 0) & (apart <= window), (window + 1 - apart) / window, 0).astype(np.float32)
    fill = -len(words) % run + window
    words = np.pad(words, (window, fill))
    lines = np.concatenate([-1 - np.arange(window), lines, -1 - window - np.arange(fill)])   # each a line of its own
    for start in range(0, len(words) - 2 * window, BATCH_WORDS // run * run or run):
        around = slice(start, start + (BATCH_WORDS // run * run or run) + 2 * window)
        context, line = words[around], lines[around]
        centre = context[window:-window]
        x, y = model[centre, :size].reshape(-1, run, size), model[half + context, :size]
        near = sliding_window_view(y, wide, axis=0)[::run]
        pairs = weights * (line[window:-window].reshape(-1, run, 1) == sliding_window_view(line, wide)[::run, None])
        pull = pairs / (1 + np.exp(x @ near))
        drawn = np.searchsorted(noise, rng.random(NOISE_WORDS))
        z, flat = model[half + drawn, :size], x.reshape(-1, size)
        push = pairs.sum(2).reshape(-1, 1) / NOISE_WORDS / (1 + np.exp(-(flat @ z.T)))
        to_x = (pull @ near.transpose(0, 2, 1)).reshape(-1, size) - push @ z
        from_x = pull.transpose(0, 2, 1) @ x
        to_y = np.zeros((len(x) + 1, run, size), np.float32)
        to_y[:-1] = from_x[:, :run]
        to_y[1:, :2 * window] += from_x[:, run:]
        _climb(model, np.concatenate([centre, half + context, half + drawn]),
               np.concatenate([to_x, to_y.reshape(-1, size)[:len(context)], -(push.T @ flat)]), step)


def _climb(model: np.ndarray, rows: np.ndarray, gradients: np.ndarray, step: float) -> None:
    """Move each row once, by the sum of its gradients."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    rows, total = rows[first], np.add.reduceat(gradients[order], first, axis=0)
    squares = model[rows, -1] + np.einsum("ij,ij->i", total, total) / total.shape[1]
    model[rows, :-1] += total * (step / np.sqrt(np.maximum(squares, 1e-30)))[:, None]
    model[rows, -1] = squares


def numbered(texts: Iterator[pd.DataFrame], numbers: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers of words, their lines) of whole lines of text; unknown words are dropped."""
    held, count = [], 0
    for part in texts:
        for line in part["value"]:
            found = np.fromiter(map(numbers.get, line.split(" "), repeat(-1)), np.int64)
            held.append(found[found >= 0])
            count += len(held[-1])
            if count >= WORDS_AT_ONCE:
                yield np.concatenate(held), np.repeat(np.arange(len(held)), list(map(len, held)))
                held, count = [], 0
    if count:
        yield np.concatenate(held), np.repeat(np.arange(len(held)), list(map(len, held)))


def changes(before: np.ndarray, after: np.ndarray) -> Iterator[pd.DataFrame]:
    """``block, changed, total``: by how much the rows of each block changed, and which did."""
    for start in range(0, len(before), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        changed = after[block, -1] != before[block, -1]
        if changed.any():
            yield pd.DataFrame({"block": [start], "changed": [changed.astype(np.int32).tobytes()],
                                "total": [(after[block] - before[block]).tobytes()]})


def mean_change(parts: pd.DataFrame) -> pd.DataFrame:
    """``block, change``: each row's mean change over the tasks that changed it."""
    tasks = sum(np.frombuffer(c, np.int32) for c in parts["changed"])
    total = sum(np.frombuffer(t, np.float32).reshape(len(tasks), -1) for t in parts["total"])
    return pd.DataFrame({"block": parts["block"][:1], "change": [(total / np.maximum(tasks, 1)[:, None])
                                                                 .astype(np.float32).tobytes()]})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
