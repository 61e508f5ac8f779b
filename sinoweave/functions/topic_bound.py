"""The variational lower bound on the likelihood of word counts under a topic model (Hoffman and others, 2010).

The bound is a sum over documents plus a part that depends on the topics alone. The module depends on numpy and
pandas only and is pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

WORDS_AT_ONCE = 50_000


def log_gamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(x)


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of log_gamma for positive numbers."""
    below = np.zeros_like(x)
    for _ in range(8):  # the series needs arguments of 8 or more
        below += 1 / x
        x = x + 1
    y = 1 / x ** 2
    return np.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y * (1 / 240 - y / 132)))) - below


def topics_bound(weights: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """The expected logarithm of each word's share in each topic, and the topics' part of the bound.

    ``weights`` has a row for each word and a column for each topic.
    """
    sums = weights.sum(0)
    logs = digamma(weights) - digamma(sums)
    part = ((prior - weights) * logs).sum() + (log_gamma(weights) - math.lgamma(prior)).sum() \
        + (math.lgamma(prior * len(weights)) - log_gamma(sums)).sum()
    return logs, float(part)


def documents_bound(batches: Iterator[pd.DataFrame], logs: np.ndarray, prior: np.ndarray) -> Iterator[pd.DataFrame]:
    """``bound, words``: the documents' part of the bound and their number of words, one row per batch.

    Batches hold ``indices, counts, mixture`` of documents with at least one word. ``prior`` is that of the mixtures.
    """
    for batch in batches:
        if not len(batch):
            continue
        words, counts = (np.concatenate(batch[c].to_numpy()) for c in ("indices", "counts"))
        document = np.repeat(np.arange(len(batch)), batch["indices"].map(len))
        # A mixture's weights add up to the document's words and the prior.
        sums = np.bincount(document, counts) + prior.sum()
        weights = np.stack(batch["mixture"].to_numpy()) * sums[:, None]
        shares = digamma(weights) - digamma(sums)[:, None]
        bound = ((prior - weights) * shares).sum() + (log_gamma(weights) - log_gamma(prior)).sum() \
            + (math.lgamma(prior.sum()) - log_gamma(sums)).sum()
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = slice(start, start + WORDS_AT_ONCE)
            both = shares[document[part]] + logs[words[part]]
            top = both.max(1)
            bound += counts[part] @ (top + np.log(np.exp(both - top[:, None]).sum(1)))
        yield pd.DataFrame({"bound": [bound], "words": [counts.sum()]})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
