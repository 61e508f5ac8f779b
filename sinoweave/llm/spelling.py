"""Spelling variants: words one edit apart, found by composing automata.

The vocabulary is turned into a minimal acceptor. Composing it with a transducer that makes exactly one edit (a letter
inserted, deleted or replaced), and with the acceptor again, accepts just the pairs of words that are one edit
apart; these are listed.

The composition is cut into partitions by its initial states. An edit leaves either the first letters of both
words alike or the last ones. So words are partitioned by the state that their first letters lead to, and once
more, read backwards, by their last letters. A partition with too many words is cut into parts, and each pair of
parts is composed on its own, so no task holds more than two parts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

PART_WORDS = 50_000   # words in one part of a partition, about


class Acceptor:
    """Minimal automaton of a sorted list of different words. States are numbers; state ``start`` is the first one."""

    def __init__(self, words: list[str]):
        self.accepts: list[bool] = []
        self.edges: list[dict[str, int]] = []
        known: dict[tuple, int] = {}
        path, before = [(False, {})], ""
        for word in [*words, ""]:
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            while len(path) > shared + 1:
                accepts, edges = path.pop()
                path[-1][1][before[len(path) - 1]] = self._state(known, accepts, edges)
            path += [(False, {}) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            before = word
        self.start = self._state(known, bool(words) and words[0] == "", path[0][1])

    def _state(self, known: dict[tuple, int], accepts: bool, edges: dict[str, int]) -> int:
        number = known.setdefault((accepts, tuple(edges.items())), len(self.edges))
        if number == len(self.edges):
            self.accepts.append(accepts)
            self.edges.append(edges)
        return number

    def after(self, letters: str) -> int | None:
        state = self.start
        for letter in letters:
            state = self.edges[state].get(letter)
            if state is None:
                return None
        return state


class OneEdit:
    """The composition of two acceptors with the one-edit transducer between them.

    Endings of words are linked cells ``(letter, rest)``, so that words share the cells of common endings. Results for
    a pair of states are kept, as many beginnings lead there.
    """

    def __init__(self, left: Acceptor, right: Acceptor):
        self.left, self.right = left, right
        self._alike: dict[tuple[int, int], list] = {}
        self._near: dict[tuple[int, int], list] = {}

    def alike(self, p: int, q: int) -> list:
        """Endings that both states accept, after the edit."""
        found = self._alike.get((p, q))
        if found is None:
            found = [()] if self.left.accepts[p] and self.right.accepts[q] else []
            others = self.right.edges[q]
            for letter, then in self.left.edges[p].items():
                if letter in others:
                    for rest in self.alike(then, others[letter]):
                        found.append((letter, rest))
            self._alike[p, q] = found
        return found

    def near(self, p: int, q: int) -> list:
        """Pairs of endings that are one edit apart, each once.

        A letter put next to equal ones could stand at several places; only the last of them counts.
        """
        found = self._near.get((p, q))
        if found is None:
            found = []
            others = self.right.edges[q]
            for x, then in self.left.edges[p].items():
                for rest in self.alike(then, q):
                    if rest[:1] != (x,):
                        found.append(((x, rest), rest))
                for y, other in others.items():
                    if x == y:
                        for one, two in self.near(then, other):
                            found.append(((x, one), (y, two)))
                    else:
                        for rest in self.alike(then, other):
                            found.append(((x, rest), (y, rest)))
            for y, other in others.items():
                for rest in self.alike(p, other):
                    if rest[:1] != (y,):
                        found.append((rest, (y, rest)))
            self._near[p, q] = found
        return found


def spell(ending: tuple) -> str:
    letters = []
    while ending:
        letter, ending = ending
        letters.append(letter)
    return "".join(letters)


def one_edit_pairs(left: list[str], right: list[str], shared: int) -> Iterator[tuple[str, str]]:
    """Pairs of a left and a right word that are one edit apart and begin with the same ``shared`` letters."""
    depth = 3 * max(map(len, left + right), default=0) + 1000
    sys.setrecursionlimit(max(sys.getrecursionlimit(), depth))
    first = Acceptor(sorted(left))
    pairs = OneEdit(first, first if left is right else Acceptor(sorted(right)))
    for letters in sorted({word[:shared] for word in left}):
        p, q = first.after(letters), pairs.right.after(letters)
        if q is not None:
            for one, two in pairs.near(p, q):
                yield letters + spell(one), letters + spell(two)


def near_words(words: DataFrame, shared: int, part_words: int = PART_WORDS) -> DataFrame:
    """``word, near, near_n``: every word with each word one edit apart, from ``word, n`` without repeats.

    An edit must leave ``shared`` letters alike at one end at least: words have 2 * shared + 1 letters or more.
    """
    total = words.count()
    both = words.select("n", F.inline(F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("spelled")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("spelled")))))
    partition = F.pmod(F.xxhash64(F.substring("spelled", 1, shared)), F.lit(math.ceil(total / part_words) or 1))
    placed = both.withColumn("partition", partition)
    parts = placed.groupBy("backward", "partition").agg(F.ceil(F.count("*") / part_words).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("spelled"), F.col("parts")).cast("int")
    cells = placed.join(parts, ["backward", "partition"]).withColumn("part", own).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")) \
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))

    def compose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        backward, _, low, high = key
        n = dict(zip(rows["spelled"], rows["n"]))
        left = rows["spelled"][rows["part"] == low].tolist()
        right = left if low == high else rows["spelled"][rows["part"] == high].tolist()
        out = []
        for one, two in one_edit_pairs(left, right, shared):
            if backward:
                if one[::-1][:shared] == two[::-1][:shared]:
                    continue  # found forward, by their first letters
            out.append((one, two, n[two]))
            if low != high:
                out.append((two, one, n[one]))
        found = pd.DataFrame(out, columns=["word", "near", "near_n"])
        return found.assign(word=found["word"].str[::-1], near=found["near"].str[::-1]) if backward and out else found

    return cells.groupBy("backward", "partition", "low", "high").applyInPandas(
        compose, "word string, near string, near_n long")


def last_forms(spark: SparkSession, forms: DataFrame, longest: int) -> DataFrame:
    """``word, root``: the end of each chain ``word, form``; no chain has more than ``longest`` links.

    Every pass doubles the number of links followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(1, longest))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), spark, "word-roots")
    return roots


def spelling_variants(spark: SparkSession, words: DataFrame, min_length: int = 7, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: the common form of every rare spelling.

    ``words`` has ``word`` and its count ``n``; counts of repeated words add up, null words are dropped, and so
    are words of fewer than ``min_length`` letters (3 at least, since shorter ones have no letters to be
    partitioned by). Other columns are ignored. ``n_near`` counts the words one edit apart. The most frequent of
    them (ties: the first in code-point order) is the ``form`` if it is at least ``ratio`` times as frequent as
    the word. ``root`` follows the forms to the last one, or is the word itself. No words give an empty table.
    """
    if min_length < 3 or ratio < 2:
        raise ValueError("min_length must be 3 or more, and ratio 2 or more")
    counted = materialize(words.where(F.length("word") >= min_length).groupBy("word").agg(
        F.sum("n").cast("long").alias("n")), spark, "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counted, (min_length - 1) // 2).groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= F.col("n") * ratio
    judged = materialize(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")),
        spark, "word-forms")
    most = counted.agg(F.max("n")).first()[0] or 1
    roots = last_forms(spark, judged.where("form is not null"), int(math.log(most, ratio)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
