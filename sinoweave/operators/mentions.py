"""Every place where terms of a list stand in running text, found by an Aho-Corasick automaton.

The automaton reads each text once, however many terms there are, and finds overlapping and nested terms. Terms
are split by hash into portions of bounded size; each is sent to the tasks and searched in a pass of its own. So
a list of any length can be searched, and usual ones need one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.alphabet import SYMBOLS, code_points, spread
from ..session import checked_collect, materialize

PORTION_TERMS = 500_000
PLACES_AT_A_TIME = 50_000   # found places that a task holds before it passes them on


def find_terms(spark: SparkSession, texts: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text",
               portion_terms: int = PORTION_TERMS) -> DataFrame:
    """``key, term, positions, categories``: one row for each text and different term in it.

    ``terms`` has one row per ``term`` with its ``categories array<string>``. ``positions array<int>`` are the
    code points at which the term starts, from 0, ascending. Null and empty terms and texts are skipped. Rows
    with equal keys stay apart.
    """
    listed = materialize(terms.where(F.length("term") > 0).select("term", "categories"), spark, "searched-terms")
    portions = math.ceil(listed.count() / portion_terms) or 1
    searched = texts.select(key, text)
    if portions > 1:   # every pass reads the texts, but they are made only once
        searched = materialize(searched, spark, "searched-texts")
    return reduce(DataFrame.unionByName, (
        _find_portion(spark, searched, listed.where(F.pmod(F.xxhash64("term"), F.lit(portions)) == i))
        for i in range(portions)))


def _find_portion(spark: SparkSession, texts: DataFrame, terms: DataFrame) -> DataFrame:
    sent = spark.sparkContext.broadcast([tuple(r) for r in checked_collect(terms, what="portion of terms")])
    key = texts.schema.fields[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not sent.value:
            return
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        lengths = np.zeros(len(sent.value), np.int64)
        for number, (term, _) in enumerate(sent.value):
            letters = code_points(term)
            lengths[number] = len(letters)
            automaton.add_word(spread(letters), number)
        automaton.make_automaton()
        names, categories = (pa.array(column, kind) for column, kind in zip(
            zip(*sent.value), (pa.string(), pa.list_(pa.string()))))

        def pack(keys: pa.Array, found: list[np.ndarray], rows: list[int]) -> pa.RecordBatch:
            ends, numbers = np.concatenate(found).T
            terms = np.repeat(rows, [len(f) for f in found]) * len(lengths) + numbers
            order = np.argsort(terms, kind="stable")   # a term's places in a text stay ascending
            terms, starts = terms[order], ((ends + 1) // SYMBOLS - lengths[numbers])[order]
            first = np.flatnonzero(np.diff(terms, prepend=-1))
            row, number = np.divmod(terms[first], len(lengths))
            positions = pa.ListArray.from_arrays(pa.array(np.append(first, len(terms)), pa.int32()),
                                                 pa.array(starts, pa.int32()))
            return pa.RecordBatch.from_arrays([keys.take(pa.array(row)), names.take(pa.array(number)), positions,
                                               categories.take(pa.array(number))],
                                              names=[key.name, "term", "positions", "categories"])

        for batch in batches:
            found, rows, held = [], [], 0
            for row, searched in enumerate(batch.column(1)):
                places = automaton.iter(spread(code_points(searched.as_py() or "")))
                found.append(np.fromiter(chain.from_iterable(places), np.int64).reshape(-1, 2))
                rows.append(row)
                held += len(found[-1])
                if held >= PLACES_AT_A_TIME:
                    yield pack(batch.column(0), found, rows)
                    found, rows, held = [], [], 0
            if held:
                yield pack(batch.column(0), found, rows)

    return texts.mapInArrow(run, f"`{key.name}` {key.dataType.simpleString()}, term string, positions array<int>, "
                                 "categories array<string>")
