"""Weekly rising words against a plain Python count."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from sinoweave.plans.corpus import corpus_segment
from sinoweave.plans.trends import rising_words, weekly_rising_words
from sinoweave.tables import distinct_docs


def _rising(docs, n):
    """(week, word): (documents, earlier documents, rise) of the n best words of each week."""
    weeks = defaultdict(list)
    for week, tokens in docs:
        if tokens:
            weeks[week].append(set(tokens))
    out, seen, total = {}, Counter(), 0
    for week in sorted(weeks):
        found = Counter(w for words in weeks[week] for w in words)
        scored = []
        for word, d in found.items() if total else ():
            x = len(weeks[week]) * seen[word] / total
            scored.append((-(d - x) / math.sqrt(x + 1), word, d))
        for rise, word, d in sorted(s for s in scored if s[0] < 0)[:n]:
            out[week, word] = d, seen[word], round(-rise, 9)
        seen.update(found)
        total += len(weeks[week])
    return out


def _got(rows):
    return {(r["week_start"], r["word"]): (r["documents"], r["earlier_documents"], round(r["rise"], 9)) for r in rows}


def test_weekly_rising_words_equal_a_plain_count(spark, sf001):
    def monday(t):
        day = dt.datetime(t.year, t.month, t.day)
        return day - dt.timedelta(days=day.weekday())

    tokens = {r["doc_id"]: r["tokens"] for r in corpus_segment(spark, sf001).collect()}
    dates = distinct_docs(spark, sf001, "published_at", "fetched_at").collect()
    want = _rising([(monday(r["published_at"] or r["fetched_at"]), tokens[r["doc_id"]]) for r in dates], 20)
    assert want and _got(weekly_rising_words(spark, sf001).collect()) == want


def test_odd_weeks(spark):
    first, second, fourth = (dt.datetime(2024, 1, day) for day in (1, 8, 22))
    docs = [(first, ["a", "a", "b"]), (first, []), (first, None), (second, ["b"]), (second, ["b", "c"]),
            (fourth, ["c", "a"]), (fourth, ["d"])]
    table = spark.createDataFrame(docs, "week_start timestamp, tokens array<string>")
    rows = rising_words(table, spark, 1).collect()
    assert _got(rows) == _rising(docs, 1) and {r["week_start"] for r in rows} == {second, fourth}
    assert rising_words(table.limit(0), spark).collect() == []
