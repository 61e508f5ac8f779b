"""Words that price the values in credential contexts. All texts and passwords are made up for the tests."""

from __future__ import annotations

from collections import Counter

from sinoweave.llm import secret_scan

PROSE = ["the gate is open", "the gate is shut", "the kaleidoscopically painted gate", "kaleidoscopically rare",
         "the lamp", None, ""]


def test_ranks_equal_those_counted_by_hand(spark):
    docs = spark.createDataFrame([(t,) for t in PROSE], "text string")
    counts = Counter(w for t in PROSE for w in set((t or "").split()) if len(w) > 2)
    ranks = secret_scan.vocabulary_of(docs).ranks
    common = len(set(secret_scan.COMMON_WORDS))
    assert ranks["gate"] == common + 1 + sum(n > counts["gate"] for n in counts.values())
    assert ranks["kaleidoscopically"] == common + 1 + sum(n > 2 for n in counts.values())
    assert "lamp" not in ranks


def test_a_rare_word_is_no_secret_even_where_few_words_are_kept(spark):
    asked = "the password is kaleidoscopically"
    docs = spark.createDataFrame([(t,) for t in [*PROSE, asked, "the password is qzvkxwjpbtfm"]], "text string")
    few = secret_scan.vocabulary_of(docs, size=2)
    assert "kaleidoscopically" in few.ranks and "qzvkxwjpbtfm" not in few.ranks
    assert secret_scan.find_secrets(asked, vocabulary=few) == []
    assert secret_scan.find_secrets("the password is qzvkxwjpbtfm", vocabulary=few) == [(16, 3, 28)]
