"""Width folding, blank tests and lexicon segmentation."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sinoweave.functions import segmenter
from sinoweave.functions.segmenter import build_index, segment
from sinoweave.functions.text import has_content, non_empty
from sinoweave.functions.width import halfwidth_py, to_fullwidth, to_halfwidth
from sinoweave.operators.segmentation import Segmenter, split_segmented

TEXTS = ["ＡＢＣ１２３，", "a　b", "。stays", "", None, "mixed Ｈｅｌｌｏ 世界！", "\t\r\n", "😀ａ"]


def test_fold_laws(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    out = df.select("t", to_halfwidth("t").alias("h"), to_halfwidth(to_halfwidth("t")).alias("hh"),
                    to_halfwidth(to_fullwidth("t")).alias("hf")).collect()
    for r in out:
        assert r["h"] == r["hh"]
        assert r["hf"] == r["h"]
        assert r["h"] == halfwidth_py(r["t"])
        if r["t"] is not None:
            assert len(r["h"]) == len(r["t"])
    by = {r["t"]: r["h"] for r in out}
    assert by["ＡＢＣ１２３，"] == "ABC123,"
    assert by["a　b"] == "a b"
    assert by["。stays"] == "。stays"
    assert by[None] is None


def test_fullwidth_keeps_controls(spark):
    df = spark.createDataFrame([("a b\tc\n",)], "t string")
    assert df.select(to_fullwidth("t")).first()[0] == "ａ　ｂ\tｃ\n"


def test_blank_rules(spark):
    rows = [(None,), ("",), (" ",), ("\t\r",), ("　",), ("x",)]
    df = spark.createDataFrame(rows, "b string")
    got = [(r[0], r[1]) for r in df.select(non_empty("b"), has_content("b")).collect()]
    assert got == [(False, False), (False, False), (True, False), (True, False),
                   (True, True), (True, True)]


def brute_segment(text, words):
    """Brute-force segmentation: try every length at each position (slow but obvious)."""
    import re
    out = []
    if not text:
        return out
    for piece in re.split(r"[\x00-\x20]+", text):
        i = 0
        while i < len(piece):
            m = re.match(r"[A-Za-z0-9]+", piece[i:])
            if m:
                out.append(m.group())
                i += len(m.group())
                continue
            best = 1
            for j in range(len(piece), i, -1):
                if piece[i:j] in words:
                    best = j - i
                    break
            out.append(piece[i:i + best])
            i += best
    return out


LEXICON = ["中国", "中国人", "人民", "银行", "中国人民银行", "北京", "abc", "大学生", "大学"]
# Made-up sentences for the test, including odd rows: blank, spaced, mixed scripts.
SENTENCES = ["中国人民银行在北京", "大学生活", "ABC大学abc123", "  中国 人民  ", "", None,
             "北京　大学", "😀中国人", "x中国人民y", "，。！"]


def test_segment_matches_brute_force(spark):
    words, prefixes, max_len = build_index(LEXICON)
    for s in SENTENCES:
        folded = halfwidth_py(s)
        assert segment(folded, words, prefixes, max_len) == brute_segment(folded, set(LEXICON))


def test_segmenter_udf(spark):
    lex = spark.createDataFrame([(w, "n", 1, 0) for w in LEXICON] + [(" 北京 ", "ns", None, 2)],
                                "word string, tag string, freq bigint, priority int")
    stops = spark.createDataFrame([("的", "core"), ("人民", "core"), (" ", "web")],
                                  "word string, list_name string")
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SENTENCES)], "id long, t string")
    seg = Segmenter(spark, lex, None)
    got = {r["id"]: r["tokens"] for r in df.select("id", seg.tokens("t").alias("tokens")).collect()}
    for i, s in enumerate(SENTENCES):
        toks = got[i]
        assert all(t and not any(ord(c) <= 0x20 for c in t) for t in toks)
        folded = halfwidth_py(s) or ""
        assert "".join(toks) == "".join(c for c in folded if ord(c) > 0x20)
    assert got[0] == ["中国人民银行", "在", "北京"]
    with_stops = Segmenter(spark, lex, stops)
    got2 = {r["id"]: r["tokens"] for r in
            df.select("id", with_stops.tokens("t").alias("tokens")).collect()}
    assert got2[3] == ["中国"]
    assert got2[5] == []


def test_split_segmented(spark):
    lines = spark.createDataFrame([("a b  c",), ("",), ("   ",), (" x",)], "value string")
    got = [r[0] for r in split_segmented(lines).collect()]
    assert got == [["a", "b", "c"], ["x"]]


@pytest.mark.parametrize("name", ["corpus_segment", "text_segment"])
def test_segment_jobs_law(spark, sf0001, name):
    from sinoweave.plans import corpus
    df = getattr(corpus, name)(spark, sf0001)
    bad = df.select(F.explode("tokens").alias("t")).where(
        (F.col("t") == "") | F.col("t").rlike(r"[\x00-\x20]")).count()
    assert bad == 0


def test_tokens_are_passed_on_before_a_whole_batch_is_segmented(monkeypatch):
    monkeypatch.setattr(segmenter, "CHARACTERS_AT_ONCE", 10)
    texts = [None, "ab cd", "", "东西" * 8, "x", None, "东 a"] * 3
    index = SimpleNamespace(value=segmenter.build_index(["东西"]))
    for stops in (None, SimpleNamespace(value=frozenset(["a", "x"]))):
        parts = list(segmenter.segment_batches(iter([pd.Series(texts), pd.Series([], dtype=object)]),
                                               segmenter.segment, index, stops))
        assert len(parts) > 3 and all(sum(len(texts[i] or "") for i in p.index[1:]) <= 10 for p in parts)
        dropped = stops.value if stops else ()
        assert [t for p in parts for t in p] == [[w for w in segmenter.segment(t, *index.value) if w not in dropped]
                                                 for t in texts]


def test_texts_cut_at_once_equal_texts_cut_alone():
    """Random texts, made up for the test, with overlapping words, white space and stop words."""
    rng = random.Random(5)

    def some(longest):
        return "".join(rng.choices("中国人民aB1 \t\n\x00\u3000，😀", k=rng.randint(0, longest)))

    for _ in range(100):
        words, stops = {some(6) for _ in range(40)}, {some(2) for _ in range(5)}
        texts = [None, *(some(60) for _ in range(rng.randint(0, 8)))]
        found = segmenter.segment_texts(texts, build_index(words), segmenter.word_tree(stops))
        assert found == [" ".join(w for w in brute_segment(t, words) if w not in stops) for t in texts]
    repeated = segmenter.segment_texts(["人" * 20_001], build_index(["人人"]))
    assert repeated == [" ".join(["人人"] * 10_000 + ["人"])]
