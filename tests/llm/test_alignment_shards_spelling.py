"""Token alignment, sharding and spelling variants against plain Python versions, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sinoweave.llm import sharding, spelling, token_alignment
from sinoweave.session import materialize

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = ["", None, " ", "  a", "a  b   c ", "a\n b\n\n  c\t d", "▁x", "<|endoftext|> <s> hi</s>", "\x00\x1c b",
             "日本語 é ñ 😀👍🏽", "x" * 3000 + "  " + "y" * 50, "a\xa0 b　 c", "don't  we'll", "same text", "same text"]


# ---------------------------------------------------------------- token alignment

def align_plainly(text: str | None, a: Tokenizer, b: SentencePieceProcessor,
                  tables: list[list[bytes]]) -> tuple[list, list[str]]:
    """All overlapping pairs of ids, and the groups as text."""
    if not text:
        return [], []
    sides = list(zip([a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)], tables))
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in sides):
        return [], []
    owner = [[number for number, i in enumerate(ids) for _ in table[i]] for ids, table in sides]
    links = [(sides[0][0][x], sides[1][0][y]) for x, y in sorted(set(zip(*owner)))]
    ends = [{sum(len(table[i]) for i in ids[:k + 1]): k + 1 for k in range(len(ids))} for ids, table in sides]
    groups, last = [], (0, 0)
    for at in sorted(ends[0].keys() & ends[1].keys()):
        now = ends[0][at], ends[1][at]
        groups.append("|".join(",".join(map(str, ids[x:y])) for (ids, _), x, y in zip(sides, last, now)))
        last = now
    return links, groups


@pytest.mark.parametrize("block_pairs", [150, 2_000_000])
def test_alignment_equals_a_plain_one(spark, monkeypatch, block_pairs):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block_pairs)
    rnd = random.Random(3)
    texts = ODD_TEXTS + ["".join(rnd.choices("ab é\n\t ,.!1 2日 '\x1c", k=rnd.randrange(40)))
                         for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    stored = materialize(token_alignment.align_tokens(spark, docs, VOCABULARY, MODEL), spark, "aligned")
    rows = {r["doc_id"]: r for r in token_alignment.count_links(spark, stored).collect()}
    a, b = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=MODEL)
    a.encode_special_tokens = True
    tables = [token_alignment.token_bytes(a), token_alignment.piece_bytes(b)]
    expected = [align_plainly(t, a, b, tables) for t in texts]
    spread = Counter(pair for links, _ in expected for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in spread.items():
        best[x] = max(best[x], n)
    assert len(rows) == len(texts)
    for i, (links, groups) in enumerate(expected):
        row = rows[i]
        assert row["groups"] == ";".join(groups) and (row["n_groups"], row["n_links"]) == (len(groups), len(links))
        assert row["count_sum"] == sum(spread[p] for p in links)
        assert row["n_best"] == sum(spread[p] == best[p[0]] for p in links)


def test_alignment_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    stored = materialize(token_alignment.align_tokens(spark, docs, VOCABULARY, MODEL), spark, "aligned")
    assert token_alignment.count_links(spark, stored).collect() == []


def test_shared_ends_of_long_stretches():
    rnd = random.Random(1)
    for _ in range(200):
        last = rnd.randrange(1, 300)
        a, b = ({*rnd.sample(range(1, last + 1), rnd.randrange(last)), last} for _ in range(2))
        b = b if rnd.random() < 0.5 else {x for x in a if rnd.random() < 0.95} | {last}
        ends_a, ends_b = (np.array(sorted(side), np.int64) for side in (a, b))
        last_a, last_b, links_a, links_b = token_alignment.shared_ends(ends_a, ends_b)
        assert ends_a[last_a].tolist() == ends_b[last_b].tolist() == sorted(a & b)
        groups = zip(np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1))
        assert len(links_a) == len(links_b) == sum(x + y - 1 for x, y in groups if x + y > 2)


# ---------------------------------------------------------------- sharding

def test_cuts_equal_a_search_over_all_groups(spark):
    rnd = random.Random(7)
    for shards in (1, 3, 8):
        places = {rnd.getrandbits(63): rnd.randrange(1, 50) for _ in range(20_000)}
        groups = spark.createDataFrame(list(places.items()), "place long, size long")
        none = sharding.spread_large([], 1, shards)[1]
        bounds, _ = sharding.cut_evenly(spark, groups, none, shards)
        ends = np.cumsum([places[p] for p in sorted(places)])
        single = np.ones(len(ends), bool)
        cuts = sharding.greedy_cuts(ends, single, shards, sharding.least_capacity(ends, single, shards, False), False)
        loads = np.bincount(np.searchsorted(bounds, list(places), side="right"), list(places.values()), shards)
        assert np.cumsum(loads).tolist() == cuts


def shard_table(spark, rows: list[tuple], shards: int = 8) -> list:
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    return sharding.even_shards(spark, docs, shards).collect()


def test_shards_keep_copies_together_and_are_even(spark):
    rnd = random.Random(2)
    rows = [(i, "".join(rnd.choices("aé", k=rnd.randrange(200))), "x") for i in range(2000)]
    rows += [(i, "c" * 900, "x") for i in range(60)] + [(None, None, "x"), (None, "", "x"), (7, "d" * 9000, "x")] * 2
    found = shard_table(spark, rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    of_text, slots, load = defaultdict(set), defaultdict(list), Counter()
    for r in found:
        of_text[r["size"], r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = sorted(load.values())[:-1]   # the last shard holds the 60 copies alone
    assert len(load) == 8 and max(load.values()) == 60 * 901 and max(others) - min(others) < 400


def test_few_or_no_texts(spark):
    assert shard_table(spark, []) == []
    assert {r["size"] for r in shard_table(spark, [(1, "a", ""), (2, "bc", "")])} == {2, 3}
    assert len({r["shard"] for r in shard_table(spark, [(i, "same", "") for i in range(9)])}) == 1
    with pytest.raises(ValueError):
        shard_table(spark, [(1, "a", "")], 0)


# ---------------------------------------------------------------- spelling variants

def near_plainly(words: dict) -> dict[str, set]:
    def edits(word: str) -> set:
        letters = {x for w in words for x in w}
        cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {a + b[1:] for a, b in cut if b} | {a + x + b[1:] for a, b in cut if b for x in letters} \
            | {a + x + b for a, b in cut for x in letters}
    return {word: (edits(word) - {word}) & words.keys() for word in words}


@pytest.mark.parametrize("min_length, part_words", [(3, 50_000), (7, 50_000), (3, 20)])
def test_near_words_equal_brute_force(spark, min_length, part_words):
    rnd = random.Random(min_length + part_words)
    words = {"".join(rnd.choices("aéb", k=min_length + rnd.randrange(3))): rnd.randrange(2, 99) for _ in range(250)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    rows = spelling.near_words(table, (min_length - 1) // 2, part_words).collect()
    assert sorted((r["word"], r["near"], r["near_n"]) for r in rows) == sorted(
        (word, near, words[near]) for word, found in near_plainly(words).items() for near in found)


def test_forms_and_roots(spark):
    counts = {"lantern": 5000, "lanterm": 400, "lantemm": 30, "lantemmm": 3, "lamtern": 499, "lamtrn": 9999, "gardens": 50,
              "gardena": 50, "gardenz": 5, "z" * 5000: 90, "z" * 5001: 2}
    rows = [(w, n, "x") for w, n in counts.items()] + [("lantern", 0, "x"), (None, 9, "x")]
    docs = spark.createDataFrame(rows, "word string, n long, root string")
    found = {r["word"]: r for r in spelling.spelling_variants(spark, docs).collect()}
    assert found.keys() == {w for w in counts if len(w) >= 7}
    assert [found[w]["form"] for w in ("lantern", "lanterm", "lantemm", "lantemmm", "lamtern", "gardenz")] == \
        [None, "lantern", "lanterm", "lantemm", "lantern", "gardena"]
    assert {found[w]["root"] for w in ("lantern", "lanterm", "lantemm", "lantemmm", "lamtern")} == {"lantern"}
    assert (found["gardens"]["root"], found["gardens"]["n_near"], found["gardens"]["form_n"]) == ("gardens", 2, None)
    assert found["z" * 5001]["form"] == "z" * 5000
    assert spelling.spelling_variants(spark, docs.limit(0)).where(F.lit(True)).collect() == []
