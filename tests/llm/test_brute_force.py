"""Searches of the corpus operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sinoweave.llm import decontamination, line_dedup, simhash_dedup


@pytest.mark.parametrize("lookups", [50, 1 << 21])
@pytest.mark.parametrize("min_score", [0.3, 0.7])
def test_candidates_are_all_items_above_the_threshold(monkeypatch, lookups, min_score):
    monkeypatch.setattr(decontamination, "LOOKUPS", lookups)
    rng = random.Random(4)
    common = [f"c{i}" for i in range(20)]
    texts = [rng.choices(common, k=rng.randrange(1, 12)) + [f"r{rng.randrange(90)}" for _ in range(rng.randrange(6))]
             for _ in range(70)]
    index = decontamination.BenchmarkIndex([(i, " ".join(t), None) for i, t in enumerate(texts)], min_score)
    numbers = {w: i for i, w in enumerate(index.words.to_pylist())}
    passages = [set(rng.choices(list(numbers), k=15)) | set(rng.choice(texts)[:rng.randrange(1, 12)]) for _ in range(80)]

    in_texts, mean = Counter(w for t in texts for w in set(t)), sum(map(len, texts)) / len(texts)
    want = set()
    for i, text in enumerate(texts):
        weights = {w: math.log(1 + (len(texts) - in_texts[w] + 0.5) / (in_texts[w] + 0.5)) * n * 2.2
                   / (n + 1.2 * (0.25 + 0.75 * len(text) / mean)) for w, n in Counter(text).items()}
        want |= {(p, i) for p, held in enumerate(passages)
                 if sum(x for w, x in weights.items() if w in held) >= min_score * sum(weights.values()) - 1e-9}
    words = [sorted(numbers[w] for w in held) for held in passages]
    starts = np.cumsum([0, *map(len, words)])[:-1]
    found = list(index.candidates(np.concatenate(words), starts))
    assert want and len(found) == len(set(found))
    assert {(p, index.items[i][0]) for p, i in found} == want


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_plain_links(spark):
    rng = random.Random(6)
    fill = ["".join(rng.choices("abcXYZ\u00e9", k=4)) for _ in range(60)]
    texts = []
    for _ in range(40):
        words = rng.choices(fill, k=rng.choice([1, 4, 200, 600]))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(fill)
            texts.append("\t".join(words))
    texts += [None, "", " \n", texts[0], texts[0].upper()]
    prints = [_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in simhash_dedup.near_duplicates(spark, docs).collect()}
    assert [rows[i]["f0"] % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == component
    assert len({p for p in prints}) > len(set(component))  # some different fingerprints are linked


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_equal_a_plain_count(spark, keep_first):
    rng = random.Random(8)
    lines = ["", " ", "Menu", "menu ", "\u00c9t\u00e9", "\u00e9t\u00e9", "\u3000x", "x", "a b", "a  b", *(f"line {i}" for i in range(30))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(60)] + [None, "", "\n"]

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    held = defaultdict(list)
    for i, text in enumerate(texts):
        for k in {key(x) for x in (text or "").split("\n")} - {""}:
            held[k].append(i)
    gone = {k: docs[0] if keep_first else None for k, docs in held.items() if len(docs) >= 10}
    want = {}
    for i, text in enumerate(texts):
        every = (text or "").split("\n")
        kept = [x for x in every if key(x) not in gone or gone[key(x)] == i]
        want[i] = "\n".join(kept), len(every), len(every) - len(kept)
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string, n_dropped int")
    found = line_dedup.drop_shared_lines(spark, docs, min_docs=10, keep_first=keep_first).collect()
    assert gone and {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found} == want
