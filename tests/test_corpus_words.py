"""Word and neighbour jobs against brute force, on small invented tables and the test tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sinoweave.functions import ideographs
from sinoweave.functions.nearest import Cells, fit_centres
from sinoweave.plans import corpus, corpus_words, embeddings
from sinoweave.tables import distinct_docs, distinct_requests, read_table


def _tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


DOCS = "doc_id bigint, source string, channel string, body string"
LEXICON = "word string, tag string, freq bigint, priority int"


def test_one_copy_of_each_document_stays(spark, scratch_dir):
    rows = [(1, "a", None, "x"), (2, "b", "c", None), (1, "a", None, "x"), (1, "a", None, "x"), (3, "a", "c", "")]
    folder = _tables(spark, scratch_dir, news_docs=(rows, DOCS))
    assert sorted(map(tuple, distinct_docs(spark, folder, "body").collect())) == [(1, "x"), (2, None), (3, "")]


def test_segmentation_score_by_hand(spark, scratch_dir):
    folder = _tables(
        spark, scratch_dir, lexicon=([("东西", "n", 1, 0), ("南北 ", "n", 1, 0)], LEXICON),
        gold_sentences=([(1, "东西 南北"), (2, "\t东西南　北 \r"), (3, " "), (4, "ＡＢ 东西"), (5, None)],
                        "sentence_id bigint, line string"))
    row = corpus_words.segmentation_score(spark, folder).first().asDict()
    # Sentence 2 is found as 东西 / 南北, so both of its gold words are wrong.
    assert (row["sentences"], row["gold_words"], row["found_words"], row["correct_words"]) == (3, 6, 6, 4)
    assert (row["unknown_words"], row["unknown_recall"]) == (3, pytest.approx(1 / 3))
    assert row["precision"] == row["recall"] == row["f1"] == pytest.approx(4 / 6)


def test_coverage_counts_every_token(spark, sf001):
    known = {r["word"].strip("".join(map(chr, range(33)))) for r in read_table(spark, sf001, "lexicon").collect() if r["word"]}
    channels = {r["doc_id"]: r["channel"] for r in distinct_docs(spark, sf001, "channel").collect()}
    want = {}
    for doc in corpus.corpus_segment(spark, sf001).collect():
        channel = channels[doc["doc_id"]]
        counts = want.setdefault(channel and channel.strip().lower(), Counter())
        counts.update(documents=1, tokens=len(doc["tokens"]), known=sum(t in known for t in doc["tokens"]))
    got = {r["channel"]: (r["documents"], r["tokens"], r["known_tokens"])
           for r in corpus_words.lexicon_coverage(spark, sf001).collect()}
    assert got == {k: (c["documents"], c["tokens"], c["known"]) for k, c in want.items()}


def test_keywords_match_brute_force(spark, sf0001):
    docs = {r["doc_id"]: Counter(r["tokens"]) for r in corpus.corpus_segment(spark, sf0001).collect() if r["tokens"]}
    spread = Counter(w for words in docs.values() for w in words)
    got = {}
    for r in corpus_words.doc_keywords(spark, sf0001).orderBy("doc_id", "rank").collect():
        got.setdefault(r["doc_id"], []).append(r["weight"])
    want = {d: sorted((n * math.log((len(docs) + 1) / (spread[w] + 1)) for w, n in words.items()), reverse=True)[:10]
            for d, words in docs.items()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[d], want[d], rtol=1e-9) for d in want)


def _new_words(bodies, listed):
    runs = [r for b in bodies for r in re.findall("[一-鿿]+", b or "")]
    total, counts, sides = sum(map(len, runs)), Counter(), {}
    for run in runs:
        for size in range(1, 5):
            for i in range(len(run) - size + 1):
                word = run[i:i + size]
                counts[word] += 1
                before, after = sides.setdefault(word, (Counter(), Counter()))
                before[run[i - 1] if i else ""] += 1
                after[run[i + size:i + size + 1]] += 1
    out = {}
    for word, n in counts.items():
        if len(word) < 2 or n < 5 or word in listed:
            continue
        cohesion = min(n * total / (counts[word[:i]] * counts[word[i:]]) for i in range(1, len(word)))
        freedom = min(-sum(c / n * math.log(c / n) for c in side.values()) for side in sides[word])
        if cohesion >= 100 and freedom >= 0.5:
            out[word] = (n, round(cohesion, 6), round(freedom, 6))
    return out


def test_new_words_match_brute_force(spark, sf0001):
    listed = {(r["word"] or "").strip() for r in read_table(spark, sf0001, "lexicon").collect()}
    want = _new_words([r["body"] for r in distinct_docs(spark, sf0001, "body").collect()], listed)
    got = {r["word"]: (r["occurrences"], round(r["cohesion"], 6), round(r["freedom"], 6))
           for r in corpus_words.corpus_new_words(spark, sf0001).collect()}
    assert want and got == want


def test_new_words_are_counted_in_tasks_by_pieces_and_portions(spark, sf0001, monkeypatch):
    texts = pa.RecordBatch.from_pydict({"body": ["东西东西", None, "a东西", "𠀀西"] * 50})
    rows = [r for batch in ideographs.count_words(iter([texts])) for r in batch.to_pylist()]
    assert len(rows) == 1 + 2 + 2 + 2 + 1  # all ideographs, and one row for each different word
    names = ideographs.spell(pd.Series([r["word"] for r in rows]))
    assert dict(zip(names, [r["n"] for r in rows])) == {
        "": 350, "东": 150, "西": 200, "东西": 150, "西东": 50, "东西东": 50, "西东西": 50, "东西东西": 50}
    whole = sorted(map(tuple, corpus_words.corpus_new_words(spark, sf0001).collect()))
    monkeypatch.setattr(ideographs, "PLACES_AT_ONCE", 1000)
    monkeypatch.setattr(corpus_words, "PORTION_WORDS", 5)
    pieces = sorted(map(tuple, corpus_words.corpus_new_words(spark, sf0001).collect()))
    assert [r[:2] for r in whole] == [r[:2] for r in pieces]
    assert np.allclose([r[2:] for r in whole], [r[2:] for r in pieces])


@pytest.mark.parametrize("cell_rows", [100_000, 80])
def test_related_documents_find_the_true_neighbours(spark, sf001, cell_rows):
    vectors = {r["doc_id"]: np.array(r["doc_vector"]) for r in embeddings.word2vec_doc_vectors(spark, sf001).collect()}
    ids = np.array(sorted(d for d, v in vectors.items() if v.any()))
    m = np.stack([vectors[d] / np.linalg.norm(vectors[d]) for d in ids])
    sims = m @ m.T
    np.fill_diagonal(sims, -2)
    tenth = dict(zip(ids, np.sort(sims, axis=1)[:, -10]))
    got = {}
    for r in embeddings.related_documents(spark, sf001, cell_rows=cell_rows).orderBy("doc_id", "rank").collect():
        got.setdefault(r["doc_id"], []).append((r["related_id"], r["similarity"]))
    assert got.keys() == set(ids)
    assert all(len({i for i, _ in near} - {d}) == 10 for d, near in got.items())
    right = [s >= tenth[d] - 1e-9 for d, near in got.items() for _, s in near]
    assert np.mean(right) >= (1.0 if cell_rows > len(ids) else 0.9)


@pytest.mark.parametrize("cell_rows", [100_000, 80])
def test_news_search_finds_the_closest_documents(spark, sf001, cell_rows):
    half = {c + 0xFEE0: c for c in range(0x21, 0x7F)} | {0x3000: 0x20}
    words = {r["word"]: np.array(r["vector"]) for r in embeddings.word_vectors(spark, sf001).collect()}
    keys = {}
    texts = {r["key_id"]: r["key"] for r in distinct_requests(spark, sf001).collect()}
    for r in corpus.text_segment(spark, sf001).collect():
        known = [words[t] for t in r["tokens"] if t in words]
        if known:
            keys[texts[r["key_id"]].translate(half).strip("".join(map(chr, range(33))))] = np.mean(known, axis=0)
    docs = {r["doc_id"]: np.array(r["doc_vector"]) for r in embeddings.word2vec_doc_vectors(spark, sf001).collect()}
    docs = {d: v / np.linalg.norm(v) for d, v in docs.items() if v.any()}
    got = {}
    for r in embeddings.news_search(spark, sf001, cell_rows=cell_rows).orderBy("key", "rank").collect():
        got.setdefault(r["key"], []).append((r["doc_id"], r["similarity"]))
    assert keys and got.keys() == keys.keys()
    right = []
    for key, vector in keys.items():
        similar = {d: v @ vector / np.linalg.norm(vector) for d, v in docs.items()}
        tenth = sorted(similar.values())[-10]
        assert len({d for d, _ in got[key]}) == 10
        assert all(abs(similar[d] - s) < 1e-6 for d, s in got[key])
        right += [s >= tenth - 1e-9 for _, s in got[key]]
    assert np.mean(right) >= (1.0 if cell_rows > len(docs) else 0.9)


def test_cells_compare_a_vector_with_few_centres():
    vectors = np.random.default_rng(1).normal(size=(2000, 6))
    regions = fit_centres(vectors, 10, 1)
    own = ((vectors[:, None] - regions[None]) ** 2).sum(2).argmin(1)
    parts = [fit_centres(vectors[own == r], 12, 1) for r in range(10)]
    cells = Cells(regions, np.concatenate(parts), np.repeat(range(10), [len(p) for p in parts]))
    found = cells.own(pd.Series(list(vectors)))
    for v, r, cell in zip(vectors, own, found):
        assert cell == cells.starts[r] + ((parts[r] - v) ** 2).sum(1).argmin()
    sizes = np.bincount(found, minlength=len(cells.centres))
    for v, looked in zip(vectors, cells.searched(pd.Series(list(vectors)), 1, 1, sizes, 300)):
        assert sizes[looked].sum() >= 300 and len(set(looked.tolist())) == len(looked)
