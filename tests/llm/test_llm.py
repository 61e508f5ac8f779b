"""Every corpus operator against a brute-force version, an exact round trip or held-out rows.

All texts, links and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sinoweave.llm import (byte_bpe, decontamination, jobs, language_id, line_dedup, quality, secret_scan,
                           simhash, simhash_dedup, token_counts, url_filter)
from sinoweave.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ODD = [None, "", " ", "\n", "a", "a  b   c \n\n d\t e", "Überall naïve Größe, déjà vu!", "日本語 と 🙂 text",
       "it's  ok 's 't  ", " x \x1c y　 z", "word " * 3000, "x" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with a null and a repeated id, and columns named like those the operators add."""
    rows = [(i, t, "x", 1.5, 0) for i, t in enumerate(ODD)] + [(None, "no id", None, None, None), (4, "a", "x", 1.5, 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, score double, n_tokens int")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def test_byte_bpe_equals_tiktoken_and_restores_the_text(spark, odd_docs, no_docs):
    path = os.path.join(TOKENIZERS, jobs.RANK_FILE)
    bpe = byte_bpe.ByteBpe(spark, path)
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                 special_tokens={})
    coded = bpe.encode(odd_docs, restore=True)
    rows = coded.withColumn("again", bpe.decode_text(F.col("ids"))).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = row["text"] or ""
        ids = expected.encode_ordinary(text)
        assert row["ids"] == ids and row["again"] == text and bytes(row["restored"]) == text.encode()
        assert row["starts"] == expected.decode_with_offsets(ids)[1]
    assert bpe.encode(no_docs).count() == 0


def test_decoding_part_of_a_character_marks_it(spark, odd_docs):
    bpe = byte_bpe.ByteBpe(spark, os.path.join(TOKENIZERS, jobs.RANK_FILE))
    smile = spark.createDataFrame([("\U0001fae8",)], "text string")
    cut = bpe.encode(smile).select(bpe.decode_text(F.slice("ids", 1, 1)).alias("t")).first()["t"]
    assert "�" in cut


@pytest.mark.parametrize("window,overlap", [(32_768, 256), (40, 6), (200, 16)])
def test_token_counts_equal_one_call_on_the_whole_text(spark, odd_docs, no_docs, window, overlap):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(spark, odd_docs, path, window=window, overlap=overlap).collect():
        assert row["n_tokens"] == len(whole.encode(row["text"] or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(spark, no_docs, path).count() == 0


def test_search_finds_all_fingerprints_within_the_radius(spark):
    rng = random.Random(3)
    centres = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(40)]
    prints = {(a ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(3))), b ^ (1 << rng.randrange(64)))
              for a, b in centres for _ in range(4)}
    signed = [tuple(x - (1 << 64) if x >> 63 else x for x in p) for p in prints]
    table = spark.createDataFrame(signed, "f0 bigint, f1 bigint")
    found = simhash.within_radius(table, table, hash_words=2, radius=3).collect()
    apart = {(p, q): sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(p, q))
             for p in signed for q in signed}
    assert sorted((r["q0"], r["q1"], r["f0"], r["f1"]) for r in found) == \
        sorted(p + q for (p, q), d in apart.items() if d <= 3)


def test_local_search_links_what_brute_force_links(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    near = [s ^ np.uint64(1 << int(b)) for s in seeds[:250] for b in rng.integers(0, 63, 4)]
    values = np.unique(np.concatenate([seeds, np.array(near, np.uint64)]))
    label = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    while not np.array_equal(new := np.array([label[row].min() for row in close]), label):
        label = new
    assert np.array_equal(simhash_dedup.local_groups(values, 2), label)
    tree = simhash_dedup.grow_tree(values, 2, 100)
    shards = [set(rows.tolist()) for _, rows in simhash_dedup.shards_of(tree, values, 2)]
    assert len(shards) > 4
    assert all(any(i in s and j in s for s in shards) for i, j in zip(*np.nonzero(close)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(connected_components(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(1, 31), 1), **dict.fromkeys(range(100, 140), 100)}


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    found = {(r["doc_id"], r["component_id"]) for r in simhash_dedup.near_duplicates(spark, odd_docs).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 0), (12, 12), (13, 12), (None, None)} <= found
    assert simhash_dedup.near_duplicates(spark, no_docs).count() == 0


def test_shared_lines_go(spark, no_docs):
    texts = [f"Intro {i}\n  Share THIS page \n\nshare this page\nown {i % 4}" for i in range(12)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for bits in (None, 1 << 18):
        rows = line_dedup.drop_shared_lines(spark, docs, min_docs=10, filter_bits=bits).collect()
        assert {r["doc_id"]: r["text"] for r in rows} == {
            i: f"Intro {i}\n\nown {i % 4}" if i < 12 else "" for i in range(14)}
        assert {(r["n_lines"], r["n_dropped"]) for r in rows} == {(5, 2), (1, 0)}
    first = line_dedup.drop_shared_lines(spark, docs, min_docs=3, keep_first=True)
    assert {r["doc_id"]: r["text"] for r in first.collect()}[0] == texts[0]
    assert line_dedup.drop_shared_lines(spark, no_docs).count() == 0


def test_longest_url_rule_decides_and_trees_learn_the_rest(spark):
    hosts = ["shop.example.com", "www.example.com", "a.net", "b.org"]
    urls = [f"https://{h}/{lang}/{i}" for h in hosts for lang in ("en", "es") for i in range(15)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None, "", "no scheme"])],
                                  "page_id bigint, url string, host string")
    rows = {r["url"]: r for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert rows["https://shop.example.com/en/1"]["rule"] == "example.com/en/"
    assert rows["https://www.example.com/en/1"]["verdict"] == "allow"
    assert rows["https://b.org/en/1"]["rule"] is None and rows[None]["host"] == ""
    assert {r["verdict"] for r in rows.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_secrets(spark, odd_docs, no_docs):
    made_up = ('password = "abcdefgh1" token: short pwd: monday pwd: Zq7#vL0!xPw2 '
               "AKIAABCDEFGHIJKL23 " + "0123456789abcdef" * 2)
    kinds = [secret_scan.KINDS[k] for _, k, _ in secret_scan.find_secrets(made_up)]
    assert kinds == ["assign", "guess", "access", "hex"]
    costs = [secret_scan.log_guesses(x) for x in ("password", "qwertyuiop", "aaaaaaaaaa", "20240131", "Zq7#vL0!xPw2")]
    assert max(costs[:4]) < 6 < 15 < costs[4]
    long = "".join(random.Random(4).choices("abcdefghijkmnpqrstuvwxyz!%&", k=40_000))
    assert secret_scan.find_secrets(f"pwd: {long} pwd: {'xy' * 20_000}") == [(5, 3, 40_005)]
    assert {len(r["secrets"]) for r in secret_scan.scan_secrets(odd_docs).collect()} == {0}
    assert secret_scan.scan_secrets(no_docs).count() == 0


@pytest.mark.parametrize("name", ["DB_PASSWORD=", "MYSQL_PWD=", "my-app.secret: ", "api_key=", "APIKEY: ", "x-api-key: "])
def test_secrets_behind_longer_names(name):
    made_up = "Zq7#vL0!xPw2"  # for the test
    assert secret_scan.find_secrets(f"set {name}{made_up} now") == [(4 + len(name), 3, 16 + len(name))]


def test_prose_after_credential_words_is_no_secret(spark):
    # Made up for the test, the passwords too.
    prose = ["Every archive is encrypted before transport.", "This feature is available everywhere.",
             "Names are case sensitive, and independent of the browser.", "Die Daten sind verschlüsselt."] * 3
    clean = ["the password is encrypted.", "login is available", "The token is case-sensitive!",
             "login is browser-independent.", "password: verschlüsselt"]
    leaks = ["the password is qzvkxwjpbtfm"] * 5 + ["pwd: Zq7#vL0!xPw2"]
    docs = spark.createDataFrame([(t,) for t in prose + clean + leaks], "text string")
    found = {r["text"]: [s["kind"] for s in r["secrets"]] for r in secret_scan.scan_secrets(docs).collect()}
    assert {t for t, kinds in found.items() if "guess" in kinds} == set(leaks)


def test_language_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in jobs.document_languages(spark, folder).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert np.mean([r["lang_pred"] in (truth[r["doc_id"]], "und") for r in rows]) > 0.98
    model = language_id.LanguageModel.train(spark.read.parquet(f"{folder}/documents.parquet"))
    assert np.allclose(np.exp2(-model.bits).sum(1), 1, atol=1e-3)
    found = {r["text"]: r["lang_pred"] for r in language_id.identify(spark, odd_docs, model).collect()}
    assert {found[None], found[""], found["\n"]} == {"und"}
    empty = language_id.LanguageModel.train(no_docs.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in language_id.identify(spark, odd_docs, empty).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    rated = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [(r["score"], rated[r["doc_id"]]) for r in jobs.document_quality(spark, folder).collect()
            if r["held_out"] and r["doc_id"] in rated]
    good, bad = ([s for s, q in rows if q == want] for want in (1, 0))
    assert np.mean([(np.array(good) > b).mean() for b in bad]) > 0.9
    model = quality.train_quality(no_docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r["score"] for r in quality.score_quality(spark, odd_docs, model).collect()} == {0.5}


@pytest.mark.parametrize("text", ["the same text", None])
def test_copies_are_sampled_one_by_one(spark, monkeypatch, text):
    sizes = []
    monkeypatch.setattr(quality.QualityModel, "fit", lambda good, rest, prior: sizes.append((len(good), len(rest))))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit(text).cast("string").alias("text"))
    repeated = spark.range(4000).select(F.lit(-1).cast("bigint").alias("doc_id"), F.lit("again").alias("text"))
    ratings = spark.createDataFrame([], "doc_id bigint, quality int")
    quality.train_quality(docs, ratings, sample_rows=1000)
    quality.train_quality(repeated, ratings, sample_rows=4000)
    assert 800 < sizes[0][1] < 1200 and sizes[1] == (0, 1)


def test_benchmark_items_are_found_whole_or_nearly(spark, odd_docs, no_docs):
    rng = random.Random(2)
    fill = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    items = [(i, " ".join(rng.sample(fill, 30)) + "?", " ".join(rng.sample(fill, 8)) + ".") for i in range(60)]
    bench = spark.createDataFrame([*items, (90, None, None), (91, "", "")],
                                  "item_id int, question string, answer string")

    def page(*parts):
        return " ".join([*rng.choices(fill, k=90), *parts, *rng.choices(fill, k=50)])

    edited = re.sub(r"^\S+", "other", items[2][1])
    docs = spark.createDataFrame([(1, page(*items[0][1:])), (2, page(items[1][1])), (3, page(edited, items[2][2])),
                                  (4, page()), (5, None), (6, "")], "doc_id bigint, text string")
    for size in (32 << 20, 4000):
        found = decontamination.find_leaks(spark, docs, bench, index_bytes=size).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (3, 2)}
    assert decontamination.find_leaks(spark, odd_docs, bench).count() == 0
    assert decontamination.find_leaks(spark, no_docs, bench.limit(0)).count() == 0


def test_an_edit_in_a_short_last_sentence_hides_no_leak(spark, scratch_dir):
    words = [f"w{i}" for i in range(40)]
    text = " ".join(words) + ". It is the third one."
    edited = text.replace("third", "fourth")
    spark.createDataFrame([(7, text)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = [(1, f"before {edited} after"), (2, "It is the third one."), (3, " ".join(words[:25]))]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert [(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks(spark, scratch_dir).collect()] == [(1, 7)]
