"""Dictionary planning, parsing, both tiers, lookups, saving and merging."""

from __future__ import annotations

from pyspark.sql import functions as F

from sinoweave.operators import bloom
from sinoweave.plans.dictionary import (Dictionary, normalize_terms, parse_entries, plan_tiers)

# Made-up size lines for the test, with the dirty forms the input can hold.
SIZE_LINES = ["song\t10000", "film\t10001", "film\t20001", "app\t12.0", "bad\tx", "three\t5\textra",
              "", "   ", "brand\t30000", "only_one_field", "Song\t7", "novel\t 15 "]
ENTRY_LINES = [
    "song,1,keyword:Hello", "song,2,keyword:hello", "song,3,keyword:", "song,4,,", "song,5",
    "film,6,keyword:Big Fish", "film,7,kw:x", "film,8,keyword:BIG FISH,remark:r",
    "brand,9,keyword:Ａｃｍｅ", "brand,10,keyword:a,b", "unknown,11,keyword:zzz",
    " song,12,keyword:spaced", "song,13,keyword:" + "长" * 60, "", "novel,14,keyword:三体",
]


def tables(spark, entry_lines=ENTRY_LINES):
    sizes = spark.createDataFrame([(i + 1, l) for i, l in enumerate(SIZE_LINES)],
                                  "line_no int, line string")
    entries = spark.createDataFrame([(100 + i, l) for i, l in enumerate(entry_lines)],
                                    "entry_id bigint, line string")
    return sizes, entries


def test_plan_tiers(spark):
    sizes, _ = tables(spark)
    plan = {r["category"]: r for r in plan_tiers(sizes).collect()}
    assert plan["song"]["tier"] == "exact" and plan["song"]["capacity"] == -1
    assert plan["film"]["declared"] == 20001 and plan["film"]["capacity"] == 30000
    assert plan["app"]["declared"] == 12.0 and plan["app"]["tier"] == "exact"
    assert plan["three"]["declared"] == 5
    assert plan["novel"]["declared"] == 15
    assert "bad" not in plan and "only_one_field" not in plan
    assert plan["brand"]["bits"] == bloom.filter_bits(30000, 1e-7)
    assert plan["brand"]["hashes"] == bloom.filter_hashes(30000, plan["brand"]["bits"])


def test_parse_and_normalize(spark):
    sizes, entries = tables(spark)
    parsed = {r["entry_id"]: r for r in parse_entries(entries).collect()}
    assert parsed[102]["keyword"] == "keyword:"
    assert 103 not in parsed and 104 not in parsed
    assert parsed[111]["category"] == " song"
    terms = {r["entry_id"]: r for r in normalize_terms(parse_entries(entries), plan_tiers(sizes)).collect()}
    assert terms[100]["term"] == "hello" and terms[101]["term"] == "hello"
    assert 102 not in terms and 106 not in terms and 110 not in terms and 111 not in terms
    assert terms[107]["term"] == "big fish"
    assert terms[108]["term"] == "ａｃｍｅ"
    assert terms[109]["term"] == "a"
    assert len(terms[112]["term"]) == 60
    assert all(r["term"] for r in terms.values())


def test_lookup_equals_exact_membership(spark, scratch_dir):
    sizes, entries = tables(spark)
    d = Dictionary.build(sizes, entries)
    keys = spark.createDataFrame(
        [("HELLO",), ("hello ",), ("big fish",), ("ａｃｍｅ",), ("a",), (None,), ("",), ("zzz",),
         ("三体",)], "key string")
    got = {r["key"]: r["categories"] for r in d.lookup(keys, "key").collect()}
    assert got["HELLO"] == ["song"]
    assert got["hello "] == ["UNKNOWN"]
    assert got["big fish"] == ["film"]
    assert got["ａｃｍｅ"] == ["brand"]
    assert got["a"] == ["brand"]
    assert got[""] == ["UNKNOWN"] and got["zzz"] == ["UNKNOWN"]
    assert got["三体"] == ["novel"]
    assert None not in got
    loaded = Dictionary.load(spark.newSession(), d.save(scratch_dir + "/dict"))
    again = {r["key"]: r["categories"] for r in loaded.lookup(keys, "key").collect()}
    assert again == got


def test_bloom_no_false_negative_and_stable_bits(spark):
    n = 5000
    terms = spark.range(n).select(F.lit("big").alias("category"),
                                  F.concat(F.lit("t"), F.col("id").cast("string")).alias("term"))
    plan = spark.createDataFrame([("big", 10000, bloom.filter_bits(10000, 1e-7),
                                   bloom.filter_hashes(10000, bloom.filter_bits(10000, 1e-7)))],
                                 "category string, capacity int, bits long, hashes int")
    a = bloom.build(terms, plan)
    b = bloom.build(terms.repartition(13), plan)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = plan.collect()
    probes = spark.range(2 * n).select(F.concat(F.lit("t"), F.col("id").cast("string")).alias("k"))
    hits = bloom.contains(probes, "k", a, rows)
    members = hits.where(F.expr("cast(substring(k, 2) as int)") < n).count()
    assert members == n
    false_pos = hits.count() - members
    assert false_pos <= 1
    fill = bloom.fill(a, plan).first()["fill"]
    import math
    m, k = rows[0]["bits"], rows[0]["hashes"]
    assert abs(fill - (1 - math.exp(-k * n / m))) / (1 - math.exp(-k * n / m)) < 0.01


def test_refresh_equals_rebuild(spark):
    from sinoweave.plans import dictionary
    sizes, entries = tables(spark)
    full = Dictionary.build(sizes, entries)
    old = Dictionary.build(sizes, entries.where("entry_id <= 106"))
    new_terms = normalize_terms(parse_entries(entries.where("entry_id > 106")), old.plan)
    merged = old.exact.unionByName(dictionary.exact_tier(new_terms)).groupBy("category", "term") \
        .agg(F.sum("occurrences").cast("long").alias("occurrences"))
    assert merged.exceptAll(full.exact).count() == 0 and full.exact.exceptAll(merged).count() == 0
    mb = bloom.merge(old.filters, dictionary.bloom_tier(new_terms, old.plan))
    assert mb.exceptAll(full.filters).count() == 0 and full.filters.exceptAll(mb).count() == 0


def test_lower_median(spark):
    from sinoweave.plans.dictionary import lower_median
    ids = spark.range(1, 1002).select(F.col("id").alias("entry_id"))
    assert lower_median(ids, "entry_id") == 501
    assert lower_median(spark.range(1, 1001).select(F.col("id").alias("entry_id")), "entry_id") == 500
