"""Readers: LIBSVM lines, dense point lines and JSON profile lines."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector

from sinoweave.sources.libsvm import parse_libsvm, read_vectors, write_vectors
from sinoweave.sources.points import parse_points
from sinoweave.sources.profiles import parse_profiles, repair_profiles


def test_libsvm(spark):
    lines = ["1 1:0.5 3:2", " 0  2:1e-3 ", "1 0:1", "1 2:1 2:3", "1 3:1 2:1", "x 1:1", "1 1=2",
             "1\t1:2", "nan 1:1", "1 1:abc", "", "   ", "2.5", "-1.0 10:-4.5"]
    df = spark.createDataFrame([(i, "d", l) for i, l in enumerate(lines)],
                               "sample_id long, dataset string, line string")
    got = {r["sample_id"]: r for r in parse_libsvm(df).collect()}
    assert got[0]["valid"] and got[0]["indices"] == [0, 2] and got[0]["values"] == [0.5, 2.0]
    assert got[1]["valid"] and got[1]["label"] == 0.0 and got[1]["indices"] == [1]
    for i in (2, 3, 4, 5, 6, 7, 8, 9, 10, 11):
        assert not got[i]["valid"] and got[i]["label"] is None and got[i]["indices"] is None
    assert got[12]["valid"] and got[12]["indices"] == [] and got[12]["label"] == 2.5
    assert got[13]["indices"] == [9] and got[13]["values"] == [-4.5]


def test_vectors_are_sparse(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "1 1:0.5 3:0 2000:2"), (2, "0")], "sample_id long, line string")
    write_vectors(parse_libsvm(lines), 2000, f"{scratch_dir}/vectors", "sample_id")
    assert {r["sample_id"]: r["features"] for r in read_vectors(spark, f"{scratch_dir}/vectors").collect()} == {
        1: SparseVector(2000, {0: 0.5, 1999: 2.0}), 2: SparseVector(2000, {})}


def test_points(spark):
    lines = ["1 2 3", "  1.5  -2e1 3 ", "1\t2\t3", "", "1 2", "1 2 O", "NaN 1 2", "1 2 3 4", ".5 5. +1"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "point_id long, line string")
    got = {r["point_id"]: r for r in parse_points(df).collect()}
    assert got[0]["features"] == [1.0, 2.0, 3.0]
    assert got[1]["features"] == [1.5, -20.0, 3.0]
    assert got[2]["valid"]
    assert [got[i]["valid"] for i in (3, 4, 5, 6, 7)] == [False] * 5
    assert got[8]["features"] == [0.5, 5.0, 1.0]


def test_profiles(spark):
    # Made-up profile lines for the test: a full-width colon, a quoted age,
    # a cut line, tags, contact, and trailing garbage.
    lines = ['{"name": "Li", "age": 30, "city": "oslet"}',
             '{"name": "Wu", "age"： 17, "city": "x"}',
             '{"name": "Ma", "age": "28"}',
             '{"name": "Qi", "age": 40, "tags": ["a", "b"], "contact": {"level": 2, "verified": true}}',
             '{"name": "cut", "age": 4',
             '{"a": 1} x',
             '  {"name": "pad"}  ',
             '{"age": null, "city": null}',
             '   ']
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "record_id long, line string")
    got = {r["record_id"]: r for r in parse_profiles(df).collect()}
    assert 8 not in got
    assert got[0]["age"] == 30 and got[0]["corrupt"] is None
    assert got[1]["corrupt"] == lines[1] and got[1]["name"] is None
    assert got[2]["age"] is None and got[2]["name"] == "Ma"
    assert got[3]["tags"] == ["a", "b"] and got[3]["contact"]["level"] == 2
    assert got[4]["corrupt"] is not None and got[5]["corrupt"] is not None
    assert got[6]["name"] == "pad" and got[6]["corrupt"] is None
    assert got[7]["age"] is None and got[7]["city"] is None and got[7]["corrupt"] is None
    fixed = {r["record_id"]: r for r in repair_profiles(df).collect()}
    assert fixed[1]["repaired"] and fixed[1]["age"] == 17 and fixed[1]["name"] == "Wu"
    assert not fixed[4]["repaired"] and fixed[4]["name"] is None
