"""Schema inference for JSON lines, against a plain Python version on records made up for the test."""

from __future__ import annotations

import json
import random

from pyspark.sql import types as T

from sinoweave.plans.profiles import json_schema_infer
from sinoweave.sources.json_schema import field_report, infer_schema, parse_objects, read_objects

ODD_LINES = ['{"a": 1, "a": "x"}', '{"a":1} x', '{"a":1}}', "[1]", "", "  ", None, '{"cut": ', "null", '"text"', "{}",
             '{"big": 9223372036854775808, "d.e": 1.5, "`q`": [[], [1, null]], "OBJECT<": {}}', '{"b": {}, "": null}']


def random_value(rnd: random.Random, depth: int):
    kind = rnd.randrange(8 if depth else 6)
    if kind < 6:
        return [None, True, rnd.randrange(-9, 9), rnd.random(), "word", 2 ** 63 - 1][kind]
    if kind == 6:
        return [random_value(rnd, depth - 1) for _ in range(rnd.randrange(3))]
    return {rnd.choice("xyZ"): random_value(rnd, depth - 1) for _ in range(rnd.randrange(3))}


def kind_of(value) -> str | None:
    if value is None:
        return None
    for types, kind in ((bool, "boolean"), ((int, float), "number"), (str, "string"), (list, "array")):
        if isinstance(value, types):
            return kind
    return "object"


def merged_type(values: list) -> str:
    values = [v for v in values if v is not None]
    kinds = {kind_of(v) for v in values}
    if len(kinds) != 1:
        return "string"
    kind = kinds.pop()
    if kind == "number":
        return "bigint" if all(isinstance(v, int) and -2 ** 63 <= v < 2 ** 63 for v in values) else "double"
    if kind == "array":
        return f"array<{merged_type([x for v in values for x in v])}>"
    if kind == "object":
        names = sorted({name for v in values for name in v})
        return "struct<" + ",".join(f"{n}:{merged_type([v[n] for v in values if n in v])}" for n in names) + ">"
    return kind


def parsed(line: str | None) -> dict | None:
    try:
        found = json.loads(line or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def expected(lines: list) -> dict:
    records = [r for r in map(parsed, lines) if r is not None]
    out = {}
    for name in {n for r in records for n in r}:
        values = [r[name] for r in records if name in r]
        kinds = sorted({kind_of(v) for v in values} - {None})
        out[name] = (merged_type(values), len(values), values.count(None), kinds, len(kinds) > 1)
    return out


def test_report_equals_a_plain_merge(spark):
    rnd = random.Random(5)
    for size in (0, 1, 4, 40):
        lines = [json.dumps({rnd.choice("abcdeF"): random_value(rnd, 2) for _ in range(rnd.randrange(5))})
                 for _ in range(size)] + (ODD_LINES if size != 4 else [])
        objects = parse_objects(spark.createDataFrame([(x,) for x in lines], "line string"))
        found = field_report(objects, infer_schema(objects)).collect()
        assert {r["field"]: tuple(r)[1:] for r in found} == expected(lines)


def test_reading_keeps_values_and_corrupt_lines(spark, scratch_dir):
    lines = ['{"n": 1, "m": "x", "o": {"k": [1, 2]}, "e": {}}', '{"n": 2.5, "m": 3, "o": null}', "{broken", "[2]", '{"n": 4, "n": 5}']
    objects = parse_objects(spark.createDataFrame(list(enumerate(lines)), "corrupt long, line string")
                            .withColumnRenamed("corrupt", "record_id"))
    schema = infer_schema(objects)
    assert schema["n"].dataType == T.DoubleType() and schema["m"].dataType == T.StringType()
    read_objects(objects, schema).write.parquet(f"{scratch_dir}/read")
    rows = {r["record_id"]: r for r in spark.read.parquet(f"{scratch_dir}/read").collect()}
    assert (rows[0]["record"]["n"], rows[0]["record"]["m"], rows[0]["record"]["o"]["k"]) == (1.0, "x", [1, 2])
    assert (rows[1]["record"]["n"], rows[1]["record"]["m"], rows[1]["record"]["o"]) == (2.5, "3", None)
    assert rows[4]["record"]["n"] == 5.0
    assert [rows[i]["corrupt"] for i in range(5)] == [None, None, "{broken", "[2]", None]
    assert rows[2]["record"] is None


def test_job_reports_the_profile_fields(spark, sf0001):
    rows = {r["field"]: r for r in json_schema_infer(spark, sf0001).collect()}
    assert rows["contact"]["type"] == "struct<level:bigint,verified:boolean>"
    assert rows["tags"]["type"] == "array<string>" and not rows["tags"]["conflict"]
    assert rows["age"]["type"] == "string" and rows["age"]["kinds"] == ["number", "string"]
