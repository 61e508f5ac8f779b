"""One schema for JSON lines of unknown shape, merged over all records, and a reader that applies it.

Spark merges the types of all records in one aggregate, with a partial result for each task; only the merged
type, whose size depends on the number of different fields, reaches the driver. The merged type then becomes one
that fits every value: numbers are bigint or double, and what doesn't agree is text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import has_content
from .profiles import accept_repeated_names, json_object_variant

KINDS = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}
OBJECT_TYPE = re.compile(r"`(?:[^`]|``)*`|\bOBJECT<")


def parse_objects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with content, and ``object``: the parsed line, or null if it isn't exactly one JSON object."""
    accept_repeated_names(lines.sparkSession)
    return lines.where(has_content(line_col)).withColumn("object", json_object_variant(F.col(line_col)))


def fitting_type(merged: T.DataType) -> T.DataType:
    """The type that holds all values of a merged type; fields ascend by code point."""
    if isinstance(merged, T.StructType):
        return T.StructType([T.StructField(f.name, fitting_type(f.dataType))
                             for f in sorted(merged.fields, key=lambda f: f.name)])
    if isinstance(merged, T.ArrayType):
        return T.ArrayType(fitting_type(merged.elementType))
    if isinstance(merged, (T.DecimalType, T.DoubleType, T.FloatType)):
        return T.DoubleType()
    return merged if isinstance(merged, (T.LongType, T.BooleanType)) else T.StringType()


def infer_schema(objects: DataFrame) -> T.StructType:
    """The schema that fits every record of parse_objects. No records give a schema without fields."""
    merged = objects.agg(F.schema_of_variant_agg("object")).first()[0]
    spelled = OBJECT_TYPE.sub(lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged)
    found = T.DataType.fromDDL(spelled)
    return fitting_type(found) if isinstance(found, T.StructType) else T.StructType()


def field_report(objects: DataFrame, schema: T.StructType) -> DataFrame:
    """``field, type, records, nulls, kinds, conflict`` of every field at the top of the records.

    ``kinds`` are the JSON kinds of the values that aren't null. Records are counted by field and kind first, so
    the table of counts is small.
    """
    spark = objects.sparkSession
    fields = objects.where("object is not null").lateralJoin(spark.tvf.variant_explode(F.col("object").outer()))
    shape = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = F.when(shape != "VOID", F.coalesce(F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])[shape],
                                              F.lit("number")))
    counts = fields.select(F.col("key").alias("field"), kind.alias("kind")).groupBy("field", "kind") \
        .agg(F.count("*").alias("n"))
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields], "field string, type string")
    report = counts.groupBy("field").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("kind").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.array_sort(F.collect_set("kind")).alias("kinds"))
    return types.join(report, "field").select(
        "field", "type", "records", "nulls", "kinds", (F.size("kinds") > 1).alias("conflict"))


def _storable(kind: T.DataType) -> T.DataType:
    """The type with text in place of objects that never have a field, which files can't hold."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _storable(f.dataType)) for f in kind.fields]) \
            if kind.fields else T.StringType()
    return T.ArrayType(_storable(kind.elementType)) if isinstance(kind, T.ArrayType) else kind


def _ddl(kind: T.DataType) -> str:
    if isinstance(kind, T.StructType):
        return "struct<" + ",".join(f"`{f.name.replace('`', '``')}`:{_ddl(f.dataType)}" for f in kind.fields) + ">"
    return f"array<{_ddl(kind.elementType)}>" if isinstance(kind, T.ArrayType) else kind.simpleString()


def read_objects(objects: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """``record`` with the fields of the schema, and ``corrupt``: the line where it isn't one JSON object.

    They replace the columns of the line and the parsed object; others stay. The fields lie inside ``record``,
    so they clash with no other column.
    """
    record = F.try_variant_get("object", "$", _ddl(_storable(schema)))
    return objects.select(
        *[F.col(f"`{c}`") for c in objects.columns if c not in (line_col, "object")], record.alias("record"),
        F.when(F.col("object").isNull(), F.col(line_col)).alias("corrupt"))
