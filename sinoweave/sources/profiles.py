"""JSON profile lines read with a fixed schema.

Parsing uses Spark's VARIANT type, so each field is typed by what the JSON text
holds: ``"age": "28"`` is a string, not an integer, and gives a null age instead
of a silently converted value. A line that is not exactly one JSON object is
kept whole in ``corrupt`` with every field null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import has_content, strip_ws
from ..functions.width import to_halfwidth

PROFILE_COLUMNS = ["record_id", "name", "age", "city", "tags", "contact", "corrupt"]


def accept_repeated_names(spark: SparkSession) -> None:
    """Let the last value of a name that an object repeats count, instead of rejecting the object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _typed(v: Column, path: str, json_type: str, spark_type: str) -> Column:
    got = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return F.when(got == json_type, F.variant_get(v, path, spark_type))


def json_object_variant(text: Column) -> Column:
    """The parsed object when text is exactly one JSON object, else null.

    The text is parsed inside brackets, so trailing tokens either fail to parse
    or add array elements; together with the last-character test this rejects
    lines such as ``{"a":1} x`` and ``{"a":1}}``.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    first = F.variant_get(wrapped, "$[0]", "variant")
    one = (F.schema_of_variant(wrapped).startswith("ARRAY")
           & F.variant_get(wrapped, "$[1]", "variant").isNull()
           & F.schema_of_variant(first).startswith("OBJECT")
           & alone.isNotNull() & strip_ws(text).endswith("}"))
    return F.when(F.coalesce(one, F.lit(False)), first)


def profile_fields(v: Column) -> list[Column]:
    """name, age, city, tags and contact columns from a parsed object."""
    tags = F.variant_get(v, "$.tags", "array<string>")
    tags_type = F.schema_of_variant(F.variant_get(v, "$.tags", "variant"))
    contact_type = F.schema_of_variant(F.variant_get(v, "$.contact", "variant"))
    contact = F.when(
        contact_type.startswith("OBJECT"),
        F.struct(_typed(v, "$.contact.level", "BIGINT", "bigint").alias("level"),
                 _typed(v, "$.contact.verified", "BOOLEAN", "boolean").alias("verified")))
    return [
        _typed(v, "$.name", "STRING", "string").alias("name"),
        _typed(v, "$.age", "BIGINT", "bigint").alias("age"),
        _typed(v, "$.city", "STRING", "string").alias("city"),
        F.when(tags_type.isin("ARRAY<STRING>", "ARRAY<VOID>"),
               F.when(F.forall(tags, lambda t: t.isNotNull()), tags)).alias("tags"),
        contact.alias("contact"),
    ]


def parse_profiles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per line with content: typed fields, or the line as corrupt."""
    accept_repeated_names(lines.sparkSession)
    kept = lines.where(has_content(line_col))
    with_v = kept.withColumn("v", json_object_variant(F.col(line_col)))
    return with_v.select(
        "record_id", *profile_fields(F.col("v")),
        F.when(F.col("v").isNull(), F.col(line_col)).alias("corrupt"))


def repair_profiles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Retry corrupt lines after width folding (opt-in repair).

    Only lines that parse_profiles marks corrupt are retried; their text is
    width-folded and parsed by the same rules.
    """
    corrupt = parse_profiles(lines, line_col).where(F.col("corrupt").isNotNull())
    v = json_object_variant(to_halfwidth(F.col("corrupt")))
    fixed = corrupt.select("record_id", v.alias("v"))
    fields = profile_fields(F.col("v"))
    return fixed.select("record_id", F.col("v").isNotNull().alias("repaired"),
                        fields[0], fields[1], fields[2])
