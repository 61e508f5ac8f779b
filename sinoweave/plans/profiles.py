"""JSON profile jobs: fixed-schema scan, opt-in repair, SQL with user functions.

The profile table is read once with a fixed schema (sources.profiles); the SQL
jobs register it as a temporary view and define two SQL functions whose
bodies are built-in expressions, so the optimizer inlines them into a plain
projection that stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.json_schema import field_report, infer_schema, parse_objects, read_objects
from ..sources.profiles import parse_profiles, repair_profiles
from ..tables import read_table

VIEW = "profiles"

# SQL functions of the profile query: name length in code points, and the
# adult test (null age gives null).
NAME_LEN_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION name_len(s STRING) RETURNS INT "
    "RETURN char_length(s)")
IS_ADULT_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION is_adult(age BIGINT) RETURNS BOOLEAN "
    "RETURN age >= 18")

PROFILE_QUERY = f"""
SELECT record_id, name, age, name_len(name) AS name_len, is_adult(age) AS is_adult
FROM {VIEW}"""

CITY_QUERY = f"""
SELECT city, count(*) AS profiles, count_if(age >= 18) AS adults, avg(age) AS avg_age
FROM {VIEW} GROUP BY city"""


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows that parsed (corrupt is null)."""
    parsed = parse_profiles(read_table(spark, data_dir, "profile_lines"))
    return parsed.where(F.col("corrupt").isNull()).drop("corrupt")


def register(spark: SparkSession, data_dir: str) -> None:
    """Register the records as the ``profiles`` view and the two SQL functions."""
    records(spark, data_dir).createOrReplaceTempView(VIEW)
    spark.sql(NAME_LEN_FUNCTION)
    spark.sql(IS_ADULT_FUNCTION)


def name_len(col: Column) -> Column:
    """Column form of the name_len SQL function."""
    return F.char_length(col).cast("int")


def is_adult(col: Column) -> Column:
    """Column form of the is_adult SQL function."""
    return col >= 18


def json_profile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-schema scan of profile lines; unparsable lines kept as corrupt."""
    return parse_profiles(read_table(spark, data_dir, "profile_lines"))


def json_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one schema from all profile lines, read them with it, and report its fields and their conflicts.

    The lines are written as a table with the inferred fields; those that aren't one JSON object stay in its
    column corrupt.
    """
    objects = parse_objects(read_table(spark, data_dir, "profile_lines"))
    schema = infer_schema(objects)
    path = new_work_dir(spark, "profiles-by-inferred-schema")
    read_objects(objects, schema).write.parquet(path)
    print(f"profiles read with the inferred schema, written to {path}")
    return field_report(objects, schema)


def json_repair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt lines retried after width folding."""
    return repair_profiles(read_table(spark, data_dir, "profile_lines"))


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and a sum of their hashes; equal for equal rows in any order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first())


def profile_udf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name length and adult flag of every record, through SQL and the view.

    The same query is answered through column expressions too; the job stops if the two differ.
    """
    register(spark, data_dir)
    answer = spark.sql(PROFILE_QUERY)
    if _digest(answer) != _digest(profile_udf_columns(spark, data_dir)):
        raise RuntimeError("the SQL text and the column expressions give different rows")
    return answer


def profile_udf_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same query as profile_udf_query, written with column expressions."""
    r = records(spark, data_dir)
    return r.select("record_id", "name", "age", name_len(F.col("name")).alias("name_len"),
                    is_adult(F.col("age")).alias("is_adult"))


def filter_equal(spark: SparkSession, data_dir: str, value: str | None = "oslet",
                 ignore_case: bool = True) -> DataFrame:
    """Records whose city equals value, nulls matching nulls, optionally caseless."""
    r = records(spark, data_dir)
    city, v = F.col("city"), F.lit(value).cast("string")
    if ignore_case:
        city, v = F.lower(city), F.lower(v)
    return r.where(city.eqNullSafe(v)).select("record_id", "city")


def sql_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles, adults and mean age per city, as SQL over the view."""
    register(spark, data_dir)
    return spark.sql(CITY_QUERY)


# DuckDB SQL (checks). A line is one JSON object when DuckDB parses
# it as a value of type OBJECT; field types follow the JSON text.
RECORDS_CTE = r"""
lines AS (SELECT record_id, line FROM profile_lines WHERE regexp_matches(line, '[^\x00-\x20]')),
objs AS (
  SELECT record_id, line, json_valid(line) AND json_type(line) = 'OBJECT' AS ok FROM lines
),
scan AS (
  SELECT record_id,
         CASE WHEN ok AND json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
         CASE WHEN ok AND json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
              THEN CAST(line ->> '$.age' AS BIGINT) END AS age,
         CASE WHEN ok AND json_type(line, '$.city') = 'VARCHAR' THEN line ->> '$.city' END AS city,
         CASE WHEN ok THEN NULL ELSE line END AS corrupt
  FROM objs
),
records AS (SELECT * FROM scan WHERE corrupt IS NULL)"""

PROFILE_UDF_QUERY_SQL = f"""WITH {RECORDS_CTE}
SELECT record_id, name, age, CAST(length(name) AS INTEGER) AS name_len, age >= 18 AS is_adult
FROM records"""

FILTER_EQUAL_SQL = f"""WITH {RECORDS_CTE}
SELECT record_id, city FROM records WHERE lower(city) IS NOT DISTINCT FROM lower('oslet')"""

SQL_VIEW_QUERY_SQL = f"""WITH {RECORDS_CTE}
SELECT city, count(*) AS profiles, count(*) FILTER (WHERE age >= 18) AS adults,
       avg(age) AS avg_age
FROM records GROUP BY city"""
