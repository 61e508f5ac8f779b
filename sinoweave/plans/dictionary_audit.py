"""Uses of the category dictionary beside lookups: missing terms, typing errors, shared terms, and terms in
running text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import lower_each, strip_ws
from ..functions.width import to_halfwidth
from ..operators.mentions import find_terms
from ..operators.typos import one_typo_apart
from ..session import materialize
from ..tables import distinct_docs, distinct_requests
from .dictionary import PLAN_CTE, dict_normalize_terms


def _clean(term: str) -> Column:
    """A term as its spelling is compared: width-folded, trimmed, in lower case."""
    return lower_each(strip_ws(to_halfwidth(term)))


def clean_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, categories``: every different term as compared, with all categories that hold it, ascending."""
    terms = dict_normalize_terms(spark, data_dir).select(_clean("term").alias("term"), "category")
    return terms.where(F.length("term") > 0).groupBy("term").agg(
        F.array_sort(F.collect_set("category")).alias("categories"))


def corpus_dict_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary term in the running text of every document, with its places and categories.

    Terms are found wherever they stand, across word borders too. Folding and lower-casing go code point by code
    point, so places in the compared text are those in the body.
    """
    docs = distinct_docs(spark, data_dir, "body").select("doc_id", lower_each(to_halfwidth("body")).alias("text"))
    return find_terms(spark, docs, clean_terms(spark, data_dir))


def dict_suggest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary terms one typing error away from each requested term that the dictionary lacks."""
    asked = materialize(dict_missing_terms(spark, data_dir).select("key"), spark, "missing-terms")
    terms = materialize(clean_terms(spark, data_dir), spark, "clean-terms")
    return one_typo_apart(asked, terms, "key", "term").join(terms, "term").select("key", "term", "categories")


def dict_missing_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested terms that no category holds, with their demand.

    The comparison uses the entries themselves, since a Bloom filter could hide a missing term. Requests
    are summed by term first, so a popular one is a single row in the join.
    """
    asked = distinct_requests(spark, data_dir).withColumn("key", _clean("key")).where(F.length("key") > 0)
    demand = asked.groupBy("key").agg(
        F.count("*").alias("requests"), F.countDistinct("client").alias("clients"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    held = dict_normalize_terms(spark, data_dir).select(_clean("term").alias("key")).distinct()
    return demand.join(held, "key", "left_anti")


def dict_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories with common terms: how many they share, and the share of the smaller one.

    Terms held by the same set of categories are counted together, and pairs are formed from those few
    sets instead of from terms.
    """
    sets = dict_normalize_terms(spark, data_dir).groupBy("term") \
        .agg(F.array_sort(F.collect_set("category")).alias("categories")) \
        .groupBy("categories").agg(F.count("*").alias("terms"))
    sizes = sets.select(F.explode("categories").alias("category"), "terms") \
        .groupBy("category").agg(F.sum("terms").alias("terms"))
    firsts = sets.select("categories", "terms", F.posexplode("categories").alias("pos", "category_a"))
    pairs = firsts.select("category_a", "terms", F.explode(
        F.slice("categories", F.col("pos") + 2, F.size("categories"))).alias("category_b"))
    shared = pairs.groupBy("category_a", "category_b").agg(F.sum("terms").alias("shared_terms"))
    return shared.join(sizes.toDF("category_a", "terms_a"), "category_a") \
        .join(sizes.toDF("category_b", "terms_b"), "category_b") \
        .select("category_a", "category_b", "shared_terms", "terms_a", "terms_b",
                (F.col("shared_terms") / F.least("terms_a", "terms_b")).alias("overlap"))


# DuckDB SQL (checks).
_HALF = "".join(chr(c) for c in range(0x21, 0x7F)).replace("'", "''") + " "
_FULL = "".join(chr(c + 0xFEE0) for c in range(0x21, 0x7F)) + "\u3000"


def _clean_sql(column: str) -> str:
    return rf"lower(regexp_replace(translate({column}, '{_FULL}', '{_HALF}'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"


DICT_MISSING_TERMS_SQL = f"""WITH {PLAN_CTE},
asked AS (SELECT DISTINCT key_id, CAST(ts AS TIMESTAMP) AS ts, client, {_clean_sql("key")} AS key FROM lookup_keys)
SELECT key, count(*) AS requests, count(DISTINCT client) AS clients, min(ts) AS first_ts, max(ts) AS last_ts
FROM asked WHERE length(key) > 0 AND key NOT IN (SELECT {_clean_sql("term")} FROM terms)
GROUP BY key"""

DICT_CATEGORY_OVERLAP_SQL = f"""WITH {PLAN_CTE},
held AS (SELECT DISTINCT category, term FROM terms),
sizes AS (SELECT category, count(*) AS n FROM held GROUP BY category),
pairs AS (
  SELECT a.category AS a, b.category AS b, count(*) AS n
  FROM held a JOIN held b ON a.term = b.term AND a.category < b.category GROUP BY a.category, b.category
)
SELECT a AS category_a, b AS category_b, pairs.n AS shared_terms, x.n AS terms_a, y.n AS terms_b,
       pairs.n / least(x.n, y.n) AS overlap
FROM pairs JOIN sizes x ON x.category = a JOIN sizes y ON y.category = b"""
