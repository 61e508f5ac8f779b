"""Category dictionary jobs: plan tiers, parse and clean entries, build, look up.

A category with a declared size above 10,000 terms keeps a Bloom filter; a
smaller one keeps its exact term list. Everything is a table:

* the plan: ``category, declared, tier, capacity, bits, hashes``;
* the exact tier: ``category, term, occurrences`` (sorted by category, term
  when saved, which is each category's sorted term list);
* the Bloom tier: ``category, block, bitmap`` (see operators.bloom).

Lookups lower-case the key and test both tiers for every category at once: an
equi-join against the exact terms and a probe of the Bloom blocks. A saved
dictionary is a folder with one Parquet table per part.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import has_content, lower_each, is_decimal, strip_ws
from ..operators import bloom
from ..session import checked_collect, memoized, new_work_dir
from ..tables import read_table

BLOOM_THRESHOLD = 10000   # declared sizes above this get a Bloom filter
CAPACITY_STEP = 10000     # Bloom capacities are rounded up to a multiple of this
FPP = 1e-7                # Bloom false-positive target
LABEL_CHARS = 8           # width of the field label cut from each keyword ("keyword:")


# ---------------------------------------------------------------- building blocks

def plan_tiers(sizes: DataFrame) -> DataFrame:
    """``category, declared, tier, capacity, bits, hashes`` from size lines."""
    lines = sizes.where(has_content("line"))
    fields = F.split(F.col("line"), "\t")
    count_s = strip_ws(F.element_at(fields, 2))
    parsed = lines.select(
        F.element_at(fields, 1).alias("category"),
        F.when(F.size(fields) >= 2, count_s).alias("count_s"))
    good = parsed.where(is_decimal(F.col("count_s")))
    declared = good.groupBy("category").agg(F.max(F.col("count_s").cast("double")).alias("declared"))
    is_bloom = F.col("declared") > BLOOM_THRESHOLD
    capacity = F.when(is_bloom, (F.ceil(F.col("declared") / CAPACITY_STEP) * CAPACITY_STEP)) \
        .otherwise(F.lit(-1)).cast("int")
    planned = declared.select(
        "category", "declared",
        F.when(is_bloom, "bloom").otherwise("exact").alias("tier"),
        capacity.alias("capacity"))
    bits = F.when(F.col("tier") == "bloom", bloom.bits_col(F.col("capacity"), FPP))
    return planned.withColumn("bits", bits).withColumn(
        "hashes", F.when(F.col("tier") == "bloom", bloom.hashes_col(F.col("capacity"), F.col("bits"))))


def parse_entries(entries: DataFrame) -> DataFrame:
    """``entry_id, category, keyword`` of lines with at least three fields.

    Lines split at every comma without quoting; empty fields at the end are
    dropped before counting.
    """
    lines = entries.where(has_content("line"))
    fields = F.split(F.regexp_replace(F.col("line"), r",+\z", ""), ",")
    return lines.select("entry_id", fields.alias("f")).where(F.size("f") >= 3).select(
        "entry_id", F.col("f")[0].alias("category"), F.col("f")[2].alias("keyword"))


def known_entries(parsed: DataFrame, plan: DataFrame) -> DataFrame:
    """Parsed entries whose category is planned, with the plan's tier.

    The plan has one row per declared category (a fixed-size lookup
    table), so the join broadcasts it.
    """
    return parsed.join(F.broadcast(plan.select("category", "tier")), "category")


def unknown_categories(parsed: DataFrame, plan: DataFrame) -> DataFrame:
    """``category, entries, first_entry_id`` of categories without a plan row."""
    rejected = parsed.join(F.broadcast(plan.select("category")), "category", "left_anti")
    return rejected.groupBy("category").agg(
        F.count(F.lit(1)).alias("entries"), F.min("entry_id").alias("first_entry_id"))


def normalize_terms(parsed: DataFrame, plan: DataFrame) -> DataFrame:
    """``entry_id, category, tier, term``: lower-cased keyword minus its label."""
    known = known_entries(parsed, plan)
    low = lower_each("keyword")
    return known.where(F.char_length(low) > LABEL_CHARS).select(
        "entry_id", "category", "tier",
        F.substring(low, F.lit(LABEL_CHARS + 1), F.char_length(low)).alias("term"))


def exact_tier(terms: DataFrame) -> DataFrame:
    """``category, term, occurrences`` of the exact-tier categories."""
    return terms.where(F.col("tier") == "exact").groupBy("category", "term").agg(
        F.count(F.lit(1)).alias("occurrences"))


def bloom_plan(plan: DataFrame) -> DataFrame:
    return plan.where(F.col("tier") == "bloom").select("category", "capacity", "bits", "hashes")


def bloom_tier(terms: DataFrame, plan: DataFrame) -> DataFrame:
    """``category, block, bitmap`` of every Bloom-tier category."""
    return bloom.build(terms.where(F.col("tier") == "bloom"), bloom_plan(plan))


class Dictionary:
    """The three tables of a built or loaded dictionary."""

    def __init__(self, plan: DataFrame, exact: DataFrame, filters: DataFrame):
        self.plan, self.exact, self.filters = plan, exact, filters

    @classmethod
    def build(cls, sizes: DataFrame, entries: DataFrame) -> "Dictionary":
        plan = plan_tiers(sizes)
        terms = normalize_terms(parse_entries(entries), plan)
        return cls(plan, exact_tier(terms), bloom_tier(terms, plan))

    def save(self, path: str) -> str:
        self.plan.write.mode("overwrite").parquet(os.path.join(path, "plan"))
        self.exact.orderBy("category", "term").write.mode("overwrite").parquet(
            os.path.join(path, "exact"))
        self.filters.write.mode("overwrite").parquet(os.path.join(path, "bloom"))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionary":
        return cls(spark.read.parquet(os.path.join(path, "plan")),
                   spark.read.parquet(os.path.join(path, "exact")),
                   spark.read.parquet(os.path.join(path, "bloom")))

    def hits(self, keys: DataFrame, key_col: str) -> DataFrame:
        """``key_col, category`` for each holding category of each (lower-cased) key."""
        exact = keys.join(self.exact.select(F.col("term").alias(key_col), "category"), key_col)
        plan_rows = checked_collect(bloom_plan(self.plan).select("category", "bits", "hashes"),
                                    what="Bloom plan")
        approx = bloom.contains(keys, key_col, self.filters, plan_rows)
        return exact.select(key_col, "category").unionByName(approx)

    def lookup(self, keys: DataFrame, key_col: str = "key") -> DataFrame:
        """``key_col, categories`` for each distinct non-null key as stored.

        Keys are lower-cased (not trimmed) for matching; categories are sorted
        and unique, or ['UNKNOWN'] when no category holds the key.
        """
        distinct_keys = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
        lowered = distinct_keys.select(lower_each(key_col).alias("lkey")).distinct()
        found = self.hits(lowered, "lkey").groupBy("lkey").agg(
            F.array_sort(F.collect_set("category")).alias("categories"))
        joined = distinct_keys.withColumn("lkey", lower_each(key_col)).join(found, "lkey", "left")
        return joined.select(
            key_col,
            F.coalesce("categories", F.array(F.lit("UNKNOWN"))).alias("categories"))


# ---------------------------------------------------------------- jobs

def _sizes(spark, data_dir):
    return read_table(spark, data_dir, "category_sizes")


def _entries(spark, data_dir):
    return read_table(spark, data_dir, "dict_entries")


def _terms(spark, data_dir):
    plan = plan_tiers(_sizes(spark, data_dir))
    return normalize_terms(parse_entries(_entries(spark, data_dir)), plan), plan


def dict_plan_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier and capacity of each declared category."""
    return plan_tiers(_sizes(spark, data_dir)).select("category", "declared", "tier", "capacity")


def dict_parse_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and keyword field of every dump line with three or more fields."""
    return parse_entries(_entries(spark, data_dir))


def dict_known_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of parsed entries that have no declared size (skipped by the build)."""
    return unknown_categories(parse_entries(_entries(spark, data_dir)),
                              plan_tiers(_sizes(spark, data_dir)))


def dict_normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased terms of known entries, with the category's tier."""
    terms, _ = _terms(spark, data_dir)
    return terms


def dict_build_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tier: term occurrences of each small category."""
    terms, _ = _terms(spark, data_dir)
    return exact_tier(terms)


def dict_build_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bloom tier: the blocks of each large category's filter, with its size."""
    terms, plan = _terms(spark, data_dir)
    filters = bloom_tier(terms, plan)
    sizes = bloom_plan(plan).withColumnRenamed("bits", "filter_bits")
    return filters.join(F.broadcast(sizes), "category").select(
        "category", "capacity", "filter_bits", "hashes", "block", "bitmap")


def dict_bloom_fpp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and expected false-positive rate of each Bloom filter as built."""
    terms, plan = _terms(spark, data_dir)
    bp = bloom_plan(plan)
    filters = bloom_tier(terms, plan)
    distinct = terms.where(F.col("tier") == "bloom").groupBy("category").agg(
        F.countDistinct("term").alias("distinct_terms"))
    filled = bloom.fill(filters, bp).select("category", "fill")
    return distinct.join(F.broadcast(bp), "category").join(filled, "category").select(
        "category", "capacity", "distinct_terms", "bits", "hashes", "fill",
        F.pow("fill", F.col("hashes")).alias("expected_fpp"))


def built_dictionary(spark: SparkSession, data_dir: str) -> str:
    """Folder of the dictionary built from a data folder (built once per application)."""
    def build():
        d = Dictionary.build(_sizes(spark, data_dir), _entries(spark, data_dir))
        path = d.save(new_work_dir(spark, "dictionary"))
        dict_known_categories(spark, data_dir).write.parquet(os.path.join(path, "unknown"))
        return path
    return memoized(spark, ("dictionary", data_dir), build)


def dict_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save both tiers; report entries and distinct terms per category.

    The entries of unknown categories, which the build skips, are listed in a table beside the saved
    tiers. The saved folder answers dict_lookup_keys.
    """
    path = built_dictionary(spark, data_dir)
    print(f"dictionary saved to {path}; its table unknown lists the categories without a declared size")
    terms, plan = _terms(spark, data_dir)
    counts = terms.groupBy("category").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("term").alias("distinct_terms"))
    return plan.join(counts, "category", "left").select(
        "category", "tier", "capacity",
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"))


def dict_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of every distinct lookup key, from the saved dictionary."""
    d = Dictionary.load(spark, built_dictionary(spark, data_dir))
    return d.lookup(read_table(spark, data_dir, "lookup_keys"), "key")


def dict_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dictionary, load it in a new session and answer the lookups."""
    path = Dictionary.build(_sizes(spark, data_dir), _entries(spark, data_dir)).save(
        new_work_dir(spark, "dictionary-roundtrip"))
    fresh = spark.newSession()
    d = Dictionary.load(fresh, path)
    return d.lookup(read_table(fresh, data_dir, "lookup_keys"), "key")


def dict_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared size against distinct terms present, with the tier they imply."""
    terms, plan = _terms(spark, data_dir)
    distinct = terms.groupBy("category").agg(F.countDistinct("term").alias("distinct_terms"))
    joined = plan.join(distinct, "category", "left").withColumn(
        "distinct_terms", F.coalesce("distinct_terms", F.lit(0)).cast("long"))
    actual = F.when(F.col("distinct_terms") > BLOOM_THRESHOLD, "bloom").otherwise("exact")
    return joined.select("category", "declared", "distinct_terms", actual.alias("actual_tier"),
                         (actual != F.col("tier")).alias("mismatch"))


def category_distinct_terms_approx(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per category (1% standard error)."""
    terms, _ = _terms(spark, data_dir)
    return terms.groupBy("category").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"))


def lower_median(ids: DataFrame, col: str) -> int | None:
    """Exact lower median of a unique id column, without sorting all of it.

    Approximate quantiles bracket the median's rank; only ids inside the
    bracket (a small share of the table) are ordered to pick the exact one.
    """
    n = ids.count()
    if n == 0:
        return None
    k = (n - 1) // 2  # 0-based rank of the lower median
    eps = 0.001
    lo_q, hi_q = max(0.0, k / n - 2 * eps), min(1.0, k / n + 2 * eps)
    lo, hi = ids.approxQuantile(col, [lo_q, hi_q], eps)
    below = ids.where(F.col(col) < lo).count()
    inside = ids.where((F.col(col) >= lo) & (F.col(col) <= hi))
    if not (below <= k < below + inside.count()):
        inside, below = ids, 0
    row = inside.orderBy(col).offset(k - below).limit(1).first()
    return row[0]


def dict_refresh_upsert(spark: SparkSession, data_dir: str,
                        cutoff: int | None = None) -> DataFrame:
    """Build from older lines, save, then merge only the newer lines into it.

    Lines with entry_id <= cutoff (default: the lower median id) form the
    first build. The update reads the saved tiers, builds the new lines'
    contribution with the same plan, and writes merged tiers: occurrences add
    up and Bloom blocks OR together, which equals a full rebuild.
    """
    entries = _entries(spark, data_dir)
    sizes = _sizes(spark, data_dir)
    if cutoff is None:
        cutoff = lower_median(entries.select("entry_id"), "entry_id")
    old = entries.where(F.col("entry_id") <= cutoff) if cutoff is not None else entries.limit(0)
    new = entries.where(F.col("entry_id") > cutoff) if cutoff is not None else entries
    base_path = Dictionary.build(sizes, old).save(new_work_dir(spark, "dictionary-base"))
    saved = Dictionary.load(spark, base_path)
    new_terms = normalize_terms(parse_entries(new), saved.plan)
    merged_exact = saved.exact.unionByName(exact_tier(new_terms)).groupBy("category", "term") \
        .agg(F.sum("occurrences").cast("long").alias("occurrences"))
    merged_bloom = bloom.merge(saved.filters, bloom_tier(new_terms, saved.plan))
    out_path = Dictionary(saved.plan, merged_exact, merged_bloom).save(
        new_work_dir(spark, "dictionary-updated"))
    return Dictionary.load(spark, out_path).exact.select("category", "term", "occurrences")


def corpus_term_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct corpus token that some category holds, with its count."""
    from .corpus import corpus_segment
    tokens = corpus_segment(spark, data_dir).select(F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    d = Dictionary.load(spark, built_dictionary(spark, data_dir))
    lowered = counts.select(lower_each("token").alias("lkey")).distinct()
    found = d.hits(lowered, "lkey").groupBy("lkey").agg(
        F.array_sort(F.collect_set("category")).alias("categories"))
    return counts.withColumn("lkey", lower_each("token")).join(found, "lkey").select(
        "token", "occurrences", "categories")


# DuckDB SQL (checks) for the deterministic dictionary jobs. The
# Bloom tier is checked by exact membership, which a filter at rate 1e-7
# matches barring a false positive.
_WS_STRIP = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PLAN_CTE = rf"""
size_fields AS (
  SELECT string_split(line, chr(9)) AS f FROM category_sizes
  WHERE regexp_matches(line, '[^\x00-\x20]')
),
size_counts AS (
  SELECT f[1] AS category, {_WS_STRIP.format("f[2]")} AS c FROM size_fields WHERE len(f) >= 2
),
plan AS (
  SELECT category, max(CAST(c AS DOUBLE)) AS declared,
         CASE WHEN max(CAST(c AS DOUBLE)) > 10000 THEN 'bloom' ELSE 'exact' END AS tier,
         CAST(CASE WHEN max(CAST(c AS DOUBLE)) > 10000
                   THEN ceil(max(CAST(c AS DOUBLE)) / 10000) * 10000 ELSE -1 END AS INTEGER) AS capacity
  FROM size_counts
  WHERE regexp_full_match(c, '{_DEC}') AND isfinite(TRY_CAST(c AS DOUBLE))
  GROUP BY category
),
entry_fields AS (
  SELECT entry_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM dict_entries
  WHERE regexp_matches(line, '[^\x00-\x20]')
),
parsed AS (SELECT entry_id, f[1] AS category, f[3] AS keyword FROM entry_fields WHERE len(f) >= 3),
terms AS (
  SELECT p.entry_id, p.category, plan.tier, substr(lower(p.keyword), 9) AS term
  FROM parsed p JOIN plan USING (category)
  WHERE length(lower(p.keyword)) > 8
)"""

DICT_PLAN_TIERS_SQL = f"WITH {PLAN_CTE} SELECT category, declared, tier, capacity FROM plan"

DICT_PARSE_ENTRIES_SQL = f"WITH {PLAN_CTE} SELECT entry_id, category, keyword FROM parsed"

DICT_KNOWN_CATEGORIES_SQL = f"""WITH {PLAN_CTE}
SELECT category, count(*) AS entries, min(entry_id) AS first_entry_id
FROM parsed WHERE category NOT IN (SELECT category FROM plan) GROUP BY category"""

DICT_NORMALIZE_TERMS_SQL = f"WITH {PLAN_CTE} SELECT entry_id, category, tier, term FROM terms"

DICT_BUILD_EXACT_SQL = f"""WITH {PLAN_CTE}
SELECT category, term, count(*) AS occurrences FROM terms WHERE tier = 'exact'
GROUP BY category, term"""

DICT_REFRESH_UPSERT_SQL = DICT_BUILD_EXACT_SQL

DICT_BUILD_SQL = f"""WITH {PLAN_CTE}
SELECT plan.category, plan.tier, plan.capacity,
       count(t.entry_id) AS entries, count(DISTINCT t.term) AS distinct_terms
FROM plan LEFT JOIN terms t USING (category)
GROUP BY plan.category, plan.tier, plan.capacity"""

DICT_SIZE_AUDIT_SQL = f"""WITH {PLAN_CTE},
d AS (SELECT category, count(DISTINCT term) AS n FROM terms GROUP BY category)
SELECT plan.category, plan.declared, coalesce(d.n, 0) AS distinct_terms,
       CASE WHEN coalesce(d.n, 0) > 10000 THEN 'bloom' ELSE 'exact' END AS actual_tier,
       (CASE WHEN coalesce(d.n, 0) > 10000 THEN 'bloom' ELSE 'exact' END) <> plan.tier AS mismatch
FROM plan LEFT JOIN d USING (category)"""

DICT_LOOKUP_KEYS_SQL = f"""WITH {PLAN_CTE},
keys AS (SELECT DISTINCT key FROM lookup_keys WHERE key IS NOT NULL),
hits AS (SELECT DISTINCT k.key, t.category FROM keys k JOIN terms t ON lower(k.key) = t.term)
SELECT k.key, coalesce((SELECT list_sort(list(h.category)) FROM hits h WHERE h.key = k.key),
                       ['UNKNOWN']) AS categories
FROM keys k"""

DICT_ROUNDTRIP_SQL = DICT_LOOKUP_KEYS_SQL
