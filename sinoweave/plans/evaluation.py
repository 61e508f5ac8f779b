"""Evaluation jobs over the labelled LIBSVM samples.

Each job builds a scored set straight from sample_lines with a fixed scoring
rule (so the metrics can be checked without a trained model) and reports one
metric table. The same operators score model output in the model jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..session import memoized, new_work_dir
from ..sources.libsvm import parse_libsvm
from ..tables import read_table


def parsed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """sample_lines parsed once per application and folder, written under the shared root.

    The parse is the costly part of every sample job (regular expressions over
    each INDEX:VALUE pair), so the jobs share one written copy; it is also a
    lineage cut that a lost executor recovers from by reading files.
    """
    def build():
        path = new_work_dir(spark, "parsed-samples")
        parse_libsvm(read_table(spark, data_dir, "sample_lines")).write.mode("overwrite").parquet(path)
        return path
    return spark.read.parquet(memoized(spark, ("parsed-samples", data_dir), build))


def read_samples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Valid parsed rows of one data set."""
    return parsed_samples(spark, data_dir).where((F.col("dataset") == dataset) & F.col("valid"))


def largest_value_scores(parsed: DataFrame) -> DataFrame:
    """``sample_id, label, score`` of parsed samples: the score is the largest value (0.0 if none)."""
    return parsed.select("sample_id", "label", F.coalesce(F.array_max("values"), F.lit(0.0)).alias("score"))


def binary_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 'spam' samples: label, and score = the largest value (0.0 if none)."""
    return largest_value_scores(read_samples(spark, data_dir, "spam"))


def multiclass_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 'grade' samples: label, and a prediction banded by the largest value."""
    s = read_samples(spark, data_dir, "grade")
    top = F.array_max("values")
    pred = F.when(top.isNull() | (top < 0.5), 1.0).when(top < 1.5, 2.0).otherwise(3.0)
    return s.select("sample_id", "label", pred.alias("prediction"))


def regression_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 'regress' samples: label, and prediction = the sum of values."""
    s = read_samples(spark, data_dir, "regress")
    total = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x)
    return s.select("sample_id", "label", total.alias("prediction"))


def scan_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample line parsed: label, 0-based indices and values, or valid = false."""
    return parsed_samples(spark, data_dir).select(
        "sample_id", "dataset", "valid", "label", "indices", "values")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(binary_scored(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.area_under_roc(binary_scored(spark, data_dir))


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.area_under_pr(binary_scored(spark, data_dir))


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.f1_by_threshold(binary_scored(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_threshold(binary_scored(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(multiclass_scored(spark, data_dir))


def weighted_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_class_metrics(multiclass_scored(spark, data_dir))


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.residuals(regression_scored(spark, data_dir), "sample_id")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(regression_scored(spark, data_dir))


# DuckDB SQL (checks) for the evaluation jobs. VALID_SAMPLES parses
# sample_lines by the same rules as parse_libsvm: strip code points up to
# U+0020, split at runs of spaces, a finite decimal label, then INDEX:VALUE
# pairs with INDEX >= 1 and strictly rising.
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
VALID_SAMPLES = rf"""
parsed AS (
  SELECT sample_id, dataset,
         string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +') AS f,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM sample_lines
),
checked AS (
  SELECT sample_id, dataset, f,
         length(s) > 0
         AND regexp_full_match(f[1], '{_DEC}')
         AND isfinite(TRY_CAST(f[1] AS DOUBLE))
         AND list_bool_and(list_transform(f[2:], lambda p:
               regexp_full_match(p, '([0-9]+):({_DEC})')
               AND TRY_CAST(split_part(p, ':', 1) AS BIGINT) >= 1
               AND isfinite(TRY_CAST(split_part(p, ':', 2) AS DOUBLE)))) IS NOT FALSE AS ok,
         list_transform(f[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS BIGINT) - 1) AS idx,
         list_transform(f[2:], lambda p: TRY_CAST(split_part(p, ':', 2) AS DOUBLE)) AS vals
  FROM parsed
),
valid_samples AS (
  SELECT sample_id, dataset, CAST(f[1] AS DOUBLE) AS label, idx, vals
  FROM checked
  WHERE ok AND (len(idx) <= 1 OR list_bool_and(list_transform(range(2, len(idx) + 1),
                                                    lambda i: idx[i] > idx[i - 1])))
)"""

BINARY_SCORED = f"""{VALID_SAMPLES},
scored AS (
  SELECT sample_id, label, coalesce(list_max(vals), 0.0) AS score
  FROM valid_samples WHERE dataset = 'spam'
),
totals AS (SELECT sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS P,
                  sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS N FROM scored),
per_score AS (
  SELECT score AS threshold, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM scored GROUP BY score
),
cum AS (
  SELECT threshold,
         sum(pos) OVER (ORDER BY threshold DESC) AS tp,
         sum(neg) OVER (ORDER BY threshold DESC) AS fp,
         row_number() OVER (ORDER BY threshold DESC) AS point
  FROM per_score
)"""

ROC_CURVE_SQL = f"""WITH {BINARY_SCORED}
SELECT 0 AS point, NULL::DOUBLE AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM totals
UNION ALL
SELECT point, threshold, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
FROM cum, totals
UNION ALL
SELECT (SELECT coalesce(max(point), 0) FROM cum) + 1, NULL,
       CASE WHEN N > 0 THEN 1.0 END, CASE WHEN P > 0 THEN 1.0 END FROM totals"""

AREA_UNDER_ROC_SQL = f"""WITH {BINARY_SCORED},
pos AS (SELECT score, count(*) AS c FROM scored WHERE label = 1 GROUP BY score),
neg AS (SELECT score, count(*) AS c FROM scored WHERE label <> 1 GROUP BY score),
wins AS (
  SELECT sum(pos.c * neg.c * CASE WHEN pos.score > neg.score THEN 1.0
                                  WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END) AS w
  FROM pos, neg
)
SELECT CASE WHEN P > 0 AND N > 0 THEN w / (P * N) END AS auc FROM totals, wins"""

AREA_UNDER_PR_SQL = f"""WITH {BINARY_SCORED},
pts AS (
  SELECT point, tp, tp / (tp + fp) AS prec,
         coalesce(lag(tp) OVER (ORDER BY point), 0) AS prev_tp,
         coalesce(lag(tp / (tp + fp)) OVER (ORDER BY point), tp / (tp + fp)) AS prev_prec
  FROM cum
)
SELECT CASE WHEN P > 0 THEN (SELECT sum((tp - prev_tp) * (prec + prev_prec) / 2.0) FROM pts) / P END
  AS auc_pr FROM totals"""

F1_BY_THRESHOLD_SQL = f"""WITH {BINARY_SCORED}
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + P) END AS f1
FROM cum, totals"""

BEST_THRESHOLD_SQL = f"""WITH {BINARY_SCORED},
f AS (SELECT threshold, point, CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + P) END AS f1
      FROM cum, totals),
b AS (SELECT threshold, f1 FROM f ORDER BY f1 DESC, threshold DESC LIMIT 1)
SELECT b.threshold, b.f1,
       coalesce((b.threshold + (SELECT max(threshold) FROM f WHERE threshold < b.threshold)) / 2.0,
                b.threshold - 1.0) AS model_threshold
FROM b"""

MULTICLASS_SCORED = f"""{VALID_SAMPLES},
scored AS (
  SELECT sample_id, label,
         CASE WHEN list_max(vals) IS NULL OR list_max(vals) < 0.5 THEN 1.0
              WHEN list_max(vals) < 1.5 THEN 2.0 ELSE 3.0 END AS prediction
  FROM valid_samples WHERE dataset = 'grade'
)"""

ACCURACY_SQL = f"""WITH {MULTICLASS_SCORED}
SELECT count(*) AS rows,
       avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS test_error
FROM scored"""

WEIGHTED_CLASS_METRICS_SQL = f"""WITH {MULTICLASS_SCORED},
per AS (
  SELECT c, true_n,
         CASE WHEN pred_n > 0 THEN hit_n / pred_n ELSE 0.0 END AS p,
         CASE WHEN true_n > 0 THEN hit_n / true_n ELSE 0.0 END AS r
  FROM (
    SELECT t.c, t.true_n,
           (SELECT count(*) FROM scored s WHERE s.prediction = t.c) AS pred_n,
           (SELECT count(*) FROM scored s WHERE s.prediction = t.c AND s.label = t.c) AS hit_n
    FROM (SELECT label AS c, count(*) AS true_n FROM scored GROUP BY label) t
  )
)
SELECT sum(p * true_n) / sum(true_n) AS weighted_precision,
       sum(r * true_n) / sum(true_n) AS weighted_recall,
       sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END * true_n) / sum(true_n) AS f1
FROM per"""

REGRESSION_SCORED = f"""{VALID_SAMPLES},
scored AS (
  SELECT sample_id, label, coalesce(list_sum(vals), 0.0) AS prediction
  FROM valid_samples WHERE dataset = 'regress'
)"""

REGRESSION_RESIDUALS_SQL = f"""WITH {REGRESSION_SCORED}
SELECT sample_id, label, prediction, label - prediction AS residual FROM scored"""

REGRESSION_METRICS_SQL = f"""WITH {REGRESSION_SCORED}
SELECT count(*) AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       avg(abs(label - prediction)) AS mae,
       CASE WHEN max(label) > min(label) THEN
         1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM scored"""

SCAN_LIBSVM_SQL = f"""WITH {VALID_SAMPLES}
SELECT s.sample_id, s.dataset, v.sample_id IS NOT NULL AS valid, v.label,
       CAST(v.idx AS INTEGER[]) AS indices, v.vals AS "values"
FROM sample_lines s LEFT JOIN valid_samples v USING (sample_id)"""
