"""Evaluation metrics of scored tables as DataFrame aggregates.

Binary curves (ROC, precision-recall, F1 by threshold) need running totals of
positives and negatives over falling score. A window without a partition
would put every distinct score in one task, so the running totals are built
in three steps that all stay distributed:

1. one row per distinct score with its positive and negative counts (a hash
   aggregate with a map-side partial step, so a score held by a third of the
   rows costs one partial row per task);
2. the distinct scores are cut into score ranges by approximate quantiles,
   and each range gets the totals of all higher ranges (a table with one row
   per range, small by construction);
3. a window partitioned by range adds the running sum inside the range to the
   offset of higher ranges.

Multi-class and regression metrics are single aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions

def _score_ranges(points: DataFrame, score: str, ranges: int) -> list[float]:
    """Falling cut points that split the distinct scores into about ``ranges`` parts."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = points.approxQuantile(score, probs, 0.001)
    return sorted(set(c for c in cuts if c is not None), reverse=True)


def cumulative_counts(scored: DataFrame, label: str = "label", score: str = "score",
                      ranges: int | None = None) -> DataFrame:
    """One row per distinct score: ``threshold, tp, fp, point, P, N, prev_tp, prev_fp``.

    tp and fp count positives and negatives with score >= threshold; point
    numbers the distinct scores 1, 2, ... from the highest; P and N are the
    class totals, repeated on every row; prev_tp and prev_fp
    are the counts at the next higher score (0 at the highest). Positives are
    rows whose label is 1.
    """
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"))
    cuts = _score_ranges(per_score, "threshold", ranges or shuffle_partitions(scored))
    if cuts:
        cut_arr = F.array(*[F.lit(float(c)) for c in cuts])
        rng = F.size(F.filter(cut_arr, lambda c: c >= F.col("threshold")))
    else:
        rng = F.lit(0)
    ranged = per_score.withColumn("rng", rng.cast("int"))
    totals = ranged.groupBy("rng").agg(
        F.sum("pos").alias("r_pos"), F.sum("neg").alias("r_neg"),
        F.count(F.lit(1)).alias("r_n"))
    # Offsets of each range: totals of all ranges with higher scores, plus the
    # class totals. The table has at most len(cuts) + 1 rows, so ordered
    # windows over it are cheap.
    before = Window.orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = totals.select(
        "rng",
        F.coalesce(F.sum("r_pos").over(before), F.lit(0)).cast("long").alias("o_pos"),
        F.coalesce(F.sum("r_neg").over(before), F.lit(0)).cast("long").alias("o_neg"),
        F.coalesce(F.sum("r_n").over(before), F.lit(0)).cast("long").alias("o_n"),
        F.sum("r_pos").over(whole).cast("long").alias("P"),
        F.sum("r_neg").over(whole).cast("long").alias("N"))
    inside = Window.partitionBy("rng").orderBy(F.col("threshold").desc())
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(offsets), "rng")
    tp = F.col("o_pos") + F.sum("pos").over(running)
    fp = F.col("o_neg") + F.sum("neg").over(running)
    out = joined.select(
        "threshold", "rng",
        tp.alias("tp"), fp.alias("fp"),
        (F.col("o_n") + F.row_number().over(inside)).alias("point"),
        "o_pos", "o_neg", "pos", "neg", "P", "N")
    return out.select(
        "threshold", "tp", "fp", F.col("point").cast("int").alias("point"), "P", "N",
        (F.col("tp") - F.col("pos")).alias("prev_tp"),
        (F.col("fp") - F.col("neg")).alias("prev_fp"))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``point, threshold, fpr, tpr``: (0, 0), one point per distinct score
    from the highest, then (1, 1) once more. A rate with no divisor is null."""
    return roc_curve_of(cumulative_counts(scored, label, score))


def roc_curve_of(cum: DataFrame) -> DataFrame:
    """roc_curve from a cumulative_counts table."""
    inner = cum.select(
        "point", "threshold",
        _rate(F.col("fp"), F.col("N")).alias("fpr"),
        _rate(F.col("tp"), F.col("P")).alias("tpr"))
    ends = cum.agg(F.coalesce(F.max("point"), F.lit(0)).alias("m"),
                   F.coalesce(F.max("P"), F.lit(0)).alias("P"),
                   F.coalesce(F.max("N"), F.lit(0)).alias("N"))
    no_t = F.lit(None).cast("double").alias("threshold")
    first = ends.select(F.lit(0).alias("point"), no_t,
                        _rate(F.lit(0.0), F.col("N")).alias("fpr"),
                        _rate(F.lit(0.0), F.col("P")).alias("tpr"))
    last = ends.select((F.col("m") + 1).cast("int").alias("point"), no_t,
                       _rate(F.col("N").cast("double"), F.col("N")).alias("fpr"),
                       _rate(F.col("P").cast("double"), F.col("P")).alias("tpr"))
    return first.unionByName(inner).unionByName(last)


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``auc``: trapezoid area under the ROC curve; null without both classes."""
    return roc_area_of(cumulative_counts(scored, label, score))


def roc_area_of(cum: DataFrame) -> DataFrame:
    """area_under_roc from a cumulative_counts table."""
    # Each distinct score adds a trapezoid between its point and the previous
    # one; the closing (1, 1) points add nothing.
    area = cum.agg(F.sum((F.col("fp") - F.col("prev_fp")).cast("double")
                         * (F.col("tp") + F.col("prev_tp"))).alias("twice_area"),
                   F.max("P").alias("P"), F.max("N").alias("N"))
    return area.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("twice_area") / (F.lit(2.0) * F.col("P") * F.col("N"))).alias("auc"))


def area_under_pr(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``auc_pr``: trapezoid area under (recall, precision) points in falling
    score order, preceded by (0, precision at the highest score)."""
    return pr_area_of(cumulative_counts(scored, label, score))


def pr_area_of(cum: DataFrame) -> DataFrame:
    """area_under_pr from a cumulative_counts table."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_n = F.col("prev_tp") + F.col("prev_fp")
    prev_precision = F.when(prev_n > 0, F.col("prev_tp") / prev_n).otherwise(precision)
    seg = cum.select("P", ((F.col("tp") - F.col("prev_tp"))
                           * (precision + prev_precision) / 2.0).alias("seg"))
    area = seg.agg(F.sum("seg").alias("s"), F.max("P").alias("P"))
    return area.select(F.when(F.col("P") > 0, F.col("s") / F.col("P")).alias("auc_pr"))


def f1_by_threshold(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``threshold, tp, fp, f1`` with f1 = 2 tp / (tp + fp + P)."""
    return _f1(cumulative_counts(scored, label, score)).select("threshold", "tp", "fp", "f1")


def _f1(cum: DataFrame) -> DataFrame:
    f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(
        2.0 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P")))
    return cum.withColumn("f1", f1)


def best_threshold(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``threshold, f1, model_threshold``: the best F1 (ties to the highest
    threshold) and the cut a ``score > cut`` model needs to reproduce it."""
    return best_threshold_of(cumulative_counts(scored, label, score))


def best_threshold_of(cum: DataFrame) -> DataFrame:
    """best_threshold from a cumulative_counts table."""
    f1 = _f1(cum)
    best = f1.agg(F.max(F.struct("f1", "threshold", "point")).alias("b")).select(
        F.col("b.threshold").alias("threshold"), F.col("b.f1").alias("f1"),
        (F.col("b.point") + 1).alias("next_point")).where(F.col("threshold").isNotNull())
    # The next lower distinct score is the point after the best one.
    lower = f1.select(F.col("point").alias("next_point"), F.col("threshold").alias("next_lower"))
    joined = best.join(lower, "next_point", "left")
    return joined.select(
        "threshold", "f1",
        F.when(F.col("next_lower").isNull(), F.col("threshold") - 1.0)
        .otherwise((F.col("threshold") + F.col("next_lower")) / 2.0).alias("model_threshold"))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n``: one row per observed pair."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))


def accuracy(scored: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """``rows, accuracy, test_error``; the rates are null without rows."""
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.sum((F.col(label) == F.col(prediction)).cast("long")).alias("hits"))
    acc = F.when(F.col("rows") > 0, F.col("hits") / F.col("rows"))
    return agg.select("rows", acc.alias("accuracy"), (1.0 - acc).alias("test_error"))


def weighted_class_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """``weighted_precision, weighted_recall, f1`` weighted by true-class share."""
    cm = confusion_counts(scored, label, prediction)
    true_c = cm.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("true_n"))
    pred_c = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("pred_n"))
    hit_c = cm.where(F.col("label") == F.col("prediction")) \
        .select(F.col("label").alias("c"), F.col("n").alias("hit_n"))
    per = true_c.join(pred_c, "c", "left").join(hit_c, "c", "left").select(
        "c", "true_n",
        F.coalesce("pred_n", F.lit(0)).alias("pred_n"),
        F.coalesce("hit_n", F.lit(0)).alias("hit_n"))
    prec = F.when(F.col("pred_n") > 0, F.col("hit_n") / F.col("pred_n")).otherwise(0.0)
    rec = F.when(F.col("true_n") > 0, F.col("hit_n") / F.col("true_n")).otherwise(0.0)
    per = per.select("true_n", prec.alias("p"), rec.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0,
                2.0 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    per = per.select("true_n", "p", "r", f1.alias("f"))
    total = F.sum("true_n")
    return per.agg(
        (F.sum(F.col("p") * F.col("true_n")) / total).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("true_n")) / total).alias("weighted_recall"),
        (F.sum(F.col("f") * F.col("true_n")) / total).alias("f1"))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """``n, rmse, mae, r2`` of label against prediction.

    r2 = 1 - SSE / SST with SST = n * var_pop(label); null when all labels are
    equal. Everything is null when there are no rows.
    """
    e = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"), F.var_pop(label).alias("vp"),
        F.min(label).alias("lo"), F.max(label).alias("hi"))
    return agg.select(
        "n",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when((F.col("n") > 0) & (F.col("hi") > F.col("lo")),
               1.0 - F.col("sse") / (F.col("vp") * F.col("n"))).alias("r2"))


def residuals(scored: DataFrame, key: str, label: str = "label",
              prediction: str = "prediction") -> DataFrame:
    """``key, label, prediction, residual`` per row."""
    return scored.select(key, F.col(label).alias("label"), F.col(prediction).alias("prediction"),
                         (F.col(label) - F.col(prediction)).alias("residual"))
