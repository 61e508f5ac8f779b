"""Streaming area under the ROC curve for each block of arriving scores.

Spark keeps two quantile sketches for each block as stream state, one of the scores with label 1 and one of those
with label 0. A sketch has a bounded size however many scores it has seen, and the order in which they come
doesn't matter. The area is the chance that a positive score exceeds a negative one, ties counting one
half; it is read off the two sketches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.evaluation import largest_value_scores
from ..session import new_work_dir
from ..sources.libsvm import parse_libsvm
from .common import file_stream, latest_per_key, read_batches, run_available, write_batch

SKETCH_SIZE = 1_600      # scores kept at the sketch's top level; ranks are right within about 0.2 %
STEPS = 200              # quantiles of each class from which the area is summed
BLOCK_WIDTH = 1_000      # sample_ids in a block
SCHEMA = "first_id bigint, positives bigint, negatives bigint, auc double"


def with_areas(blocks: DataFrame) -> DataFrame:
    """Replace ``p`` and ``n``, the sketches of the positive and negative scores, by ``auc``.

    The area is the mean over all pairs of a positive and a negative quantile. It is null where a class is missing.
    """
    ranks = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    quantiles = blocks.select("first_id", "positives", "negatives", *[
        F.when(both, F.kll_sketch_get_quantile_double(c, ranks)).alias(c) for c in "pn"])
    won = F.aggregate("p", F.lit(0), lambda total, score: total + F.size(F.filter("n", lambda x: x < score))
                      + F.size(F.filter("n", lambda x: x <= score)))
    return quantiles.select("first_id", "positives", "negatives", (won / (2 * STEPS * STEPS)).alias("auc"))


def score_quality_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, width: int = BLOCK_WIDTH,
                         glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """``first_id, positives, negatives, auc`` of every block, over all sample lines landed so far.

    A block holds the sample_ids from first_id on, ``width`` of them. auc is null while one class is missing. A
    stopped job goes on from its checkpoint without losing a score or counting one twice.
    """
    schema = spark.read.parquet(source_dir if glob is None else os.path.join(source_dir, glob)).schema
    lines = file_stream(spark, source_dir, schema, glob, max_files).where("dataset = 'spam'")
    scored = largest_value_scores(parse_libsvm(lines).where("valid"))
    first = (F.floor(F.col("sample_id") / width) * width).cast("long")
    sketches = [F.kll_sketch_agg_double(F.when(F.col("label") == label, F.col("score")), F.lit(SKETCH_SIZE))
                for label in (1, 0)]
    blocks = scored.groupBy(first.alias("first_id")).agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"),
        sketches[0].alias("p"), sketches[1].alias("n"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_areas(batch), out_dir, batch_id)

    run_available(blocks, process, checkpoint, "update")
    return latest_per_key(read_batches(spark, out_dir, SCHEMA), "first_id")


def stream_score_quality(spark: SparkSession, data_dir: str, width: int = BLOCK_WIDTH) -> DataFrame:
    """Streaming area under the ROC curve per block, over the sample_lines table of a data folder."""
    root = new_work_dir(spark, "stream-quality")
    return score_quality_stream(spark, data_dir, os.path.join(root, "out"), os.path.join(root, "checkpoint"), width,
                                glob="sample_lines.parque[t]")
