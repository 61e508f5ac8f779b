"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a bigint, b bigint).

    The component is its smallest node. Each pass gives a node the smallest label among
    its neighbours and then the label of that label, so distances shrink by more than half; passes
    end when no label changes. Labels are written to shared storage after each
    pass, which cuts the lineage and survives lost executors.
    """
    both = links.where("a <> b").select("a", "b")
    both = materialize(both.union(both.select("b", "a")).distinct(), spark, "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")), spark, "labels")
    while True:
        seen = both.join(labels.select(F.col("node").alias("b"), "component"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        moved = labels.join(seen, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        step = materialize(moved.join(jump, "via").select(
            "node", "old", F.least("via", "next").alias("component")), spark, "labels")
        labels = step.select("node", "component")
        if step.where("old <> component").isEmpty():
            return labels
