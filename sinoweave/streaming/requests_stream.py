"""Streaming hourly request counts per client, tolerating requests three days late.

Requests arrive in ascending key_id order. A request is too late when its
time is more than 72 hours before the latest time of any request that arrived
before it (smaller key_id); it is dropped. Each micro-batch computes that
bound from the latest time of all earlier batches (kept in a one-row state
folder per batch) and a running maximum inside the batch. An hour's window closes once the
latest time is 72 hours past its end: its counts are written for good and its requests
let go. Requests of open windows pass from batch to batch, so a batch handles about three days
of requests, however long the stream runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.running import max_before
from ..session import materialize, new_work_dir
from .common import file_stream, read_batches, run_available, write_batch

LATENESS_HOURS = 72
OPEN_SCHEMA = "key_id bigint, window_start timestamp, client string, key string"
COUNT_SCHEMA = "window_start timestamp, client string, requests bigint, distinct_keys bigint"
STATE_SCHEMA = "max_us bigint"


def _count(requests: DataFrame) -> DataFrame:
    return requests.groupBy("window_start", "client").agg(
        F.countDistinct("key_id").alias("requests"), F.countDistinct("key").alias("distinct_keys"))


def _latest_time(spark: SparkSession, state_dir: str, batch_id: int):
    """The latest request time of all batches before batch_id, in microseconds since 1970."""
    states = read_batches(spark, state_dir, STATE_SCHEMA)
    return states.where(F.col("batch_id") < batch_id).agg(F.max("max_us")).first()[0]


def _open_requests(spark: SparkSession, open_dir: str, before: int) -> DataFrame:
    """Requests of open windows, as the newest batch before the given one left them."""
    batches = read_batches(spark, open_dir, OPEN_SCHEMA).where(F.col("batch_id") < before)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def hourly_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                  glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Count kept requests per hour and client over everything landed so far."""
    schema = spark.read.parquet(source_dir if glob is None else os.path.join(source_dir, glob)).schema
    open_dir, closed_dir, state_dir = (os.path.join(out_dir, part) for part in ("open", "closed", "state"))
    lateness = F.expr(f"INTERVAL {LATENESS_HOURS} HOURS")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reqs = batch.dropDuplicates(["key_id"]).select("key_id", "ts", "client", "key")
        carried = F.timestamp_micros(F.lit(_latest_time(session, state_dir, batch_id)).cast("long"))
        bounded = max_before(reqs, "key_id", "ts", "prior_max") \
            .withColumn("prior_max", F.greatest("prior_max", carried))
        kept = bounded.where(F.col("prior_max").isNull() | (F.col("ts") >= F.col("prior_max") - lateness))
        latest = reqs.agg(F.unix_micros(F.greatest(F.max("ts"), carried))).first()[0]
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
        requests = materialize(
            kept.select("key_id", hour.alias("window_start"), "client", "key")
            .unionByName(_open_requests(session, open_dir, batch_id)), session, "window-requests")
        closed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") \
            <= F.timestamp_micros(F.lit(latest).cast("long")) - lateness
        is_closed = F.coalesce(closed, F.lit(False))
        write_batch(_count(requests.where(is_closed)), closed_dir, batch_id)
        write_batch(requests.where(~is_closed), open_dir, batch_id)
        write_batch(session.createDataFrame([(latest,)], STATE_SCHEMA), state_dir, batch_id)

    run_available(file_stream(spark, source_dir, schema, glob, max_files), process, checkpoint)
    return hourly_counts(spark, out_dir)


def hourly_counts(spark: SparkSession, out_dir: str, closed_only: bool = False) -> DataFrame:
    """``window_start, client, requests, distinct_keys`` over all kept requests.

    With closed_only, only windows that no later request can change are returned. A batch writes its state
    last, and one that has none yet is left out.
    """
    done = read_batches(spark, os.path.join(out_dir, "state"), STATE_SCHEMA).agg(F.max("batch_id")).first()[0]
    end = 0 if done is None else done + 1
    closed = read_batches(spark, os.path.join(out_dir, "closed"), COUNT_SCHEMA) \
        .where(F.col("batch_id") < end).drop("batch_id")
    return closed if closed_only else closed.unionByName(
        _count(_open_requests(spark, os.path.join(out_dir, "open"), end)))


def stream_key_requests_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly request counts over the lookup_keys table of a data folder."""
    root = new_work_dir(spark, "stream-requests")
    return hourly_stream(spark, data_dir, os.path.join(root, "out"),
                         os.path.join(root, "checkpoint"), glob="lookup_keys.parque[t]")
