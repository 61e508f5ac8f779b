"""Session construction, shared storage and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table, in bytes, that the library ships to every task as a broadcast.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "sinoweave",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass no master and let spark-submit supply it; set
    spark.checkpoint.dir to a shared folder so jobs can cut lineage and keep
    stream checkpoints.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When the setting is missing and the session runs in local mode, a fresh
    folder is made under the system temp folder and recorded in the session,
    so later calls in the same session share it. On a cluster the setting is
    required, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sinoweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared root."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, by which jobs choose how many ranges to cut."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _file_system(spark: SparkSession, path: str):
    """(Hadoop file system, path) so that any storage Spark reads can be listed."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match the pattern, sorted."""
    files, where = _file_system(spark, pattern)
    return sorted(found.getPath().getName() for found in files.globStatus(where) or [])


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    files, where = _file_system(spark, path)
    return files.getContentSummary(where).getLength()


def folder_version(spark: SparkSession, data_dir: str) -> tuple:
    """Names, times and sizes of the tables in a folder; changes when files are added or replaced."""
    files, where = _file_system(spark, os.path.join(data_dir, "*.parquet"))
    return tuple((t.getPath().getName(), t.getModificationTime(), files.getContentSummary(t.getPath()).getLength())
                 for t in files.globStatus(where) or [])


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write df as Parquet under the shared root and read it back.

    Cuts lineage with a written table, so a lost executor re-reads files
    instead of recomputing a long plan.
    """
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def checked_collect(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES,
                    what: str = "table") -> list:
    """Collect a table that must be small, after proving that it is.

    The proof is a byte count computed on the executors (the UTF-8 length of every string, arrays and
    other nested values written out as text, plus 8 bytes per other value), so a
    table that grew past the limit raises instead of overloading the driver.
    """
    size_terms = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.ArrayType, T.MapType, T.StructType)):
            size_terms.append(F.coalesce(F.octet_length(c.cast("string")), F.lit(0)).cast("long") + 16)
        else:
            size_terms.append(F.lit(8).cast("long"))
    total = F.lit(0).cast("long")
    for t in size_terms:
        total = total + t
    row = df.agg(F.coalesce(F.sum(total), F.lit(0)).alias("bytes"),
                 F.count(F.lit(1)).alias("rows")).first()
    if row["bytes"] > limit_bytes:
        raise ValueError(
            f"{what} is {row['bytes']} bytes, above the broadcast limit of {limit_bytes}")
    return df.collect()


_MEMO: dict[tuple, object] = {}


def memoized(spark: SparkSession, key: tuple, build):
    """Reuse a result (a written table, a fitted model) within one application.

    ``key`` is the result's name, the data folder, and any settings. A result is built anew once the folder's
    tables have changed.

    Jobs that share an intermediate result, such as the segmented corpus or a
    trained embedding model, compute it once per application and input folder.
    """
    full = (spark.sparkContext.applicationId, *key, folder_version(spark, key[1]))
    if full not in _MEMO:
        _MEMO[full] = build()
    return _MEMO[full]
