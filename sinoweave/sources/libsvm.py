"""LIBSVM sample lines: ``label index:value index:value ...``.

Parsing happens in built-in expressions, so a malformed line never stops a job:
it is flagged ``valid = false`` with null label and arrays. File indices start
at 1; the parsed ``indices`` are 0-based.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import DECIMAL, is_decimal, strip_ws

_PAIR = rf"^([0-9]+):({DECIMAL})\z"


def parse_libsvm(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse LIBSVM lines; keeps every input column except the line.

    The stripped line is split at runs of spaces (a tab is not a separator).
    A line is valid when the first field is a finite number, every other field
    is INDEX:VALUE with INDEX >= 1 and VALUE finite, and indices strictly rise.
    """
    stripped = strip_ws(F.col(line_col))
    fields = F.split(stripped, " +")
    n = F.size(fields)
    label_s = F.element_at(fields, 1)
    pairs = F.slice(fields, 2, F.greatest(n - 1, F.lit(0)))
    pairs_ok = F.forall(
        pairs, lambda p: F.coalesce(
            p.rlike(_PAIR)
            & (F.abs(F.regexp_extract(p, _PAIR, 2).try_cast("double")) < F.lit(float("inf")))
            & (F.regexp_extract(p, _PAIR, 1).try_cast("int") >= 1), F.lit(False)))
    idx = F.transform(pairs, lambda p: F.regexp_extract(p, _PAIR, 1).try_cast("int") - 1)
    vals = F.transform(pairs, lambda p: F.regexp_extract(p, _PAIR, 2).try_cast("double"))
    valid = (F.char_length(stripped) > 0) & is_decimal(label_s) & pairs_ok
    others = [c for c in lines.columns if c != line_col]
    parsed = lines.select(*others, valid.alias("_ok"), label_s.alias("_label"),
                          idx.alias("_idx"), vals.alias("_vals"))
    m = F.greatest(F.size("_idx") - 1, F.lit(0))
    rising = F.forall(F.zip_with(F.slice("_idx", 1, m), F.slice("_idx", 2, m),
                                 lambda a, b: b > a), lambda x: x)
    ok = F.col("_ok") & F.coalesce(rising, F.lit(False))
    return parsed.select(
        *others,
        ok.alias("valid"),
        F.when(ok, F.col("_label").try_cast("double")).alias("label"),
        F.when(ok, F.col("_idx")).cast("array<int>").alias("indices"),
        F.when(ok, F.col("_vals")).cast("array<double>").alias("values"),
    )


def feature_count(parsed: DataFrame, least: int = 0) -> int:
    """Vector width that holds every feature present, and at least ``least``."""
    top = parsed.agg(F.max(F.array_max("indices"))).first()[0]
    return max(least, 0 if top is None else top + 1)


def write_vectors(parsed: DataFrame, num_features: int, path: str, *columns: str) -> None:
    """Write the named columns and ``features``, the sparse vector of ``indices`` and ``values``.

    A vector is stored as its four fields, which built-in expressions can fill, and ``read_vectors`` reads these as an
    ML vector. So no row is ever as wide as the vector, and none passes through Python. Values of zero are left out.
    """
    entries = F.filter(F.arrays_zip("indices", "values"), lambda e: e["values"] != 0)
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(num_features).cast("int").alias("size"),
                      entries["indices"].alias("indices"), entries["values"].alias("values"))
    parsed.select(*columns, vector.alias("features")).write.parquet(path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_vectors``, with ``features`` as an ML vector."""
    stored = spark.read.parquet(path).schema
    return spark.read.schema(T.StructType([
        T.StructField("features", VectorUDT()) if f.name == "features" else f for f in stored])).parquet(path)
