"""Dense point lines: space-separated numbers, one point per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_decimal, split_ws


def parse_points(lines: DataFrame, dims: int = 3, line_col: str = "line") -> DataFrame:
    """Parse point lines into ``valid`` and ``features array<double>``.

    The line is stripped of white space (code points up to U+0020) and split
    at runs of it. A line is valid when it holds exactly ``dims`` finite
    decimal numbers; otherwise features is null. Other columns are kept.
    """
    fields = split_ws(F.col(line_col))
    valid = (F.size(fields) == dims) & F.forall(fields, lambda s: is_decimal(s))
    return lines.withColumn("valid", valid).withColumn(
        "features",
        F.when(F.col("valid"), F.transform(fields, lambda s: s.try_cast("double")))
        .cast("array<double>"))
