"""Column profiles: NULL counts, distinct values and approximate distinct counts.

Each profile is one pass over the data: a single aggregate with one
expression per column (combined map-side), then an unpivot of that one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot_row(row_df: DataFrame, cols: Sequence[str], name: str, value: str) -> DataFrame:
    return row_df.unpivot([], list(cols), name, value)


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count, has_nulls) for each column; empty text is not NULL."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot_row(counts, cols, "column_name", "null_count").withColumn("has_nulls", F.col("null_count") > 0)


def distinct_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for each distinct value of each column, as text.

    NULL is a value of its own. The unpivot feeds one distinct aggregation
    keyed by (column, value), which combines map-side.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot([], list(cols), "column_name", "value").distinct()


def approx_distinct_profile(df: DataFrame, cols: Sequence[str] | None = None, log_size: int = 14) -> DataFrame:
    """(column_name, approx_distinct): estimated numbers of distinct non-NULL values, in one pass.

    Values are reduced to 64-bit hashes and unpivoted into (column_name, hash), so one theta
    sketch per column and task is merged map-side, however many columns there are. A sketch
    keeps up to ``2 ** log_size`` hashes: smaller sets are counted exactly, and larger ones
    with a standard error of ``2 ** (-log_size / 2)``, 0.8% by default.
    """
    cols = list(cols or df.columns)
    hashed = df.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias(c) for c in cols])
    return hashed.unpivot([], cols, "column_name", "h").groupBy("column_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("h", log_size)).alias("approx_distinct"))
