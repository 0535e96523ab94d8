"""Feature engineering for the anomaly study: sphere coordinates, one-hot, min-max.

Fitting collects only column statistics (sorted level lists, minima and
maxima) to the driver; applying them is a projection of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sphere_columns(lat: Column, lon: Column, degrees: bool = True) -> list[Column]:
    """(sx, sy, sz) on the unit sphere. With ``degrees=False`` the values are used
    as radians directly, as the anomaly study does."""
    la, lo = (F.radians(lat), F.radians(lon)) if degrees else (lat, lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def fit_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted (by code point) distinct non-NULL levels of each categorical column."""
    if not cols:
        return {}
    row = df.agg(*[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


def fit_level_counts(df: DataFrame, cols: Sequence[str]) -> tuple[dict[str, list[tuple[str, int]]], int]:
    """Sorted (by code point) levels of each categorical column with their row
    counts, and the number of rows, from one grouped count over (column, level)."""
    n = df.count()
    if not cols:
        return {}, n
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "_c", "_v")
    counts = long.where(F.col("_v").isNotNull()).groupBy("_c", "_v").count().collect()
    out: dict[str, list[tuple[str, int]]] = {c: [] for c in cols}
    for r in counts:
        out[r["_c"]].append((r["_v"], r["count"]))
    return {c: sorted(v) for c, v in out.items()}, n


def scaled_one_hot_columns(levels: dict[str, list[tuple[str, int]]], n: int) -> list[tuple[str, Column]]:
    """Min-max scaled indicators: an indicator already spans 0 to 1, unless every
    row has that level, when it is constant and scales to 0."""
    out = []
    for c, lv in levels.items():
        for v, count in lv:
            e = F.lit(0.0) if count == n else F.when(F.col(c).cast("string") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
            out.append((f"{c}={v}", e))
    return out


def one_hot_columns(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """(feature name 'col=level', 0/1 double) for every level of every column, in order."""
    out = []
    for c, lv in levels.items():
        for v in lv:
            out.append((f"{c}={v}", F.when(F.col(c).cast("string") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))))
    return out


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of numeric (or boolean, as 0/1) columns in one pass."""
    if not cols:
        return {}
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def min_max_column(col: Column, lo: float | None, hi: float | None) -> Column:
    """(v - min) / (max - min), or 0 for a constant column."""
    v = col.cast("double")
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (v - F.lit(lo)) / F.lit(hi - lo)


@dataclass(frozen=True)
class FeatureProfile:
    """Which attributes of the star table form the feature vector."""

    coordinates: bool
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    threshold: float = 0.8


def assemble_features(
    df: DataFrame, profile: FeatureProfile, key: str = "record", degrees: bool = False
) -> tuple[DataFrame, list[str]]:
    """(key, latitude, longitude, features array<double>) and the feature names.

    Unscaled sphere coordinates come first (when the profile uses coordinates),
    then numeric/boolean attributes and one-hot blocks, each min-max scaled
    over all rows (0 for a constant element).
    """
    levels, n = fit_level_counts(df, profile.categorical)
    stats = fit_min_max(df, list(profile.numeric))
    numeric = [(c, min_max_column(F.col(c), *stats[c])) for c in profile.numeric]
    parts = numeric + scaled_one_hot_columns(levels, n)
    names = [name for name, _ in parts]
    elems = [e for _, e in parts]
    if profile.coordinates:
        elems = sphere_columns(F.col("latitude"), F.col("longitude"), degrees=degrees) + elems
        names = ["sx", "sy", "sz"] + names
    return df.select(key, "latitude", "longitude", F.array(*elems).alias("features")), names
