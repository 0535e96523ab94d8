"""Constraint and key validation as DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    """Declarative CHECK / NOT NULL rules of one table."""

    not_null: Sequence[str]
    non_empty: Sequence[str] = ()
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)


def violation_array(rules: TableRules) -> Column:
    """Array of broken rule names ('col:null', 'col:empty', 'col:range') of a row.

    A NULL passes every rule except NOT NULL, as SQL CHECK constraints do.
    """
    checks: list[Column] = []
    for c in rules.not_null:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}:null")))
    for c in rules.non_empty:
        checks.append(F.when(F.col(c) == "", F.lit(f"{c}:empty")))
    for c, (lo, hi) in rules.ranges.items():
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(c) > F.lit(hi))
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f"{c}:range")))
    return F.array_compact(F.array(*checks))


def check_constraints(df: DataFrame, table_name: str, row_id: Column, rules: TableRules) -> DataFrame:
    """One row per (table_name, row_id, rule) broken; a narrow, shuffle-free pass."""
    return df.select(
        F.lit(table_name).alias("table_name"), row_id.cast("string").alias("row_id"), F.explode(violation_array(rules)).alias("rule")
    )


def split_valid(df: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """Split rows into those breaking no rule and those breaking one (with ``violations``)."""
    tagged = df.withColumn("violations", violation_array(rules))
    return tagged.where(F.size("violations") == 0).drop("violations"), tagged.where(F.size("violations") > 0)


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values occurring more than once (problem 'duplicate')."""
    return (
        df.groupBy(key).count().where(F.col("count") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                F.col(key).cast("long").alias("key_value"), F.lit("duplicate").alias("problem"))
    )


def orphan_keys(fact: DataFrame, fact_table: str, fk: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct foreign-key values of ``fact`` with no row in ``dim`` (problem 'orphan').

    The fact side is reduced to distinct keys (map-side combined) before a
    left anti join, so a hot key costs one row.
    """
    keys = fact.select(F.col(fk).alias("_k")).distinct()
    return (
        keys.join(dim.select(F.col(dim_key).alias("_k")), "_k", "left_anti")
        .select(F.lit(fact_table).alias("table_name"), F.lit(fk).alias("key_column"),
                F.col("_k").cast("long").alias("key_value"), F.lit("orphan").alias("problem"))
    )
