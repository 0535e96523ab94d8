"""Constraint and key checks on small made-up mart tables with planted faults, and distinct counts."""

from pyspark.sql import functions as F

from roadmart.operators.profile import approx_distinct_profile
from roadmart.operators.validate import TableRules, check_constraints, split_valid
from roadmart.plans.quality import FOREIGN_KEYS, PRIMARY_KEYS, key_violations


def test_every_broken_rule_is_listed(spark):
    rows = spark.createDataFrame(
        [("ok", "x", 5.0), ("null", None, 5.0), ("empty", "", None), ("low", "x", -1.5), ("high", "", 11.0), ("edge", "x", 10.0)],
        "id string, name string, size double")
    rules = TableRules(not_null=["name"], non_empty=["name"], ranges={"size": (-1, 10)})
    found = {tuple(r) for r in check_constraints(rows, "t", F.col("id"), rules).collect()}
    assert found == {("t", "null", "name:null"), ("t", "empty", "name:empty"), ("t", "low", "size:range"),
                     ("t", "high", "name:empty"), ("t", "high", "size:range")}
    valid, broken = split_valid(rows, rules)
    assert {r.id for r in valid.collect()} == {"ok", "edge"} and broken.count() == 4


def test_planted_key_faults_are_found(spark):
    tables = {name: spark.createDataFrame([(1,), (2,)], f"{key} long") for name, key in PRIMARY_KEYS.items()}
    tables["fact_table"] = spark.createDataFrame([(1, 1, 1, 1), (2, 2, 2, 2)], ", ".join(f"{k} long" for k in FOREIGN_KEYS))
    assert key_violations(tables).count() == 0
    tables["weather"] = spark.createDataFrame([(1,), (1,)], "weather_key long")
    assert {tuple(r) for r in key_violations(tables).collect()} == {
        ("weather", "weather_key", 1, "duplicate"), ("fact_table", "weather_key", 2, "orphan")}


def test_distinct_counts_are_exact_when_small_and_close_when_large(spark):
    df = spark.range(0, 200_000, 1, 8).select(
        "id", (F.col("id") % 1000).cast("string").alias("k"), F.when(F.col("id") < 9, F.lit("a")).alias("one"),
        F.lit(None).cast("string").alias("none"))
    got = {r.column_name: r.approx_distinct for r in approx_distinct_profile(df).collect()}
    assert (got["k"], got["one"], got["none"]) == (1000, 1, 0)
    assert abs(got["id"] / 200_000 - 1) < 0.03
