"""Fatality risks and cluster traits, on rows made up for these tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadmart.plans.anomaly import TRAITS, cluster_traits
from roadmart.plans.risk import CIRCUMSTANCES, fatality_risk

SCHEMA = "record string, year int, fatal boolean, " + ", ".join(f"{c} string" for c in CIRCUMSTANCES)


def _collisions(n=3000):
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        labels = [rnd.choice("ab") for _ in CIRCUMSTANCES]
        chance = 0.2 if labels[0] == "a" and labels[2] == "b" else 0.01
        rows.append((f"r{i}", 2013 + i % 5, rnd.random() < chance, *labels))
    return rows + [("new", 2017, False, "a", "never seen", *"abab")]


def _risks(spark, rows, **options):
    return {r.record: r for r in fatality_risk(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_risk_refines_group_by_group_and_beats_the_plain_share(spark):
    rows = _collisions()
    got = _risks(spark, rows, weight=20.0)
    assert len(got) == len(rows)
    train = [r for r in rows if r[1] < 2017]
    share = sum(r[2] for r in train) / len(train)
    for row in rows[::97] + rows[-1:]:
        risk = share
        for depth in range(1, len(CIRCUMSTANCES) + 1):
            group = [r for r in train if r[3 : 3 + depth] == row[3 : 3 + depth]]
            risk = (sum(r[2] for r in group) + 20 * risk) / (len(group) + 20)
        assert got[row[0]].risk == pytest.approx(risk, rel=1e-12)
        assert got[row[0]].training == (row[1] < 2017)

    def loss(risk_of):
        return sum(-math.log(risk_of(r) if r[2] else 1 - risk_of(r)) for r in train)

    assert loss(lambda r: got[r[0]].risk) < loss(lambda r: share)


def test_later_outcomes_change_no_risk(spark):
    rows = _collisions(500)
    other = [(r[0], r[1], not r[2] if r[1] == 2017 else r[2], *r[3:]) for r in rows]
    one, two = _risks(spark, rows), _risks(spark, other)
    assert {k: v.risk for k, v in one.items()} == {k: v.risk for k, v in two.items()}


def test_risk_without_contrast_or_training_rows(spark):
    rows = _collisions(60)
    for fatal in (True, False):
        same = [(r[0], r[1], fatal, *r[3:]) for r in rows]
        assert {r.risk for r in _risks(spark, same).values()} == {float(fatal)}
    assert {r.risk for r in _risks(spark, rows, unseen_from=2000).values()} == {None}
    assert _risks(spark, []) == {}


def test_traits_compare_clusters_with_all_collisions(spark):
    star = spark.createDataFrame(
        [("a", "North", True), ("b", "North", False), ("c", "South", False), ("d", None, False)],
        "record string, neighbourhood string, fatal boolean")
    star = star.select("*", *[F.lit(1).alias(c) for c in TRAITS if c not in star.columns])
    clusters = spark.createDataFrame([("a", 0), ("b", 0), ("d", 1)], "record string, cluster int")
    rows = cluster_traits(clusters, star).collect()
    got = {(r.cluster, r.attribute, r.value): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == 1 + 1 + 2 + 1 + 2 * (len(TRAITS) - 2)
    assert got[0, "neighbourhood", "North"] == (2, 1.0, 0.5, 2.0)
    assert got[1, "neighbourhood", None] == (1, 1.0, 0.25, 4.0)
    assert got[0, "fatal", "true"] == (1, 0.5, 0.25, 2.0)
    assert got[0, "fatal", "false"] == (1, 0.5, 0.75, pytest.approx(2 / 3))
    assert got[1, "holiday", "1"] == (1, 1.0, 1.0, 1.0)
    assert cluster_traits(clusters.limit(0), star).count() == 0
