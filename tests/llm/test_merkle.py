"""Manifests and proofs against trees built directly."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from roadmart.llm.merkle import build_manifest, folded, missing_nodes, prove, row_digest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _root(level):
    while len(level) > 1:
        level = [_sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0]


def _table(spark, sizes):
    rows = [(i, group) for group, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, group string").withColumn("leaf", row_digest(F.col("id"), F.col("group")))


def test_fields_are_written_with_their_length(spark):
    row = spark.range(1).select(row_digest(F.lit(12), F.lit(None), F.lit("é"), F.lit(""))).first()
    assert row[0] == _sha("2:12-2:é0:")


def test_every_leaf_folds_to_the_root(spark):
    sizes = {None: 1, "a": 5000, "b": 8, "B": 65, "é": 9, **{f"g{i}": 2 for i in range(10)}}
    manifest = build_manifest(_table(spark, sizes).repartition(5), "group", "id")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    roots = {g: _root([_sha(f"{len(str(i))}:{i}" + ("-" if g is None else f"{len(g.encode())}:{g}")) for i in range(sizes[g])])
             for g in groups}
    assert manifest.root == _root([roots[g] for g in groups])
    rows = prove(manifest).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).drop("proof").collect()
    assert len(rows) == sum(sizes.values())
    assert all(r.folded == manifest.root and r.subroot == roots[r.group] for r in rows)


def test_some_leaves_fetch_what_they_lack(spark):
    manifest = build_manifest(_table(spark, {"a": 700, "b": 3}), "group", "id")
    some = prove(manifest, manifest.leaves.where("id IN (0, 1, 699)"))
    rows = some.select("id", folded(F.col("leaf"), F.col("proof")), folded(F.lit("0" * 64), F.col("proof"))).collect()
    assert len(rows) == 5 and all(r[1] == manifest.root != r[2] for r in rows)


def test_missing_nodes_are_the_fewest():
    levels = dict(missing_nodes(np.array([0, 1, 9]), 70))
    assert levels[0].tolist() == [2, 3, 4, 5, 6, 7, 8, *range(10, 16)]
    assert levels[1].tolist() == list(range(2, 8)) and levels[2].tolist() == [1]
    assert not list(missing_nodes(np.array([0]), 1))


def test_repeated_rows_and_no_rows(spark):
    rows = _table(spark, {"a": 3})
    twice = prove(build_manifest(rows.union(rows), "group", "id"))
    assert twice.count() == 6
    empty = build_manifest(rows.limit(0), "group", "id")
    assert empty.root is None and prove(empty).count() == 0
