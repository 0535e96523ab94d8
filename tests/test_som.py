"""Self-organising map scoring and training on small made-up data."""

import numpy as np
import pytest

from pyspark.sql import functions as F


#: Two rows of three nodes, at the corners of two 3 by 4 rectangles.
GRID = np.array([[[0.0, 0.0], [3.0, 0.0], [6.0, 0.0]], [[0.0, 4.0], [3.0, 4.0], [6.0, 4.0]]])


def _rows(spark, values):
    return spark.createDataFrame([(f"r{i}", [float(x) for x in v]) for i, v in enumerate(values)],
                                 "record string, features array<double>")


def test_seeds_are_compared_pair_by_pair(spark, monkeypatch):
    from roadmart.plans import anomaly

    found = {1: ["a", "b"], 2: ["b", "c", "d"], 3: []}
    monkeypatch.setattr(anomaly, "features", lambda star, profile: star)
    monkeypatch.setattr(anomaly, "trained_outliers", lambda feats, profile, p: feats.where(F.col("record").isin(found[p.seed])))
    star = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "record string")
    got = [tuple(r) for r in anomaly.outlier_agreement(star, [None, None], (1, 2, 3)).orderBy("profile", "seed_a", "seed_b").collect()]
    assert got == [(n, *r) for n in (0, 1) for r in [(1, 2, 2, 3, 1, 0.25), (1, 3, 2, 0, 0, 0.0), (2, 3, 3, 0, 0, 0.0)]]
