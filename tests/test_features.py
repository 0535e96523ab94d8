"""Feature assembly for the anomaly study, checked against a direct pandas version."""

import math

import pandas as pd
import pytest

from roadmart.operators.features import FeatureProfile, assemble_features


def _expected(pdf, profile):
    out = {}
    for _, r in pdf.iterrows():
        v = []
        if profile.coordinates:
            la, lo = r["latitude"], r["longitude"]
            v += [math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)]
        cols = []
        for c in profile.numeric:
            cols.append(pdf[c].astype(float))
        for c in profile.categorical:
            for lv in sorted(pdf[c].dropna().astype(str).unique()):
                cols.append((pdf[c].astype(str) == lv).where(pdf[c].notna(), False).astype(float))
        for col in cols:
            lo_, hi_ = col.min(), col.max()
            x = col[r.name]
            v.append(0.0 if hi_ == lo_ else (x - lo_) / (hi_ - lo_))
        out[r["record"]] = v
    return out


def test_assembled_features_match_pandas(spark):
    # made-up star rows: a NULL label, a label every row shares, a boolean and a count
    rows = [
        ("a", 0.79, -1.32, True, 2, "Centretown", "Clear", "x"),
        ("b", 0.80, -1.33, False, 0, "Orleans", None, "x"),
        ("c", 0.78, -1.31, False, 5, "Centretown", "Rain", "x"),
        ("d", 0.81, -1.30, True, 1, "Élysée", "Clear", "x"),
    ]
    schema = ("record string, latitude double, longitude double, fatal boolean, num_pedestrians int, "
              "neighbourhood string, environment string, everywhere string")
    df = spark.createDataFrame(rows, schema)
    pdf = pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")]).set_index(pd.RangeIndex(4))
    for profile in [
        FeatureProfile(True, ("fatal", "num_pedestrians"), ("neighbourhood", "environment", "everywhere")),
        FeatureProfile(False, (), ("environment",)),
        FeatureProfile(True, (), ()),
    ]:
        got_df, names = assemble_features(df, profile)
        got = {r.record: r.features for r in got_df.collect()}
        want = _expected(pdf, profile)
        assert set(got) == set(want)
        for k in want:
            assert len(got[k]) == len(want[k]) == len(names)
            assert got[k] == pytest.approx(want[k], abs=1e-12)
