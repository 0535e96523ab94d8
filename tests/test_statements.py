"""Jobs over the raw tables compared with independent DuckDB statements."""

import math
import os

import duckdb
import pytest

from roadmart.plans import jobs
from roadmart.plans.statements import sql_text

RAW = ["collision_reports", "weather_hourly", "weather_stations", "city_events", "neighbourhoods", "road_segments"]


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _duck(folder, sql):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _rows(pdf, cols):
    def norm(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime().replace(tzinfo=None)
        if hasattr(v, "item"):
            return v.item()
        return v

    return sorted((tuple(norm(r[c]) for c in cols) for _, r in pdf[cols].iterrows()), key=repr)


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9)
            else:
                assert a == b


@pytest.mark.parametrize("job,statement,cols", [
    ("null_profile", "collision_null_counts", ["column_name", "null_count", "has_nulls"]),
    ("distinct_profile", "collision_distinct_values", ["column_name", "value"]),
    ("repeated_deliveries", "repeated_delivery_audit",
     ["record", "deliveries", "versions", "first_ingested_at", "last_ingested_at"]),
    ("interpolate_temperature", "interpolated_temperatures", ["station_name", "date_time", "temp_c", "temperature"]),
])
def test_job_equals_statement(spark, data_root, job, statement, cols):
    for folder in _folders(data_root):
        got = _rows(getattr(jobs, job)(spark, folder).toPandas(), cols)
        want = _rows(_duck(folder, sql_text(statement)), cols)
        _same(got, want)


def test_approximate_distinct_counts_within_tolerance(spark, data_root):
    for folder in _folders(data_root) + [os.path.join(data_root, "sf0.01")]:
        got = {r.column_name: r.approx_distinct for r in jobs.distinct_count_profile_approx(spark, folder).collect()}
        want = dict(_duck(folder, sql_text("collision_distinct_counts")).itertuples(index=False))
        assert set(got) == set(want)
        for c, n in want.items():
            if n < 100:
                assert got[c] == n, c
            else:
                assert abs(got[c] - n) <= 0.05 * n, c
