"""Geodesy, projection, band and interval joins, interpolation and keys."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadmart.functions.calendar import easter_sunday, holiday_calendar
from roadmart.functions.geo import geodesic_km, great_circle_km, tm_forward, tm_inverse
from roadmart.operators.keys import keys_from_ranks, latest_per_key, split_repeated, with_dense_keys, with_group_ranks
from roadmart.operators.temporal import band_semi_join, interpolate_by_position, interval_days


def test_tm_origin_and_round_trip(spark):
    df = spark.createDataFrame([(304800.0, 0.0), (367000.0, 5030000.0), (341000.0, 5012000.0)], "x double, y double")
    lat, lon = tm_inverse(F.col("x"), F.col("y"))
    back = df.select("x", "y", lat.alias("lat"), lon.alias("lon"))
    fx, fy = tm_forward(F.col("lat"), F.col("lon"))
    rows = back.select("*", fx.alias("fx"), fy.alias("fy")).collect()
    assert rows[0].lat == pytest.approx(0.0, abs=1e-12) and rows[0].lon == pytest.approx(-76.5, abs=1e-12)
    for r in rows:
        assert math.hypot(r.fx - r.x, r.fy - r.y) < 0.01


def test_geodesic_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 1.0), (45.42, -75.69, 45.42, -75.69), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    g = [r[0] for r in df.select(geodesic_km(*[F.col(c) for c in "abcd"])).collect()]
    assert g[0] == pytest.approx(156.899568, abs=1e-5)  # WGS-84 reference distance for (0,0)-(1,1)
    assert g[1] == 0.0 and g[2] is None


def test_great_circle_identical_and_null(spark):
    df = spark.createDataFrame([(45.1, -75.2, 45.1, -75.2), (45.1, None, 45.0, -75.0)], "a double, b double, c double, d double")
    g = [r[0] for r in df.select(great_circle_km(*[F.col(c) for c in "abcd"])).collect()]
    assert g[0] is not None and g[0] < 0.001 and g[1] is None


def test_interpolation_by_position(spark):
    vals = [None, 1.0, None, None, 7.0, None]
    rows = [("s", dt.datetime(2014, 1, 1) + dt.timedelta(hours=h * h), v) for h, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "st string, ts timestamp_ntz, v double")
    out = interpolate_by_position(df, ["st"], [("ts", False)], "v", "f").orderBy("ts")
    assert [r.f for r in out.collect()] == [None, 1.0, 3.0, 5.0, 7.0, 7.0]
    lead = interpolate_by_position(df, ["st"], [("ts", False)], "v", "f", fill_leading=True).orderBy("ts")
    assert [r.f for r in lead.collect()] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_band_semi_join_cases(spark):
    obs = spark.createDataFrame([(dt.datetime(2014, 5, d, h),) for d in (1, 2) for h in range(24)], "ts timestamp_ntz")
    for event, kept in [
        (dt.datetime(2014, 5, 1, 10, 29), [dt.datetime(2014, 5, 1, 10)]),
        (dt.datetime(2014, 5, 1, 10, 30), []),
        (dt.datetime(2014, 5, 1, 23, 45), [dt.datetime(2014, 5, 2, 0)]),
        (dt.datetime(2014, 5, 1, 10, 0), [dt.datetime(2014, 5, 1, 10)]),
    ]:
        ev = spark.createDataFrame([(event,)], "c timestamp_ntz")
        got = sorted(r.ts for r in band_semi_join(obs, "ts", ev, "c", 1800).collect())
        assert got == kept, event


def test_band_semi_join_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    base = dt.datetime(2014, 1, 1)
    obs = [(base + dt.timedelta(minutes=rnd.randrange(0, 3000)),) for _ in range(300)]
    ev = [(base + dt.timedelta(minutes=rnd.randrange(0, 3000), seconds=rnd.randrange(60)),) for _ in range(40)]
    o = spark.createDataFrame(obs, "ts timestamp_ntz")
    e = spark.createDataFrame(ev, "c timestamp_ntz")
    got = sorted(r.ts for r in band_semi_join(o, "ts", e, "c", 1800).collect())
    want = sorted(t for (t,) in obs if any(abs((t - c).total_seconds()) < 1800 for (c,) in ev))
    assert got == want


def test_interval_days_inclusive_and_reversed(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2014, 1, 1), dt.date(2014, 1, 3)), (2, dt.date(2014, 1, 5), dt.date(2014, 1, 4)), (3, None, dt.date(2014, 1, 1))],
        "id int, s date, e date")
    got = sorted((r.id, r.day) for r in interval_days(df, "s", "e").collect())
    assert got == [(1, dt.date(2014, 1, 1)), (1, dt.date(2014, 1, 2)), (1, dt.date(2014, 1, 3))]


def test_dense_keys_are_dense_and_stable(spark):
    df = spark.range(0, 500).select(F.format_string("r%04d", "id").alias("rec"))
    a = with_dense_keys(df, "k", ["rec"], buckets=16)
    b = with_dense_keys(df.repartition(7), "k", ["rec"], buckets=16)
    ka = {r.rec: r.k for r in a.collect()}
    kb = {r.rec: r.k for r in b.collect()}
    assert sorted(ka.values()) == list(range(1, 501)) and ka == kb


def test_latest_per_key_picks_latest_and_ignores_copies(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("b", 5, "x"), ("b", 5, "x")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = sorted((r.k, r.t, r.v) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [("a", 2, "new"), ("b", 5, "x")]


def test_holidays(spark):
    years = spark.createDataFrame([(2014,), (2016,), (2017,)], "year int")
    cal = {r.date: r.holiday_name for r in holiday_calendar(years).collect()}
    assert cal[dt.date(2014, 4, 18)] == "Good Friday"
    assert cal[dt.date(2014, 5, 19)] == "Victoria Day"
    assert cal[dt.date(2016, 12, 27)] == "Christmas Day (Observed)"
    assert cal[dt.date(2017, 1, 2)] == "New Year's Day (Observed)"
    assert cal[dt.date(2017, 2, 20)] == "Family Day"
    assert cal[dt.date(2017, 10, 9)] == "Thanksgiving"
    easter = spark.createDataFrame([(2013,), (2015,), (2019,)], "y int").select(easter_sunday(F.col("y"))).collect()
    assert [r[0] for r in easter] == [dt.date(2013, 3, 31), dt.date(2015, 4, 5), dt.date(2019, 4, 21)]


def test_split_repeated_keeps_single_rows_out_of_the_shuffle(spark):
    rows = [(f"r{i}", i) for i in range(5000)] + [(f"r{i}", -i) for i in range(0, 5000, 100)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    once, again = split_repeated(df, ["k"])
    single, repeated = ([tuple(r) for r in part.collect()] for part in (once, again))
    assert sorted(map(repr, single + repeated)) == sorted(map(repr, rows))
    assert {k for k, _ in repeated} >= {f"r{i}" for i in range(0, 5000, 100)} | {None}
    assert len({k for k, _ in single}) == len(single) and len(repeated) < 150


def test_group_ranks_give_dense_keys_to_counted_rows(spark):
    df = spark.createDataFrame([(i % 7, f"r{i:03}", i % 5 > 0) for i in range(200)], "g int, r string, counted boolean")
    ranked = with_group_ranks(df, "rank", ["g"], ["r"], F.col("counted"))
    assert ranked.count() == 200
    keyed = [(r.g, r.r, r.key) for r in keys_from_ranks(ranked, "key", "rank", ["g"]).collect()]
    assert sorted(keyed) == [(i % 7, f"r{i:03}", n + 1) for n, i in enumerate(sorted((i for i in range(200) if i % 5), key=lambda i: (i % 7, i)))]
