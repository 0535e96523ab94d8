"""Weather matching of collisions, checked against a brute-force ranking."""

import datetime as dt
import math
import random

from roadmart.plans import fact


def _weather(spark, rows):
    return spark.createDataFrame(
        rows, "date_time timestamp_ntz, station_id bigint, weather_key bigint, latitude double, longitude double")


def _made_up_weather(seed):
    # made-up hourly rows for three stations over two days, with many hours missing
    rng = random.Random(seed)
    stations = {1: (45.40, -75.70), 2: (45.33, -75.67), 3: (45.45, -75.60)}
    rows, key = [], 0
    for day in (dt.date(2014, 3, 1), dt.date(2014, 3, 2)):
        for h in range(24):
            for sid, (lat, lon) in stations.items():
                if rng.random() < 0.35:
                    key += 1
                    rows.append((dt.datetime.combine(day, dt.time(h)), sid, key, lat, lon))
    return rows


def _brute_candidates(obs, day, minute, k):
    t = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minute)
    same = [o for o in obs if o[0].date() == day]
    same.sort(key=lambda o: (abs((o[0] - t).total_seconds()) / 60.0, o[0], o[1]))
    return [(abs((o[0] - t).total_seconds()) / 60.0, o[0], o[1]) for o in same[:k]]


def test_time_candidates_match_brute_force(spark):
    obs = _made_up_weather(11)
    minutes = [0, 1, 30, 59, 60, 61, 119, 720, 1380, 1439] + list(range(5, 1440, 37))
    days = [dt.date(2014, 3, 1), dt.date(2014, 3, 2), dt.date(2014, 3, 3)]
    coll = spark.createDataFrame([(d, m) for d in days for m in minutes], "collision_date date, minute_of_day int")
    for k in (1, 2, 3):
        got = {
            (r.collision_date, r.minute_of_day): [(c.gap_min, c.date_time, c.station_id) for c in r.cands]
            for r in fact.time_candidates(coll, _weather(spark, obs), k).collect()
        }
        for d in days[:2]:
            for m in minutes:
                assert got[(d, m)] == _brute_candidates(obs, d, m, k), (d, m, k)
        assert all((days[2], m) not in got for m in minutes)


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    c = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(b[1] - a[1]))
    return 6371.0 * math.acos(max(-1.0, min(1.0, c)))


def test_match_weather_picks_nearest_of_time_candidates(spark):
    obs = _made_up_weather(5)
    rng = random.Random(2)
    coll_rows = []
    for i in range(60):
        d = dt.date(2014, 3, 1 + (i % 3))
        coll_rows.append((f"c{i}", d, rng.randrange(1440), 45.3 + rng.random() * 0.2, -75.8 + rng.random() * 0.3))
    coll = spark.createDataFrame(
        coll_rows, "record string, collision_date date, minute_of_day int, latitude double, longitude double")
    rows = fact.match_weather_all(coll, _weather(spark, obs), 2).collect()
    got = {r.record: (r.station_id, r.weather_time) for r in rows if r.reason is None}
    rej = {r.record for r in rows if r.reason is not None}
    where = {1: (45.40, -75.70), 2: (45.33, -75.67), 3: (45.45, -75.60)}
    for rec, d, m, lat, lon in coll_rows:
        cands = _brute_candidates(obs, d, m, 2)
        if not cands:
            assert rec in rej and rec not in got
            continue
        best = min(cands, key=lambda c: (_km((lat, lon), where[c[2]]), c[0], c[1], c[2]))
        assert got[rec] == (best[2], best[1]), rec


def test_an_hour_holds_only_the_times_around_it_however_many_stations(spark):
    # made-up hourly rows for twelve stations on one day, a few hours missing
    where = {i: (45.30 + i * 0.013, -75.80 + (i * 7 % 12) * 0.02) for i in range(1, 13)}
    times = [(dt.datetime(2014, 3, 1, h), sid) for h in range(24) for sid in where if (h * 5 + sid) % 17]
    obs = [(t, sid, key, *where[sid]) for key, (t, sid) in enumerate(times)]
    weather = _weather(spark, obs)
    assert max(len(r.slots) for r in fact.hour_slots(weather, 12).collect()) <= 4
    rng = random.Random(4)
    coll_rows = [(f"c{i}", dt.date(2014, 3, 1), i * 7, 45.3 + rng.random() * 0.2, -75.8 + rng.random() * 0.3) for i in range(200)]
    coll = spark.createDataFrame(
        coll_rows, "record string, collision_date date, minute_of_day int, latitude double, longitude double")
    got = {r.record: (r.station_id, r.weather_time) for r in fact.match_weather_all(coll, weather, 12).collect()}
    for rec, d, m, lat, lon in coll_rows:
        best = min(_brute_candidates(obs, d, m, 12), key=lambda c: (_km((lat, lon), where[c[2]]), c[0], c[1], c[2]))
        assert got[rec] == (best[2], best[1]), rec
