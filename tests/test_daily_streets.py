"""Collisions per day and per street, on rows made up for these tests."""

from datetime import date, datetime

import pytest

from roadmart.plans.reports import daily_collisions_weather, street_collision_rates


def test_days_count_collisions_events_and_temperatures(spark):
    d = [date(2014, 1, n) for n in range(1, 6)]
    tables = {
        "fact_table": spark.createDataFrame([(1, True), (1, False), (2, None)], "time_key long, fatal boolean"),
        "hour": spark.createDataFrame([(1, d[1]), (2, d[2]), (3, d[3])], "time_key long, date date"),
        "event": spark.createDataFrame(
            [(date(2013, 1, 1), d[1]), (d[1], d[1]), (d[2], date(2015, 1, 1)), (d[3], d[0]), (date(2012, 1, 1), date(2012, 2, 1)),
             (date(2016, 1, 1), date(2016, 2, 1))], "start_date date, end_date date"),
    }
    weather = spark.createDataFrame(
        [("A", datetime(2014, 1, 2, 0), -4.0), ("A", datetime(2014, 1, 2, 0), -4.0), ("A", datetime(2014, 1, 2, 23), 2.0),
         ("A ", datetime(2014, 1, 2, 5), 40.0), ("B", datetime(2014, 1, 3, 1), 20.0), ("A", datetime(2014, 1, 4, 1), None)],
        "station_name string, date_time timestamp_ntz, temp_c double")
    stations = spark.createDataFrame([("A",), ("B",), ("B",)], "name string")
    got = daily_collisions_weather(tables, weather, stations, "2014-01-01", "2014-01-04").orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        (d[0], 0, 0, 1, None, None, None, None, None),
        (d[1], 2, 1, 2, -4.0, 2.0, -1.0, 19.0, 0.0),
        (d[2], 1, 0, 1, 20.0, 20.0, 20.0, 0.0, 2.0),
        (d[3], 0, 0, 1, None, None, None, None, None),
    ]


def test_street_rates_use_path_lengths(spark):
    roads = spark.createDataFrame(
        [("ELM ST", [(0.0, 0.0), (300.0, 400.0), (300.0, 900.0)]), ("ELM ST", [(0.0, 0.0), (0.0, 1000.0)]),
         ("OAK AVE", [(0.0, 0.0), (0.0, 500.0)]), ("DOT LANE", [(1.0, 1.0), (1.0, 1.0)]), (None, [(0.0, 0.0), (9.0, 9.0)])],
        "road_name string, path array<struct<x double, y double>>")
    locations = spark.createDataFrame(
        [("a", "ELM ST"), ("b", "ELM ST"), ("c", None), ("d", "DOT LANE")], "record string, layer_road string")
    collisions = spark.createDataFrame(
        [("a", "01 - Fatal"), ("b", "03 - P.D. only"), ("c", "01 - Fatal"), ("d", "02 - Injury"), ("e", "01 - Fatal")],
        "record string, collision_classification string")
    got = {r.road_name: tuple(r)[1:] for r in street_collision_rates(roads, locations, collisions).collect()}
    assert got == {"ELM ST": (2, pytest.approx(2.0), 2, 1, pytest.approx(1.0)), "OAK AVE": (1, 0.5, 0, 0, 0.0),
                   "DOT LANE": (1, 0.0, 1, 0, None)}
