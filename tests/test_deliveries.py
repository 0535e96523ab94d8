"""Merging deliveries one at a time, and what rejected rows do to their neighbours."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadmart.plans import jobs, staging
from roadmart.sources.tables import RAW_SCHEMAS, read_raw


def _reports(spark, rows):
    """Made-up deliveries: record, day of arrival, collision date, road surface."""
    full = [{"record": r, "source_file": "f.csv", "ingested_at": datetime(2015, 1, d), "location": "A ST @ B AVE",
             "date": date, "time": "8:00", "road_surface": surface, "collision_classification": "03"} for r, d, date, surface in rows]
    return spark.createDataFrame([[row.get(c) for c in RAW_SCHEMAS["collision_reports"].names] for row in full],
                                 RAW_SCHEMAS["collision_reports"])


def test_all_batches_give_the_staged_collisions(spark, small_dir):
    columns = ["record", "ingested_at", "collision_date", "road_surface", "collision_classification"]
    want = staging.clean_collisions(read_raw(spark, small_dir, "collision_reports"))[0].select(*columns)
    got = jobs.append_collision_deliveries(spark, small_dir)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()


def test_rejected_weather_rows_dont_fill_gaps(spark):
    start = datetime(2014, 1, 1)
    hours = [(0.0, 5), (50.0, 99), (None, 5), (None, 99), (10.0, None)]
    rows = [("s", start + timedelta(hours=i), t, w) for i, (t, w) in enumerate(hours)]
    weather = spark.createDataFrame(rows, "station_name string, date_time timestamp_ntz, temp_c double, wind_dir_10s_deg int")
    weather = weather.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("wind_spd_kmh", "int"), ("visibility_km", "double"), ("stn_press_kpa", "double"), ("weather", "string"))])
    stations = spark.createDataFrame([(1, "s", 45.4, -75.7)], "station_id bigint, name string, latitude double, longitude double")
    times = weather.select(F.col("date_time").alias("collision_ts"))
    kept, rejects = staging.clean_weather(weather, stations, times)
    assert [(r.temperature, r.wind_direction) for r in kept.orderBy("date_time").collect()] == [(0.0, 5), (5.0, 5), (10.0, -1)]
    assert rejects.count() == 2


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
