"""Grouping-set and rollup reports on small made-up mart tables, including empty input."""

from pyspark.sql import functions as F

from roadmart.plans import reports


def _tables(spark, facts):
    fact = spark.createDataFrame(
        facts, "time_key long, location_key long, accident_key long, weather_key long, fatal boolean, "
               "intersection boolean, num_pedestrians int")
    hour = spark.createDataFrame([(1, 2014, 7, 0), (2, 2014, 10, 4), (3, 2015, 12, 6)],
                                 "time_key long, year int, month int, day_of_week int")
    loc = spark.createDataFrame([(1, "Centretown", "a", "b", None), (2, "Orleans Industrial", "a", "b", None),
                                 (3, "West Centretown", "c", "d", "e")],
                                "location_key long, neighbourhood string, road_name string, intersection1 string, intersection2 string")
    acc = spark.createDataFrame([(1, "02 - Rain", "01 - Dry", "01 - Daylight"), (2, "03 - Snow", "02 - Wet", "00 - Unknown"),
                                 (3, "01 - Clear", "01 - Dry", "07 - Dark")],
                                "accident_key long, environment string, road_surface string, visibility string")
    wea = spark.createDataFrame([(1, "ice_storm", 99.5, 10), (2, "Clear", -1.0, 5), (3, "Clear", 101.0, -1)],
                                "weather_key long, type string, pressure double, wind_speed int")
    return {"fact_table": fact, "hour": hour, "location": loc, "accident": acc, "weather": wea}


FACTS = [(1, 1, 1, 1, True, True, 0), (2, 2, 2, 2, False, True, -1), (3, 3, 3, 3, False, False, 2), (1, 1, 1, 1, False, True, 1)]


def test_rollup_area_environment(spark):
    rows = {(r.neighbourhood, r.environment, r.fatal, r.grouping_id): r.n
            for r in reports.rollup_area_environment(_tables(spark, FACTS)).collect()}
    assert rows[(None, None, None, 7)] == 3
    assert rows[("Centretown", None, None, 3)] == 2
    assert rows[("Centretown", "02 - Rain", True, 0)] == 1


def test_empty_input_keeps_totals(spark):
    t = _tables(spark, [])
    assert [(r.grouping_id, r.n) for r in reports.rollup_area_environment(t).collect()] == [(7, 0)]
    assert [(r.grouping_id, r.n) for r in reports.rollup_low_pressure(t).collect()] == [(3, 0)]
    assert [(r.grouping_id, r.n) for r in reports.rollup_pedestrians(t).collect()] == [(7, 0)]
    assert [(r.grouping_id, r.n) for r in reports.sets_month_flags(t).collect()] == [(3, 0)]
    assert [(r.grouping_id, r.n) for r in reports.sets_road_surface(t).collect()] == [(1, 0)]
    assert reports.sets_environment_wind(t).count() == 0
    assert reports.count_fatal(t).first().n == 0


def test_sets_and_slices(spark):
    t = _tables(spark, FACTS)
    flags = {(r.is_july, r.is_october, r.grouping_id): r.n for r in reports.sets_month_flags(t).collect()}
    assert flags == {(True, None, 1): 2, (False, None, 1): 2, (None, True, 2): 1, (None, False, 2): 3, (None, None, 3): 4}
    surf = reports.sets_road_surface(t).collect()
    assert (surf[0].road_surface, surf[0].grouping_id, surf[0].n) == (None, 1, 4)
    assert sum(r.n for r in surf if r.grouping_id == 0) == 4
    low = {(r.visibility, r.fatal, r.grouping_id): r.n for r in reports.rollup_low_pressure(t).collect()}
    assert low[(None, None, 3)] == 3  # pressure 99.5 twice and the -1 sentinel once
    assert reports.count_weather_year(t).first().n == 2
    assert reports.count_weather_area(t, area="Centretown").first().n == 2
    assert reports.count_fatal_in_year(t, 2014).first().n == 1
    ped = {(r.intersection, r.num_pedestrians, r.fatal, r.grouping_id): r.n for r in reports.rollup_pedestrians(t).collect()}
    assert ped[(None, None, None, 7)] == 3
    area = {(r.intersection, r.neighbourhood): r.n for r in reports.fatal_by_intersection_area(t).collect()}
    assert area == {(True, "Centretown"): 1}
    top = reports.top_area_light(t).collect()
    assert all(r.visibility != "00 - Unknown" for r in top)


def test_plain_counts_and_frequencies(spark):
    t = _tables(spark, FACTS)
    surface = [(r.road_surface, r.type, r.n) for r in reports.surface_by_weather(t).collect()]
    assert surface == [("01 - Dry", "ice_storm", 2), ("01 - Dry", "Clear", 1), ("02 - Wet", "Clear", 1)]
    assert [(r.day_of_week, r.n) for r in reports.count_by_weekday(t).collect()] == [(0, 2), (4, 1)]
    assert reports.count_weather_month(t, month=7).first().n == 2 and reports.count_weather_month(t).first().n == 0
    assert reports.count_weather_month_area(t, month=7, area="Centretown").first().n == 2
    assert reports.count_weather_month_area(t, month=7, area="West Centretown").first().n == 0
    assert [tuple(r) for r in reports.freq_road_surface(t).collect()] == [("01 - Dry", 2), ("02 - Wet", 1)]
    assert [tuple(r) for r in reports.freq_light(t).collect()] == [
        ("00 - Unknown", 1), ("01 - Daylight", 1), ("07 - Dark", 1)]
    assert [tuple(r) for r in reports.freq_environment(t).collect()] == [
        ("01 - Clear", 1), ("02 - Rain", 1), ("03 - Snow", 1)]


def test_event_days_and_weather_types(spark):
    fact = spark.createDataFrame(
        [(1, 1, [5], 7, "2014-01-02 10:00:00"), (1, 2, [5, 6], 7, "2014-01-02 10:00:00"), (2, 1, [], 7, "2014-01-05 11:00:00")],
        "time_key long, location_key long, event_key array<long>, station_id long, at string")
    tables = {
        "fact_table": fact.withColumn("weather_time", F.col("at").cast("timestamp_ntz")),
        "hour": spark.sql("SELECT 1L time_key, DATE'2014-01-02' date UNION ALL SELECT 2L, DATE'2014-01-05'"),
        "location": spark.createDataFrame([(1, "A"), (2, "B")], "location_key long, neighbourhood string"),
        "event": spark.sql(
            "SELECT DATE'2012-05-01' start_date, DATE'2014-01-02' end_date UNION ALL "
            "SELECT DATE'2014-01-01', DATE'2014-01-03' UNION ALL SELECT DATE'2014-01-09', DATE'2014-01-04'")}
    got = {(r.neighbourhood, r.event_day): (r.days, r.collisions, r.per_day)
           for r in reports.event_day_rates(tables, "2014-01-01", "2014-01-10").collect()}
    assert got == {("A", True): (3, 1, 1 / 3), ("A", False): (7, 1, 1 / 7), ("B", True): (3, 1, 1 / 3), ("B", False): (7, 0, 0.0)}

    weather = spark.createDataFrame(
        [("S", "2014-01-02 10:00:00", "Rain"), ("S", "2014-01-02 10:00:00", "Rain"), ("S", "2014-01-02 10:00:00", "NA"),
         ("S", "2014-01-05 11:00:00", None), ("S", "2014-01-06 11:00:00", "Rain"), ("S", "2012-01-06 11:00:00", "Rain"),
         ("T", "2014-01-06 11:00:00", "Fog")], "station_name string, at string, weather string")
    weather = weather.withColumn("date_time", F.col("at").cast("timestamp_ntz"))
    stations = spark.createDataFrame([(7, "S"), (8, "S")], "station_id long, name string")
    rates = {tuple(r) for r in reports.weather_collision_rates(tables, weather, stations).collect()}
    assert rates == {("Rain", 4, 2, 500.0), ("Unknown", 4, 3, 750.0)}
