"""Mart validation: constraint rules per table and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.validate import TableRules, check_constraints, duplicate_keys, orphan_keys, violation_array

ACCIDENT_RULES = TableRules(
    not_null=["accident_time", "environment", "road_surface", "traffic_control", "visibility", "impact_type"],
    non_empty=["accident_time", "environment", "road_surface", "traffic_control", "visibility", "impact_type"],
)
LOCATION_RULES = TableRules(
    not_null=["latitude", "longitude", "road_name", "intersection1", "neighbourhood"],
    non_empty=["road_name", "intersection1", "intersection2", "neighbourhood"],
    ranges={"latitude": (-90, 90), "longitude": (-180, 180)},
)
WEATHER_RULES = TableRules(
    not_null=["station_name", "latitude", "longitude", "temperature", "type", "visibility", "wind_speed",
              "wind_direction", "pressure"],
    non_empty=["station_name", "type"],
    ranges={"latitude": (-90, 90), "longitude": (-180, 180), "visibility": (-1, None), "wind_speed": (-1, None),
            "wind_direction": (-1, 36)},
)
EVENT_RULES = TableRules(not_null=["name", "start_date", "end_date"], non_empty=["name"])


def accident_candidates(parsed_collisions: DataFrame) -> DataFrame:
    return parsed_collisions.select(
        "record", F.col("collision_time").alias("accident_time"), "environment", "road_surface", "traffic_control",
        F.col("light").alias("visibility"), "impact_type",
    )


def breaks_collision_rules(located: DataFrame, flag: str) -> DataFrame:
    """Add whether a located collision breaks a rule as an accident or as a location."""
    named = located.withColumns({"accident_time": F.col("collision_time"), "visibility": F.col("light")})
    broken = F.size(violation_array(ACCIDENT_RULES)) + F.size(violation_array(LOCATION_RULES)) > 0
    return named.withColumn(flag, broken).drop("accident_time", "visibility")


def weather_candidates(weather_all: DataFrame) -> DataFrame:
    return weather_all.withColumnRenamed("weather_type", "type").withColumn(
        "row_id", F.concat_ws("|", F.col("station_id").cast("string"), F.date_format("date_time", "yyyy-MM-dd HH:mm"))
    )


def constraint_violations(
    accidents: DataFrame, locations: DataFrame, weather: DataFrame, events: DataFrame
) -> DataFrame:
    """(table_name, row_id, rule) for every broken rule of every candidate row."""
    return (
        check_constraints(accidents, "accident", F.col("record"), ACCIDENT_RULES)
        .unionByName(check_constraints(locations, "location", F.col("record"), LOCATION_RULES))
        .unionByName(check_constraints(weather, "weather", F.col("row_id"), WEATHER_RULES))
        .unionByName(check_constraints(events, "event", F.col("event_id"), EVENT_RULES))
        .distinct()
    )


PRIMARY_KEYS = {"hour": "time_key", "location": "location_key", "accident": "accident_key", "weather": "weather_key",
                "event": "event_key"}
FOREIGN_KEYS = {"time_key": ("hour", "time_key"), "location_key": ("location", "location_key"),
                "accident_key": ("accident", "accident_key"), "weather_key": ("weather", "weather_key")}


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary keys and orphan fact keys; a correct mart gives no rows."""
    out = None
    for name, key in PRIMARY_KEYS.items():
        d = duplicate_keys(tables[name], name, key)
        out = d if out is None else out.unionByName(d)
    for fk, (dim, dim_key) in FOREIGN_KEYS.items():
        out = out.unionByName(orphan_keys(tables["fact_table"], "fact_table", fk, tables[dim], dim_key))
    return out


def weather_coverage(
    weather: DataFrame, selected: DataFrame, first_year: int = 2013, last_year: int = 2017
) -> DataFrame:
    """Per selected station and year, how complete the delivered hourly weather is.

    An hour counts once however often it is delivered. ``no_temp_after`` counts hours that
    stay without a temperature once later gaps are filled: those before the station's first
    known one.
    """
    rows = weather.where(F.year("date_time") >= first_year).select("station_name", "date_time", "temp_c")
    hours = rows.join(selected.select("station_id", "name"), F.col("station_name") == F.col("name")).groupBy(
        "station_id", "date_time").agg(F.count(F.lit(1)).alias("rows"), F.count("temp_c").alias("known"))
    first = hours.where("known > 0").groupBy("station_id").agg(F.min("date_time").alias("first_known"))
    unfilled = F.col("first_known").isNull() | (F.col("date_time") < F.col("first_known"))
    found = hours.join(first, "station_id", "left").groupBy("station_id", F.year("date_time").alias("year")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("known") == 0).alias("no_temp_before"),
        F.count_if(unfilled).alias("no_temp_after"), F.count_if(F.col("rows") > 1).alias("repeated_hours"))
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    return selected.select("station_id", "name", years).join(found, ["station_id", "year"], "left").fillna(0).select(
        "station_id", "name", "year", "hours", "no_temp_before", "no_temp_after", "repeated_hours")
