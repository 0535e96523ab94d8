"""Counting reports over the mart: slices, dices, grouping sets, rollups, top-k.

Every report takes the dictionary of mart tables and returns a DataFrame.
Dimension tables of bounded size (hour, weather) are joined through the
planner's size-checked broadcast; location and accident are as large as the
fact and are filtered before they are joined. Grouping-set reports carry
``grouping_id`` so a subtotal can be told from a NULL value, and totals are
present even on empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Tables = dict[str, DataFrame]


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _by_count(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(F.desc("n"), *[F.col(k).asc_nulls_first() for k in keys])


def _fact_hour(t: Tables) -> DataFrame:
    return t["fact_table"].join(t["hour"].select("time_key", "year", "month", "day_of_week"), "time_key")


def _with_total(groups: DataFrame, keys: list[str], total_gid: int) -> DataFrame:
    """Add 0 to the total of the grouping sets, so that it is there on empty input too."""
    none = [F.lit(None).cast(groups.schema[k].dataType).alias(k) for k in keys]
    zero = groups.sparkSession.range(1).select(*none, F.lit(total_gid).alias("grouping_id"), F.lit(0).cast("long").alias("n"))
    return groups.unionByName(zero).groupBy(*keys, "grouping_id").agg(F.sum("n").alias("n"))


def count_fatal(t: Tables) -> DataFrame:
    return _count(t["fact_table"].where(F.col("fatal")))


def count_fatal_in_year(t: Tables, year: int = 2015) -> DataFrame:
    return _count(_fact_hour(t).where(F.col("fatal") & (F.col("year") == year)))


def _weather_slice(t: Tables, year: int, weather_type: str, month: int | None = None, area: str | None = None) -> DataFrame:
    df = _fact_hour(t).where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    df = df.join(t["weather"].where(F.col("type") == weather_type).select("weather_key"), "weather_key", "left_semi")
    if area is not None:
        df = df.join(t["location"].where(F.col("neighbourhood") == area).select("location_key"), "location_key", "left_semi")
    return _count(df)


def count_weather_year(t: Tables, year: int = 2014, weather_type: str = "ice_storm") -> DataFrame:
    return _weather_slice(t, year, weather_type)


def count_weather_month(t: Tables, year: int = 2014, month: int = 12, weather_type: str = "ice_storm") -> DataFrame:
    return _weather_slice(t, year, weather_type, month=month)


def count_weather_area(t: Tables, year: int = 2014, weather_type: str = "ice_storm", area: str = "Downtown") -> DataFrame:
    return _weather_slice(t, year, weather_type, area=area)


def count_weather_month_area(
    t: Tables, year: int = 2014, month: int = 12, weather_type: str = "ice_storm", area: str = "Downtown"
) -> DataFrame:
    return _weather_slice(t, year, weather_type, month=month, area=area)


def count_by_weekday(t: Tables, days: tuple[int, ...] = (0, 4)) -> DataFrame:
    return (
        _fact_hour(t).where(F.col("day_of_week").isin(*days)).groupBy("day_of_week")
        .agg(F.count(F.lit(1)).alias("n")).orderBy("day_of_week")
    )


def sets_month_flags(t: Tables, first_month: int = 7, second_month: int = 10) -> DataFrame:
    base = _fact_hour(t).select((F.col("month") == first_month).alias("is_july"), (F.col("month") == second_month).alias("is_october"))
    groups = base.groupingSets([["is_july"], ["is_october"], []], "is_july", "is_october").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("n")
    )
    return _with_total(groups, ["is_july", "is_october"], 3)


def sets_road_surface(t: Tables) -> DataFrame:
    base = t["fact_table"].select("accident_key").join(t["accident"].select("accident_key", "road_surface"), "accident_key")
    groups = base.groupingSets([["road_surface"], []], "road_surface").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("n")
    )
    return _by_count(_with_total(groups, ["road_surface"], 1), "road_surface")


def sets_environment_wind(t: Tables) -> DataFrame:
    base = (
        t["fact_table"].select("accident_key", "weather_key")
        .join(t["accident"].select("accident_key", "environment"), "accident_key")
        .join(t["weather"].select("weather_key", "wind_speed"), "weather_key")
    )
    return base.groupingSets([["environment"], ["wind_speed"]], "environment", "wind_speed").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("n")
    )


def _rollup(base: DataFrame, keys: list[str]) -> DataFrame:
    groups = base.rollup(*keys).agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("n"))
    return _by_count(_with_total(groups, keys, (1 << len(keys)) - 1), *keys)


def rollup_area_environment(
    t: Tables, areas: tuple[str, ...] = ("Centretown", "Orleans Industrial"),
    environments: tuple[str, ...] = ("02 - Rain", "03 - Snow"),
) -> DataFrame:
    base = (
        t["fact_table"].select("location_key", "accident_key", "fatal")
        .join(t["location"].where(F.col("neighbourhood").isin(*areas)).select("location_key", "neighbourhood"), "location_key")
        .join(t["accident"].where(F.col("environment").isin(*environments)).select("accident_key", "environment"), "accident_key")
        .select("neighbourhood", "environment", "fatal")
    )
    return _rollup(base, ["neighbourhood", "environment", "fatal"])


def rollup_low_pressure(t: Tables, below_kpa: float = 100.0) -> DataFrame:
    base = (
        t["fact_table"].select("weather_key", "accident_key", "fatal")
        .join(t["weather"].where(F.col("pressure") < below_kpa).select("weather_key"), "weather_key", "left_semi")
        .join(t["accident"].select("accident_key", "visibility"), "accident_key")
        .select("visibility", "fatal")
    )
    return _rollup(base, ["visibility", "fatal"])


def rollup_pedestrians(t: Tables) -> DataFrame:
    base = t["fact_table"].where(F.col("num_pedestrians") != -1).select("intersection", "num_pedestrians", "fatal")
    return _rollup(base, ["intersection", "num_pedestrians", "fatal"])


def _freq(t: Tables, *cols: str) -> DataFrame:
    return _by_count(t["accident"].groupBy(*cols).agg(F.count(F.lit(1)).alias("n")), *cols)


def freq_light(t: Tables) -> DataFrame:
    return _freq(t, "visibility")


def freq_environment(t: Tables) -> DataFrame:
    return _freq(t, "environment")


def freq_road_surface(t: Tables) -> DataFrame:
    return _freq(t, "road_surface")


def freq_conditions(t: Tables) -> DataFrame:
    return _freq(t, "visibility", "environment", "road_surface")


def surface_by_weather(t: Tables) -> DataFrame:
    base = (
        t["fact_table"].select("weather_key", "accident_key")
        .join(t["weather"].select("weather_key", "type"), "weather_key")
        .join(t["accident"].select("accident_key", "road_surface"), "accident_key")
    )
    return _by_count(base.groupBy("road_surface", "type").agg(F.count(F.lit(1)).alias("n")), "road_surface", "type")


def fatal_by_intersection(t: Tables) -> DataFrame:
    return t["fact_table"].where(F.col("fatal")).groupBy("fatal", "intersection").agg(F.count(F.lit(1)).alias("n"))


def fatal_by_intersection_area(t: Tables, word: str = "Centretown") -> DataFrame:
    loc = t["location"].where(F.col("neighbourhood").contains(word)).select("location_key", "neighbourhood")
    return (
        t["fact_table"].where(F.col("fatal")).select("location_key", "fatal", "intersection").join(loc, "location_key")
        .groupBy("fatal", "intersection", "neighbourhood").agg(F.count(F.lit(1)).alias("n"))
    )


def top_intersections(t: Tables, k: int = 10) -> DataFrame:
    """The k most frequent (road_name, intersection1, intersection2) groups.

    Aggregation combines map-side, so the hot intersection costs one partial row
    per task; ``orderBy().limit()`` plans as a top-k without a global sort.
    """
    keys = ["road_name", "intersection1", "intersection2"]
    return _by_count(t["location"].groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), *keys).limit(k)


def top_area_light(t: Tables, k: int = 10, unknown: str = "00 - Unknown") -> DataFrame:
    base = (
        t["fact_table"].select("location_key", "accident_key")
        .join(t["accident"].where(F.col("visibility") != unknown).select("accident_key", "visibility"), "accident_key")
        .join(t["location"].select("location_key", "neighbourhood"), "location_key")
    )
    return _by_count(base.groupBy("neighbourhood", "visibility").agg(F.count(F.lit(1)).alias("n")),
                     "neighbourhood", "visibility").limit(k)


def event_day_rates(t: Tables, first_day: str = "2013-01-01", last_day: str = "2017-12-31") -> DataFrame:
    """Per neighbourhood, collisions a day on days with and without a running city event."""
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    start, end = F.greatest("start_date", lo), F.least("end_date", hi)
    running = t["event"].where((F.col("start_date") <= F.col("end_date")) & (start <= end))
    event_days = running.select(F.explode(F.sequence(start, end)).alias("day")).agg(F.count_distinct("day")).scalar()
    counts = (
        t["fact_table"].select("time_key", "location_key", (F.size("event_key") > 0).alias("during"))
        .join(t["hour"].where(F.col("date").between(lo, hi)).select("time_key"), "time_key")
        .join(t["location"].select("location_key", "neighbourhood"), "location_key")
        .groupBy("neighbourhood").agg(F.count_if("during").alias("on"), F.count_if(~F.col("during")).alias("off"))
        .withColumn("event_days", event_days)
    )
    kinds = F.inline(F.array(
        F.struct(F.lit(True).alias("event_day"), F.col("event_days").alias("days"), F.col("on").alias("collisions")),
        F.struct(F.lit(False).alias("event_day"), (F.datediff(hi, lo) + 1 - F.col("event_days")).alias("days"),
                 F.col("off").alias("collisions"))))
    return counts.select("neighbourhood", kinds).withColumn(
        "per_day", F.when(F.col("days") > 0, F.col("collisions") / F.col("days")))


def weather_collision_rates(t: Tables, weather: DataFrame, stations: DataFrame,
                            start: str = "2013-01-01 00:00:00") -> DataFrame:
    """Collisions per 1,000 station-hours of each weather type, over all delivered hours.

    An hour whose deliveries differ in type counts once under each. Collisions are counted
    per station and hour before the join, so an hour with many of them is one row there.
    """
    kind = F.when(F.col("weather") == "NA", "Unknown").otherwise(F.coalesce("weather", F.lit("Unknown")))
    hours = (
        weather.where(F.col("date_time") >= F.lit(start).cast("timestamp_ntz"))
        .join(stations.select("station_id", F.col("name").alias("station_name")), "station_name")
        .select("station_id", "date_time", kind.alias("type")).distinct()
    )
    matched = t["fact_table"].groupBy("station_id", F.col("weather_time").alias("date_time")).agg(
        F.count(F.lit(1)).alias("n"))
    return (
        hours.join(matched, ["station_id", "date_time"], "left").groupBy("type")
        .agg(F.count(F.lit(1)).alias("station_hours"), F.coalesce(F.sum("n"), F.lit(0)).alias("collisions"))
        .withColumn("per_1000_hours", 1000 * F.col("collisions") / F.col("station_hours"))
    )


def daily_collisions_weather(t: Tables, weather: DataFrame, stations: DataFrame, first_day: str = "2013-01-01",
                             last_day: str = "2017-12-31") -> DataFrame:
    """Each day's collisions, running events and temperatures, days without any included.

    Temperatures are all delivered ones of the stations, whether or not a collision happened
    near them. The heating and cooling measures say how far the day's mean lies below or
    above 18 degrees. Events are counted by their first day and the day after their last, so
    long ones cost no more than short ones.
    """
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    days = t["hour"].sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("date"))
    collisions = (
        t["fact_table"].select("time_key", "fatal").join(t["hour"].select("time_key", "date"), "time_key")
        .groupBy("date").agg(F.count(F.lit(1)).alias("collisions"), F.count_if("fatal").alias("fatal"))
    )
    running = t["event"].where((F.col("start_date") <= F.col("end_date")) & (F.col("end_date") >= lo))
    starts = running.select(F.greatest("start_date", lo).alias("date"), F.lit(1).alias("change"))
    ends = running.select(F.date_add("end_date", 1).alias("date"), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy("date").agg(F.sum("change").alias("change"))
    temps = (
        weather.where(F.col("temp_c").isNotNull())
        .join(stations.select(F.col("name").alias("station_name")), "station_name", "left_semi")
        .groupBy(F.to_date("date_time").alias("date")).agg(F.min("temp_c").alias("min_temp"), F.max("temp_c").alias("max_temp"))
    )
    mean = (F.col("min_temp") + F.col("max_temp")) / 2
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return (
        days.join(collisions, "date", "left").join(changes, "date", "left").fillna(0)
        .withColumn("events", F.sum("change").over(so_far)).join(temps, "date", "left").withColumn("mean_temp", mean)
        .select("date", "collisions", "fatal", "events", "min_temp", "max_temp", "mean_temp",
                F.when(F.col("mean_temp").isNotNull(), F.greatest(18 - F.col("mean_temp"), F.lit(0.0))).alias("heat_deg_days"),
                F.when(F.col("mean_temp").isNotNull(), F.greatest(F.col("mean_temp") - 18, F.lit(0.0))).alias("cool_deg_days"))
    )


def street_collision_rates(roads: DataFrame, locations: DataFrame, collisions: DataFrame) -> DataFrame:
    """Collisions per kilometre of each named street, streets without collisions included.

    A collision counts for the street nearest to it. Collisions are counted per street before
    the streets are joined, so a street with very many of them is one row there.
    """
    steps = F.greatest(F.size("path") - 1, F.lit(0))
    metres = F.aggregate(
        F.zip_with(F.slice("path", F.lit(1), steps), F.slice("path", F.lit(2), steps),
                   lambda a, b: F.hypot(a["x"] - b["x"], a["y"] - b["y"])),
        F.lit(0.0), lambda total, step: total + step)
    streets = roads.where(F.col("road_name").isNotNull()).groupBy("road_name").agg(
        F.count(F.lit(1)).alias("segments"), (F.sum(metres) / 1000).alias("length_km"))
    fatal = F.lower("collision_classification").contains("01")
    counts = (
        locations.where(F.col("layer_road").isNotNull()).select("record", F.col("layer_road").alias("road_name"))
        .join(collisions.select("record", fatal.alias("fatal")), "record")
        .groupBy("road_name").agg(F.count(F.lit(1)).alias("collisions"), F.count_if("fatal").alias("fatal"))
    )
    return streets.join(counts, "road_name", "left").fillna(0, ["collisions", "fatal"]).withColumn(
        "per_km", F.when(F.col("length_km") > 0, F.col("collisions") / F.col("length_km")))
