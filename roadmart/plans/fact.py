"""The collision fact: weather match, active events and the three measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.geo import great_circle_km
from roadmart.functions.timeparse import epoch_seconds, hhmm
from roadmart.operators.temporal import interval_days
from roadmart.plans.quality import breaks_collision_rules

FACT_COLUMNS = [
    "record", "station_id", "weather_time", "distance_km", "n_events", "fatal", "intersection", "num_pedestrians",
]


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    """A point on the unit sphere; the product of two such vectors is the cosine of the angle between them."""
    y, x = F.radians(lat), F.radians(lon)
    return [(F.cos(y) * F.cos(x)).alias("ux"), (F.cos(y) * F.sin(x)).alias("uy"), F.sin(y).alias("uz")]


def station_list(weather_dim: DataFrame) -> DataFrame:
    """One row whose ``stations`` lists every station's id, place and unit vector, in order of their id."""
    place = F.struct("station_id", "latitude", "longitude", *_unit_vector(F.col("latitude"), F.col("longitude")))
    return weather_dim.select("station_id", "latitude", "longitude").distinct().agg(
        F.sort_array(F.collect_list(place)).alias("stations"))


def hour_slots(weather_dim: DataFrame, k: int) -> DataFrame:
    """(collision_date, hour, slots): the observation times that can hold one of the ``k`` rows
    nearest in time to some minute of the hour.

    A time before the hour is left out when ``k`` rows of the date lie between the two, and so is
    one after it. What an hour holds thus depends on the stations alone, not on the collisions.
    ``seen`` has the positions in :func:`station_list` of the stations that reported, in order, or
    NULL where each did once. Their weather keys follow each other from ``first_key`` on.
    """
    day, span = F.to_date("date_time"), Window.partitionBy("collision_date")
    stations = station_list(weather_dim)
    place = ["station_id", "latitude", "longitude"]
    at = stations.select(F.posexplode("stations").alias("at", "s")).select("at", *[F.col(f"s.{c}").alias(c) for c in place])
    gapless = F.max("weather_key") - F.min("weather_key") == F.count(F.lit(1)) - 1
    times = (
        weather_dim.join(F.broadcast(at), place).groupBy("date_time")
        .agg(F.sort_array(F.collect_list(F.col("at").cast("short"))).alias("seen"), F.when(gapless, F.min("weather_key")).otherwise(
            F.raise_error(F.lit("the weather keys of a time don't follow each other"))).alias("first_key"))
        .crossJoin(F.broadcast(stations.select(_places(F.col("stations")).alias("_every"))))
        .select(day.alias("collision_date"), "date_time", epoch_seconds(F.col("date_time")).alias("ts_s"),
                F.size("seen").alias("n"), "first_key", F.nullif("seen", "_every").alias("seen"))
        .withColumn("upto", F.sum("n").over(span.orderBy("date_time")))
    )
    days = times.groupBy("collision_date").agg(
        F.collect_list(F.struct("ts_s", "date_time", "n", "upto", "first_key", "seen")).alias("slots"))
    start = epoch_seconds(F.col("collision_date").cast("timestamp_ntz")) + F.col("hour") * 3600

    def rows_until(second: Column) -> Column:
        return F.aggregate("slots", F.lit(0).cast("bigint"), lambda n, s: n + F.when(s["ts_s"] <= second, s["n"]).otherwise(0))

    hours = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumns(
        {"_before": rows_until(start), "_within": rows_until(start + 3599)})
    near = F.filter("slots", lambda s: F.when(s["ts_s"] <= start, F.col("_before") - s["upto"] < k).otherwise(
        s["upto"] - s["n"] - F.col("_within") < k))
    return hours.select("collision_date", "hour", near.alias("slots"))


def _places(stations: Column) -> Column:
    """The positions of a list of stations."""
    return F.transform(stations, lambda _s, i: i.cast("short"))


def _weather_key(slot: Column, at: Column) -> Column:
    """The key of the row that the station at a position has in a slot."""
    return slot["first_key"] + F.when(slot["seen"].isNull(), at).otherwise(F.array_position(slot["seen"], at) - 1)


def _nearest_in_time(slots: Column, second: Column, k: int, pick: Callable[[Column, Column, Column], Column]) -> Column:
    """``pick(gap_min, slot, room)`` of each slot, where the first ``room`` of its stations are among the
    ``k`` rows nearest to ``second`` (absolute minutes, then date_time, then station_id)."""

    def rank(s: Column) -> Column:
        return F.struct(F.abs(s["ts_s"] - second), s["ts_s"])

    def room(s: Column) -> Column:
        nearer = F.aggregate(slots, F.lit(0), lambda n, o: n + F.when(rank(o) < rank(s), o["n"]).otherwise(0))
        return F.greatest(F.lit(0), k - nearer)

    return F.flatten(F.transform(slots, lambda s: F.flatten(F.transform(
        F.array(room(s)), lambda r: pick(F.abs(s["ts_s"] - second) / 60.0, s, r)))))


def _second() -> Column:
    return epoch_seconds(F.col("collision_date").cast("timestamp_ntz")) + F.col("minute_of_day") * 60


def _hour() -> Column:
    return F.floor(F.col("minute_of_day") / 60).cast("int")


def time_candidates(collisions: DataFrame, weather_dim: DataFrame, k: int) -> DataFrame:
    """For each distinct (collision_date, minute_of_day): the k weather rows of that
    date nearest in time (absolute minutes, then date_time, then station_id)."""
    minutes = collisions.select("collision_date", "minute_of_day").distinct().withColumn("hour", _hour())

    def rows(gap: Column, slot: Column, room: Column) -> Column:
        seen = F.slice(F.coalesce(slot["seen"], _places(F.col("stations"))), 1, room)
        return F.transform(seen, lambda i: F.struct(
            gap.alias("gap_min"), slot["date_time"].alias("date_time"), F.get("stations", i)["station_id"].alias("station_id"),
            _weather_key(slot, i).alias("weather_key")))

    slots = F.broadcast(hour_slots(weather_dim, k))
    return minutes.join(slots, ["collision_date", "hour"]).crossJoin(F.broadcast(station_list(weather_dim))).select(
        "collision_date", "minute_of_day", F.array_sort(_nearest_in_time(F.col("slots"), _second(), k, rows)).alias("cands"))


#: Stations whose cosines differ by less are told apart by their exact distance.
_SAME_COSINE = 1e-12


def match_weather_all(collisions: DataFrame, weather_dim: DataFrame, k: int) -> DataFrame:
    """Every collision with its weather match, or NULL match columns and a ``reason``.

    Of each collision's k rows nearest in time (see :func:`time_candidates`) the nearest station
    wins, in the order great-circle distance, time gap, date_time, station_id. Candidates are looked
    up in the collision's hour and never stored for each minute or collision. The hours are broadcast,
    so collisions aren't shuffled: their number is that of the calendar, and an hour in which every
    station reported takes the same space however many there are. ``reason`` is
    NULL for matched rows; collisions whose date has no observation get one.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    here = dict(zip(("ux", "uy", "uz"), _unit_vector(lat, lon)))
    joined = (
        collisions.withColumn("hour", _hour())
        .join(F.broadcast(hour_slots(weather_dim, k)), ["collision_date", "hour"], "left")
        .crossJoin(F.broadcast(station_list(weather_dim)))
        .withColumns({"_second": _second(), **{f"_{c}": v for c, v in here.items()}})
    )

    def cosine(e: Column) -> Column:
        return F.coalesce(e["ux"] * F.col("_ux") + e["uy"] * F.col("_uy") + e["uz"] * F.col("_uz"), F.lit(0.0))

    def closest(seen: Column) -> Column:
        best = F.array_max(F.transform(seen, lambda i: F.get("_cosines", i)))
        return F.flatten(F.transform(F.array(best), lambda b: F.filter(seen, lambda i: F.get("_cosines", i) >= b - _SAME_COSINE)))

    joined = joined.withColumns({"_cosines": F.transform("stations", cosine), "_every": _places(F.col("stations"))})
    joined = joined.withColumn("_closest", closest(F.col("_every")))

    def nearest(gap: Column, slot: Column, room: Column) -> Column:
        some = closest(F.slice(F.coalesce(slot["seen"], F.col("_every")), 1, room))
        ends = F.when(room == 0, F.array().cast("array<smallint>")).when(
            slot["seen"].isNull() & (room >= slot["n"]), F.col("_closest")).otherwise(some)
        return F.transform(ends, lambda i: F.struct(
            great_circle_km(lat, lon, F.get("stations", i)["latitude"], F.get("stations", i)["longitude"]).alias("distance_km"),
            gap.alias("gap_min"), slot["date_time"].alias("date_time"), F.get("stations", i)["station_id"].alias("station_id"),
            _weather_key(slot, i).alias("weather_key")))

    match = F.array_min(_nearest_in_time(F.col("slots"), F.col("_second"), k, nearest))
    return joined.withColumn("_m", match).select(
        *collisions.columns,
        F.col("_m.station_id").alias("station_id"),
        F.col("_m.date_time").alias("weather_time"),
        F.col("_m.distance_km").alias("distance_km"),
        F.col("_m.gap_min").alias("gap_min"),
        F.col("_m.weather_key").alias("weather_key"),
        F.when(F.col("_m").isNull(), F.lit("no weather on collision date")).alias("reason"),
    )


def events_by_day(event_dim: DataFrame) -> DataFrame:
    """(day, event_keys, event_names): events running on each day, keys and names
    sorted. One row per covered day, so the table is bounded by the calendar span."""
    days = interval_days(event_dim, "start_date", "end_date", "day")
    return days.groupBy(F.col("day").alias("collision_date")).agg(
        F.sort_array(F.collect_list("event_key")).alias("event_keys"),
        F.sort_array(F.collect_list("name")).alias("event_names"),
    )


def fact_measures() -> dict[str, F.Column]:
    """fatal, intersection and num_pedestrians of a cleaned collision row."""
    return {
        "fatal": F.lower(F.col("collision_classification")).contains("01"),
        "intersection": F.lower(F.col("collision_location")).contains("intersection")
        | ~F.col("traffic_control").isin("10 - No control", "00 - Unknown"),
        "num_pedestrians": F.col("pedestrian").cast("int"),
    }


#: What the mart's tables take from a parsed collision, besides its place.
FACT_INPUTS = ["collision_date", "minute_of_day", "environment", "road_surface", "traffic_control", "light", "impact_type",
               "fatal", "intersection", "num_pedestrians"]

def fact_with_reason(located: DataFrame, weather_dim: DataFrame, event_dim: DataFrame, k: int) -> DataFrame:
    """Fact rows and rejects of located collisions, in one frame that holds all columns of their mart rows.

    They are told apart by ``reason`` (NULL for facts), so a single pass computes both. Facts that break a
    rule of the mart are ``quarantined``. ``weather_dim`` carries ``weather_key``. Events are only counted here: the
    keys of a day's events are the same for all its collisions, and :func:`with_event_keys` adds them at the end.
    """
    rows = breaks_collision_rules(located.withColumn("collision_time", hhmm(F.col("minute_of_day"))), "quarantined")
    matched = match_weather_all(rows.drop("collision_time"), weather_dim, k)
    counts = events_by_day(event_dim).select("collision_date", F.size("event_keys").alias("n_events"))
    return matched.join(F.broadcast(counts), "collision_date", "left").withColumn(
        "n_events", F.coalesce("n_events", F.lit(0)))


def with_event_keys(facts: DataFrame, event_dim: DataFrame) -> DataFrame:
    """Add ``event_keys``, the sorted keys of the events running on each fact's date.

    The days' keys are broadcast: a row per day of the calendar. Facts keep their order; where those of
    a day lie next to each other, files hold their equal arrays in little space.
    """
    keys = events_by_day(event_dim).select("collision_date", "event_keys")
    return facts.join(F.broadcast(keys), "collision_date", "left").withColumn(
        "event_keys", F.coalesce("event_keys", F.array().cast("array<bigint>")))
