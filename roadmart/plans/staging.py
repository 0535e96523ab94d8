"""Staging jobs: raw deliveries to cleaned tables and dimensions.

Each function takes DataFrames and returns DataFrames; nothing is collected.
Functions that can reject rows return ``(kept, rejects)``, where rejects keep
the offending row's key and a ``reason``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.calendar import calendar_columns, holiday_calendar
from roadmart.functions.geo import point_struct, tm_forward, tm_inverse, geodesic_km
from roadmart.functions.streets import UNKNOWN, parse_streets
from roadmart.functions.timeparse import (
    compact_date,
    day_minute_timestamp,
    hhmm,
    minute_of_day,
    normalize_date,
)
from roadmart.operators.keys import latest_per_key, split_repeated, with_dense_keys
from roadmart.operators.partitions import spread_if_narrow
from roadmart.operators.spatial import (
    containing_polygon,
    nearest_segment,
    polygon_cell_index,
    segment_cell_index,
)
from roadmart.operators.temporal import band_semi_join, interpolate_by_position


@dataclass(frozen=True)
class MartParams:
    """Parameters of the mart build, with the city's defaults."""

    centre_lat: float = 45.42
    centre_lon: float = -75.69
    station_radius_km: float = 15.0
    first_year: int = 2013
    weather_start: str = "2013-01-01 00:00:00"
    match_window_s: int = 30 * 60
    road_max_dist_m: float = 250.0
    polygon_cell_m: float = 200.0
    min_time_candidates: int = 2
    lookup_tile_deg: float = 0.05


# Label columns filled with the unknown sentinel, and the pedestrian sentinel.
FILLED_LABELS = ["environment", "traffic_control", "light", "impact_type", "collision_location"]
PEDESTRIAN_UNKNOWN = -1

STAGED_COLLISION_COLUMNS = [
    "record", "ingested_at", "collision_date", "collision_time", "minute_of_day", "collision_ts",
    "latitude", "longitude", "road_name", "intersection1", "intersection2",
    "environment", "road_surface", "traffic_control", "light", "impact_type", "pedestrian",
    "collision_location", "collision_classification",
]


def parse_collisions(raw: DataFrame) -> DataFrame:
    """Parse and fill one collision row per input row (no deduplication).

    Adds collision_date, minute_of_day, collision_time, collision_ts, degree
    coordinates (given pair, else the inverse grid projection of x/y; a 0/0
    pair counts as missing) and street fields; fills label gaps.
    """
    lat_ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~(
        (F.col("latitude") == 0) & (F.col("longitude") == 0)
    )
    xy_ok = F.col("x").isNotNull() & F.col("y").isNotNull() & ~((F.col("x") == 0) & (F.col("y") == 0))
    # Only one of the given and the projected pair is set, so ``greatest`` picks it. Unlike a branch it always
    # evaluates both, which lets Spark compute the projection's shared terms once.
    to_project = ~F.coalesce(lat_ok, F.lit(False)) & xy_ok
    inv_lat, inv_lon = tm_inverse(F.when(to_project, F.col("x")), F.when(to_project, F.col("y")))
    minutes = minute_of_day(F.col("time"))
    day = normalize_date(F.col("date"))
    cols = {
        "collision_date": day,
        "minute_of_day": minutes,
        "collision_time": hhmm(minutes),
        "collision_ts": day_minute_timestamp(day, minutes),
        "latitude": F.greatest(F.when(lat_ok, F.col("latitude")), inv_lat),
        "longitude": F.greatest(F.when(lat_ok, F.col("longitude")), inv_lon),
        **parse_streets(F.col("location")),
        **{c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in FILLED_LABELS},
        "pedestrian": F.coalesce(F.col("pedestrian"), F.lit(PEDESTRIAN_UNKNOWN)),
    }
    return raw.withColumns(cols).drop("year", "control_state", "location", "x", "y")


def collision_reject_reason() -> F.Column:
    return (
        F.when(F.col("collision_date").isNull(), F.lit("unreadable date"))
        .when(F.col("time").isNull(), F.lit("missing time"))
        .when(F.col("minute_of_day").isNull(), F.lit("unreadable time"))
    )


def latest_parsed_collisions(raw: DataFrame) -> DataFrame:
    """Latest delivery per record, parsed, with a reject ``reason`` (NULL when clean).

    Rows are parsed where they are scanned (a narrow scan is first spread over
    the cores), then deduplicated: parsing is per row and deterministic, so the
    latest row is the same either way, and the CPU-heavy parse never runs after
    a shuffle that adaptive execution may have coalesced into a few tasks.
    Most records are delivered once, and their rows aren't shuffled. For the others,
    deduplication is a map-side-combined hash aggregate on record, so a record
    delivered many times never gathers its rows in one task.
    """
    once, again = split_repeated(spread_if_narrow(raw), ["record"])
    once, again = (parse_collisions(rows).withColumn("reason", collision_reject_reason()) for rows in (once, again))
    return once.unionByName(latest_per_key(again, ["record"], "ingested_at"))


def without_derived(parsed: DataFrame) -> DataFrame:
    """Parsed collisions as they are stored: without what :func:`with_derived` adds again.

    The delivered texts of date and time stay only with rejected rows, to show what could not be read.
    """
    unread = F.col("reason").isNotNull()
    return parsed.drop("collision_time", "collision_ts").withColumns({c: F.when(unread, F.col(c)) for c in ("date", "time")})


def with_derived(stored: DataFrame) -> DataFrame:
    """Add a collision's time as text and as a timestamp, which follow from its day and minute."""
    minute = F.col("minute_of_day")
    return stored.withColumns({"collision_time": hhmm(minute), "collision_ts": day_minute_timestamp(F.col("collision_date"), minute)})


def merge_parsed_collisions(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The latest row per record of two parsed frames."""
    once, again = split_repeated(stored.unionByName(added), ["record"])
    return once.unionByName(latest_per_key(again, ["record"], "ingested_at"))


def split_collisions(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged collision rows and rejects of a parsed frame."""
    kept = parsed.where(F.col("reason").isNull()).select(*STAGED_COLLISION_COLUMNS)
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "record", "ingested_at", "source_file", "date", "time", "reason"
    )
    return kept, rejects


def clean_collisions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest delivery per record, parsed; rows with a bad date or time go to rejects."""
    return split_collisions(latest_parsed_collisions(raw))


def select_stations(stations: DataFrame, p: MartParams = MartParams()) -> DataFrame:
    """Stations strictly within the radius (WGS-84 ellipsoidal distance) that still
    reported hourly data in or after the first year. A NULL last year fails."""
    with_d = stations.withColumn(
        "distance_km",
        geodesic_km(F.lit(p.centre_lat), F.lit(p.centre_lon), F.col("latitude_dd"), F.col("longitude_dd")),
    )
    return with_d.where((F.col("distance_km") < p.station_radius_km) & (F.col("hly_last_year") >= p.first_year)).select(
        "station_id", "name", F.col("latitude_dd").alias("latitude"), F.col("longitude_dd").alias("longitude"), "distance_km"
    )


#: Tens of degrees, and -1 for a direction that is not known.
WIND_DIRECTIONS = (-1, 36)

WEATHER_COLUMNS = [
    "station_id", "station_name", "latitude", "longitude", "date_time", "temperature", "weather_type",
    "visibility", "wind_speed", "wind_direction", "pressure",
]


def prepare_weather(
    weather: DataFrame, selected: DataFrame, collisions: DataFrame, p: MartParams = MartParams()
) -> DataFrame:
    """Selected stations' hours near some collision time, interpolated and filled.

    Cheap filters run first (station name, start date), then the band semi
    join against collision timestamps, then one row per name and hour, which each station of that
    name gets, the per-station interpolation of temperature and the sentinel fills. Rows with an impossible
    wind direction are no neighbours of the others: temperatures are filled without them.
    The per-station window holds at most one row per hour of the covered span.
    """
    stations = selected.select("station_id", F.col("name").alias("station_name"), "latitude", "longitude").distinct()
    obs = weather.where(F.col("date_time") >= F.lit(p.weather_start).cast("timestamp_ntz")).join(
        stations, "station_name", "left_semi")
    near = band_semi_join(obs, "date_time", collisions, "collision_ts", p.match_window_s)
    one = latest_per_key(
        near.select(
            "station_name", "date_time", "temp_c",
            "wind_dir_10s_deg", "wind_spd_kmh", "visibility_km", "stn_press_kpa", "weather",
        ),
        ["station_name", "date_time"],
        "temp_c",
    ).join(stations, "station_name")
    impossible = F.coalesce(~F.col("wind_dir_10s_deg").between(*WIND_DIRECTIONS), F.lit(False))
    filled = interpolate_by_position(
        one.withColumn("_impossible", impossible), ["station_id", "_impossible"], [("date_time", False)], "temp_c", "temperature", fill_leading=True
    ).select(
        "station_id", "station_name", "latitude", "longitude", "date_time", "temperature",
        F.when(F.col("weather").isNull() | (F.col("weather") == "NA"), F.lit("Unknown")).otherwise(F.col("weather")).alias("weather_type"),
        F.coalesce("visibility_km", F.lit(-1.0)).alias("visibility"),
        F.coalesce("wind_spd_kmh", F.lit(-1)).alias("wind_speed"),
        F.coalesce("wind_dir_10s_deg", F.lit(-1)).alias("wind_direction"),
        F.coalesce("stn_press_kpa", F.lit(-1.0)).alias("pressure"),
    )
    return filled


def clean_weather(
    weather: DataFrame, selected: DataFrame, collisions: DataFrame, p: MartParams = MartParams()
) -> tuple[DataFrame, DataFrame]:
    """The weather dimension rows and the rows rejected for a wind direction outside -1..36."""
    filled = prepare_weather(weather, selected, collisions, p)
    bad = ~F.col("wind_direction").between(*WIND_DIRECTIONS)
    rejects = filled.where(bad).withColumn("reason", F.lit("wind_direction out of range"))
    return filled.where(~bad), rejects


def build_hour_dimension(weather_dim: DataFrame) -> DataFrame:
    """One calendar row per weather row, sharing its key columns.

    The holiday calendar is built from the distinct years present: a table of a
    dozen rows per year, broadcast by the planner.
    """
    cal = weather_dim.select("station_id", "date_time", *[v.alias(k) for k, v in calendar_columns(F.col("date_time")).items()])
    holidays = holiday_calendar(cal.select("year"))
    return (
        cal.join(F.broadcast(holidays), "date", "left")
        .withColumn("holiday", F.col("holiday_name").isNotNull())
        .select("station_id", "date_time", "time", "date", "day_of_week", "month", "year", "weekend", "holiday", "holiday_name")
    )


def load_event_dimension(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (name, start_date, end_date) events with dense surrogate keys.

    Names are taken exactly as given. Rows with a NULL or empty name or an
    unreadable start or end go to rejects; reversed ranges are kept.
    """
    parsed = events.withColumns(
        {"start_date": compact_date(F.col("start_text")), "end_date": compact_date(F.col("end_text"))}
    ).withColumn(
        "reason",
        F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("missing name"))
        .when(F.col("start_date").isNull(), F.lit("unreadable start"))
        .when(F.col("end_date").isNull(), F.lit("unreadable end")),
    )
    kept = parsed.where(F.col("reason").isNull()).select("name", "start_date", "end_date").distinct()
    dim = with_dense_keys(kept, "event_key", ["name", "start_date", "end_date"]).select(
        "event_key", "name", "start_date", "end_date"
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select("event_id", "name", "start_text", "end_text", "reason")
    return dim, rejects


LOCATION_COLUMNS = [
    "record", "latitude", "longitude", "layer_road", "road_name", "intersection1", "intersection2", "neighbourhood",
]


def repair_roads(df: DataFrame, layer_road: str = "layer_road") -> DataFrame:
    """Fill unusable street fields from the road layer's name.

    With R = lower(layer road): a road_name of '00 - Unknown' or 'st' becomes R.
    Then, if road_name equals intersection1, a usable intersection2 moves up and
    is cleared; otherwise an intersection1 of '00 - Unknown' or 'st' becomes R.
    When R is NULL the fields stay.
    """
    r = F.lower(F.col(layer_road))

    def unusable(c: F.Column) -> F.Column:
        return c.isin(UNKNOWN, "st")

    road = F.when(r.isNotNull() & unusable(F.col("road_name")), r).otherwise(F.col("road_name"))
    df = df.withColumn("road_name", road)
    i2_usable = F.col("intersection2").isNotNull() & (F.col("intersection2") != UNKNOWN)
    same = F.col("road_name") == F.col("intersection1")
    return df.withColumns(
        {
            "intersection1": F.when(same & i2_usable, F.col("intersection2"))
            .when(~same & r.isNotNull() & unusable(F.col("intersection1")), r)
            .otherwise(F.col("intersection1")),
            "intersection2": F.when(same & i2_usable, F.lit(None).cast("string")).otherwise(F.col("intersection2")),
        }
    )


def enrich_locations(
    collisions: DataFrame,
    roads: DataFrame,
    neighbourhoods: DataFrame,
    p: MartParams = MartParams(),
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """The location rows: nearest named road, repaired streets, neighbourhood, point.

    Collisions without coordinates go to rejects. ``keep`` names extra input
    columns carried through.
    """
    located = collisions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rejects = collisions.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
        "record", F.lit("no coordinates").alias("reason")
    )
    gx, gy = tm_forward(F.col("latitude"), F.col("longitude"))
    pts = located.select(
        *keep, "record", "latitude", "longitude", "road_name", "intersection1", "intersection2", gx.alias("_gx"), gy.alias("_gy")
    )
    road_idx = segment_cell_index(roads, "road_id", "road_name", "path", p.road_max_dist_m)
    poly_idx = polygon_cell_index(neighbourhoods, "ons_id", "name", "rings", p.polygon_cell_m)
    with_road = nearest_segment(pts, road_idx, "_gx", "_gy", p.road_max_dist_m, prefix="_road")
    with_poly = containing_polygon(with_road, poly_idx, "_gx", "_gy", p.polygon_cell_m, "_ons_id", "_ons_name")
    out = repair_roads(with_poly.withColumnRenamed("_road_name", "layer_road"))
    out = out.withColumn("neighbourhood", F.coalesce(F.col("_ons_name"), F.lit(UNKNOWN))).withColumn(
        "geom", point_struct(F.col("longitude"), F.col("latitude"))
    )
    return out.select(*LOCATION_COLUMNS, "geom", *keep), rejects
