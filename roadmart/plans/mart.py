"""Building, validating and publishing the star schema.

``build_mart`` runs every stage through a :class:`StageStore`, so a stopped
build resumes from the stages that finished and a forced refresh rebuilds
all. Mart tables are written to a folder of their own (fact last), checked
for key problems, and only then registered as views named ``hour``,
``location``, ``accident``, ``weather``, ``event`` and ``fact_table``.
``publish`` stores them for programs started later, and ``open_published``
gives any session the tables published last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions.geo import point_struct
from roadmart.functions.timeparse import hhmm
from roadmart.operators.keys import keys_from_ranks, with_group_ranks, with_partition_ranks
from roadmart.operators.spatial import TILE_COLUMNS, by_tile
from roadmart.operators.validate import split_valid
from roadmart.plans import quality, staging
from roadmart.plans.fact import FACT_INPUTS, fact_measures, fact_with_reason, with_event_keys
from roadmart.sources.stages import (
    StageStore,
    code_version,
    file_signature,
    fingerprint,
    last_committed,
    new_run_folder,
    work_root,
)
from roadmart.sources.tables import RAW_SCHEMAS, RawTables, table_path

MART_TABLES = ["hour", "location", "accident", "weather", "event", "fact_table"]

PUBLISHED_COLUMNS = {
    "hour": ["time_key", "time", "date", "day_of_week", "month", "year", "weekend", "holiday", "holiday_name"],
    "location": ["location_key", "latitude", "longitude", "road_name", "intersection1", "intersection2", "neighbourhood",
                 "geom"],
    "accident": ["accident_key", "accident_time", "environment", "road_surface", "traffic_control", "visibility",
                 "impact_type"],
    "weather": ["weather_key", "station_name", "latitude", "longitude", "temperature", "type", "visibility", "wind_speed",
                "wind_direction", "pressure"],
    "event": ["event_key", "name", "start_date", "end_date"],
    "fact_table": ["time_key", "location_key", "accident_key", "weather_key", "event_key", "fatal", "intersection",
                   "num_pedestrians"],
}


#: The coordinates of a stored location, which its point holds.
DEGREES = {"latitude": "geom.y", "longitude": "geom.x"}


@dataclass
class Mart:
    """Staged results and published tables of one mart build; ``version`` names their content.

    ``places`` gives the collisions' places stored by tile, for area lookups; they are written on first use.
    """

    stages: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    built: list[str] = field(default_factory=list)
    reused: list[str] = field(default_factory=list)
    seconds: dict[str, float] = field(default_factory=dict)
    version: str = ""
    places: Callable[[], DataFrame] | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else self.stages[name]


def input_signature(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Per raw table, what tells its current files from earlier ones."""
    return {n: file_signature(spark, table_path(data_dir, n)) for n in RAW_SCHEMAS}


def _k_candidates(stations: DataFrame, minimum: int) -> int:
    return max(minimum, stations.count())


def build_mart(
    spark: SparkSession,
    data_dir: str,
    params: staging.MartParams = staging.MartParams(),
    refresh: bool = False,
    root: str | None = None,
    register: bool = True,
    delivery: str | None = None,
    onto: Mart | None = None,
) -> Mart:
    """Build (or resume) the whole mart from the raw tables in ``data_dir``.

    With ``delivery``, the name of a collision file, the mart is built without that file's
    rows. With ``onto``, such a mart, the file's rows are added to it: only they are parsed,
    and only new or corrected collisions are located again. Stations and events are reused;
    weather and facts follow from the merged collisions.
    """
    root = root or f"{work_root(spark)}/roadmart"
    store = StageStore(spark, root, refresh=refresh)
    raw = RawTables.load(spark, data_dir)
    sig = input_signature(spark, data_dir)
    base = (code_version(), tuple(sorted(asdict(params).items())))
    if delivery:
        sig["collision_reports"] += f"|{'with' if onto else 'without'} {delivery}"
        collisions = raw.collisions.where(
            F.col("source_file") == delivery if onto else ~F.col("source_file").eqNullSafe(F.lit(delivery)))
        raw = replace(raw, collisions=collisions)
    fps: dict[str, str] = {}

    def fp(name: str, *deps: str, raw_inputs: tuple[str, ...] = ()) -> str:
        fps[name] = fingerprint([name, base, [fps[d] for d in deps], [sig[r] for r in raw_inputs]])
        return fps[name]

    m = Mart()
    s = m.stages

    def parsed() -> DataFrame:
        rows = staging.latest_parsed_collisions(raw.collisions)
        if onto:
            rows = staging.merge_parsed_collisions(onto["parsed"], rows)
        return staging.without_derived(rows)

    s["parsed"] = staging.with_derived(store.stage("parsed", fp("parsed", raw_inputs=("collision_reports",)), parsed))
    s["collisions"], s["collision_rejects"] = staging.split_collisions(s["parsed"])
    places_fp = fp("places", "parsed")
    m.places = cache(lambda: store.stage(
        "places", places_fp,
        lambda: by_tile(s["collisions"].select("record", "latitude", "longitude"), "latitude", "longitude", "record",
                        params.lookup_tile_deg), by=TILE_COLUMNS))
    s["stations"] = store.stage("stations", fp("stations", raw_inputs=("weather_stations",)),
                                lambda: staging.select_stations(raw.stations, params))
    s["weather_all"] = store.stage(
        "weather_all", fp("weather_all", "stations", "parsed", raw_inputs=("weather_hourly",)),
        lambda: staging.prepare_weather(raw.weather, s["stations"], s["collisions"], params),
    )
    s["clean_weather"] = s["weather_all"].where(F.col("wind_direction").between(*staging.WIND_DIRECTIONS))
    s["weather_rejects"] = s["weather_all"].where(~F.col("wind_direction").between(*staging.WIND_DIRECTIONS))

    def keyed_weather() -> DataFrame:
        valid, _bad = split_valid(quality.weather_candidates(s["weather_all"]), quality.WEATHER_RULES)
        ranked = with_group_ranks(valid.drop("row_id").withColumnRenamed("type", "weather_type"), "_rank", ["date_time"],
                                  ["station_id", "latitude", "longitude", "station_name"], F.lit(True))
        return keys_from_ranks(ranked, "weather_key", "_rank", ["date_time"])

    s["weather"] = store.stage("weather", fp("weather", "weather_all"), keyed_weather)
    s["hour"] = store.stage(
        "hour", fp("hour", "weather"),
        lambda: staging.build_hour_dimension(s["weather"]).join(
            s["weather"].select("station_id", "date_time", F.col("weather_key").alias("time_key")),
            ["station_id", "date_time"],
        ),
    )
    ev_fp = fp("events", raw_inputs=("city_events",))
    s["events"] = store.stage("events", ev_fp, lambda: staging.load_event_dimension(raw.events)[0])
    s["event_rejects"] = store.stage("event_rejects", fp("event_rejects", raw_inputs=("city_events",)),
                                     lambda: staging.load_event_dimension(raw.events)[1])
    def located() -> DataFrame:
        places = s["parsed"]
        if onto:
            version = ["record", F.xxhash64(*sorted(places.columns)).alias("_version")]
            places = places.select("*", version[1]).join(onto["parsed"].select(*version), ["record", "_version"], "left_anti")
        rows = staging.enrich_locations(
            places.withColumns(fact_measures()), raw.roads, raw.neighbourhoods, params, keep=("reason", *FACT_INPUTS))[0]
        rows = rows.drop("geom")  # it follows from the coordinates
        return rows.unionByName(onto["located"].join(places.select("record"), "record", "left_anti")) if onto else rows

    k = _k_candidates(s["stations"], params.min_time_candidates)
    fact_fp = fp("fact_all", "parsed", "weather", "events", raw_inputs=("road_segments", "neighbourhoods")) + f"-k{k}"

    def matched() -> DataFrame:
        """Every collision with coordinates, located and matched; those of a minute lie next to each other."""
        rows = fact_with_reason(located().withColumnRenamed("reason", "unreadable"), s["weather"], s["events"], k)
        counted = F.col("unreadable").isNull() & F.col("reason").isNull() & ~F.col("quarantined")
        return with_partition_ranks(rows, "_rank", "_part", ["collision_date", "minute_of_day", "latitude", "longitude"], counted)

    s["fact_staged"] = store.stage("fact_staged", fact_fp, matched)
    s["located"] = s["fact_staged"].select(F.col("unreadable").alias("reason"), *FACT_INPUTS, *staging.LOCATION_COLUMNS)
    geom = point_struct(F.col("longitude"), F.col("latitude")).alias("geom")
    s["locations"] = s["located"].where(F.col("reason").isNull()).select(*staging.LOCATION_COLUMNS, geom)
    s["location_rejects"] = s["collisions"].where(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
        "record", F.lit("no coordinates").alias("reason"))
    readable = s["fact_staged"].where(F.col("unreadable").isNull()).drop("unreadable")
    s["fact_all"] = readable.where(F.col("reason").isNull()).drop("reason")
    s["fact_rejects"] = readable.where(F.col("reason").isNotNull()).select("record", "reason")

    def violations() -> DataFrame:
        unlocated = s["parsed"].where(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
            *[F.col(c) for c in ["record", "latitude", "longitude", "road_name", "intersection1", "intersection2"]],
            F.lit(None).cast("string").alias("layer_road"), F.lit(staging.UNKNOWN).alias("neighbourhood"),
        )
        loc_cand = s["located"].select(*staging.LOCATION_COLUMNS).unionByName(unlocated)
        ev_cand = (
            raw.events.dropDuplicates(["event_id"])
            .withColumns({"start_date": staging.compact_date(F.col("start_text")),
                          "end_date": staging.compact_date(F.col("end_text"))})
        )
        return quality.constraint_violations(
            quality.accident_candidates(s["parsed"]), loc_cand, quality.weather_candidates(s["weather_all"]), ev_cand
        )

    s["violations"] = store.stage("violations", fp("violations", "parsed", "fact_all", "weather_all", "events"),
                                  violations)

    mart_fp = fp("mart", "fact_all", "violations", "hour", "weather", "events")
    m.version = mart_fp
    s["fact"] = keys_from_ranks(s["fact_all"], "collision_key", "_rank", ["_part"]).drop("_part")
    s["quarantine"] = s["fact_all"].where("quarantined")

    fact = s["fact"]
    builders = {
        "hour": lambda: s["hour"],
        "weather": lambda: s["weather"].withColumnRenamed("weather_type", "type"),
        "event": lambda: s["events"],
        "location": lambda: fact.select(
            F.col("collision_key").alias("location_key"), *[c for c in staging.LOCATION_COLUMNS if c not in DEGREES], geom),
        "accident": lambda: fact.select(
            F.col("collision_key").alias("accident_key"), "record", hhmm(F.col("minute_of_day")).alias("accident_time"),
            "environment", "road_surface", "traffic_control", F.col("light").alias("visibility"), "impact_type"),
        "fact_table": lambda: with_event_keys(fact, s["events"]).select(
            F.col("collision_key").alias("accident_key"), "weather_key", F.col("event_keys").alias("event_key"), "fatal",
            "intersection", "num_pedestrians", "record", "station_id", "weather_time", "n_events"),
    }
    # values that a row would hold twice are stored once
    whole = {
        "location": lambda t: t.select("location_key", *[F.col(DEGREES.get(c, c)).alias(c) for c in staging.LOCATION_COLUMNS], "geom"),
        "fact_table": lambda t: t.select(
            F.col("weather_key").alias("time_key"), F.col("accident_key").alias("location_key"), *t.columns),
    }
    build_fact_table = builders["fact_table"]

    def checked_fact_table() -> DataFrame:
        """The fact table, once all keys hold: a mart that fails is never committed."""
        table = build_fact_table()
        problems = quality.key_violations({**m.tables, "fact_table": whole["fact_table"](table)}).limit(1).collect()
        if problems:
            raise ValueError(f"mart key check failed: {problems[0]}")
        return table

    builders["fact_table"] = checked_fact_table
    for name in MART_TABLES:  # fact_table last: its commit marks the mart complete
        stored = store.stage(f"mart_{name}", mart_fp, builders[name])
        m.tables[name] = whole[name](stored) if name in whole else stored
    m.built, m.reused, m.seconds = store.built, store.reused, store.seconds
    if register:
        for name, df in m.tables.items():
            df.createOrReplaceTempView(name)
    return m


def table_counts(m: Mart) -> DataFrame:
    """One row per mart table with its row count."""
    out = None
    for name in MART_TABLES:
        c = m.tables[name].groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        out = c if out is None else out.unionByName(c)
    return out


def publish(m: Mart, root: str) -> str:
    """Store the mart's tables for later programs; returns the folder of this version.

    Readers take the newest complete version, so they never see tables of two builds, and an
    interrupted publication changes nothing for them. Older versions stay.
    """
    folder = new_run_folder(f"{root.rstrip('/')}/published", "version")
    for name, columns in PUBLISHED_COLUMNS.items():
        m.tables[name].select(*columns).write.parquet(f"{folder}/{name}")
    names = m.tables["hour"].sparkSession.createDataFrame([(n,) for n in PUBLISHED_COLUMNS], "table_name string")
    names.coalesce(1).write.parquet(f"{folder}/complete")
    return folder


def open_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The mart tables published last under ``root``, also registered as views of the session."""
    folder = last_committed(spark, f"{root.rstrip('/')}/published", "complete/_SUCCESS")
    if folder is None:
        raise FileNotFoundError(f"no mart has been published under {root}")
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in PUBLISHED_COLUMNS}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
