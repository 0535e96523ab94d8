"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Jobs over the mart build it on first use and reuse the committed stages
afterwards (see :mod:`roadmart.plans.mart`); ``mart_refresh`` forces a full
rebuild. Every job returns a DataFrame and leaves the action to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions.streets import parse_streets as street_columns
from roadmart.functions.geo import tm_inverse
from roadmart.functions.text import utf8_as_latin1
from roadmart.functions.timeparse import normalize_date, normalize_time
from roadmart.operators import profile
from roadmart.operators.cascade import cascade_delete
from roadmart.operators.partitions import spread_if_narrow
from roadmart.operators.spatial import grid_cell, in_box
from roadmart.operators.temporal import interpolate_by_position
from roadmart.plans import deliveries, quality, reports, risk, stable_keys, stored_reports
from roadmart.plans.fact import FACT_COLUMNS, events_by_day
from roadmart.plans.mart import MART_TABLES, Mart, build_mart, input_signature, open_published, publish, table_counts
from roadmart.plans.staging import LOCATION_COLUMNS, MartParams, UNKNOWN, WEATHER_COLUMNS
from roadmart.sources.stages import fingerprint, new_run_folder, work_root
from roadmart.sources.tables import read_raw

_MARTS: dict[tuple[int, str], tuple[dict[str, str], Mart]] = {}


def mart(spark: SparkSession, data_dir: str, refresh: bool = False) -> Mart:
    """The mart of ``data_dir``: built once per session and state of its raw tables, resumed
    from committed stages."""
    key, inputs = (id(spark), data_dir), input_signature(spark, data_dir)
    if refresh or key not in _MARTS or _MARTS[key][0] != inputs:
        _MARTS[key] = inputs, build_mart(spark, data_dir, refresh=refresh)
    m = _MARTS[key][1]
    for name, df in m.tables.items():
        df.createOrReplaceTempView(name)
    return m


#: What a staged collision says, besides its record.
CLEAN_COLUMNS = [
    "collision_date", "collision_time", "latitude", "longitude", "road_name", "intersection1", "intersection2",
    "environment", "road_surface", "traffic_control", "light", "impact_type", "pedestrian", "collision_location",
    "collision_classification"]


# ---- staging ---------------------------------------------------------------

def clean_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged collisions: latest delivery per record, parsed and filled."""
    return mart(spark, data_dir).stages["collisions"].select("record", *CLEAN_COLUMNS)


def select_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations within 15 km of the centre still reporting hourly data in 2013 or later."""
    return mart(spark, data_dir).stages["stations"]


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather dimension rows before surrogate keys."""
    return mart(spark, data_dir).stages["clean_weather"].select(*WEATHER_COLUMNS)


def build_hour_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows sharing the weather dimension's keys."""
    return mart(spark, data_dir).stages["hour"].drop("time_key")


def load_event_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events with surrogate keys."""
    return mart(spark, data_dir).stages["events"]


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location rows of located collisions: nearest road, repaired streets, neighbourhood."""
    return mart(spark, data_dir).stages["locations"].select(*LOCATION_COLUMNS)


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collision fact before validation quarantine."""
    return mart(spark, data_dir).stages["fact_all"].select(*FACT_COLUMNS)


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every stage and table from the raw tables; row count per mart table."""
    return table_counts(mart(spark, data_dir, refresh=True))


def resume_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse committed stages, rebuild the rest; row count per mart table."""
    return table_counts(build_mart(spark, data_dir, refresh=False))


def mart_incremental_refresh(spark: SparkSession, data_dir: str, delivery: str = "2017collisions.csv") -> DataFrame:
    """Add one collision file to the mart of all others; rows per table before and after.

    Both marts are stored, so adding the file again finds its result and changes nothing.
    """
    before = build_mart(spark, data_dir, register=False, delivery=delivery)
    after = build_mart(spark, data_dir, delivery=delivery, onto=before)
    counts = table_counts(before).withColumnRenamed("row_count", "rows_before")
    return counts.join(table_counts(after), "table_name")


def mart_stable_keys(spark: SparkSession, data_dir: str, delivery: str = "2017collisions.csv") -> DataFrame:
    """Rebuild the mart after a delivery without renumbering it; each dimension row's key before and after."""
    root = f"{work_root(spark)}/roadmart/{fingerprint([data_dir])}"
    before = build_mart(spark, data_dir, register=False, delivery=delivery)
    after = build_mart(spark, data_dir, register=False, delivery=delivery, onto=before)
    return stable_keys.key_changes(stable_keys.keep_keys(before, root), stable_keys.keep_keys(after, root))


def update_stored_reports(spark: SparkSession, data_dir: str, delivery: str = "2017collisions.csv") -> DataFrame:
    """Store all counting reports, then bring them up to date for one delivery; counts before and after."""
    root = f"{work_root(spark)}/roadmart"
    before = build_mart(spark, data_dir, register=False, delivery=delivery)
    after = build_mart(spark, data_dir, register=False, delivery=delivery, onto=before)
    return stored_reports.compare_counts(
        stored_reports.stored_counts(before, root), stored_reports.stored_counts(after, root, before))


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart's tables for later programs; columns and rows as a new session reads them."""
    root = f"{work_root(spark)}/roadmart/{fingerprint([data_dir])}"
    publish(mart(spark, data_dir), root)
    reader = spark.newSession()
    open_published(reader, root)
    seen = [(name, reader.table(name).columns, reader.table(name).count()) for name in MART_TABLES]
    return spark.createDataFrame(seen, "table_name string, column_names array<string>, row_count bigint")


# ---- column transforms over distinct raw values ------------------------------

def parse_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road name and cross streets of each distinct location text."""
    locs = read_raw(spark, data_dir, "collision_reports").select("location").distinct()
    return locs.select("location", *[c.alias(k) for k, c in street_columns(F.col("location")).items()])


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour HH:mm of each distinct time text (NULL when not a time)."""
    t = read_raw(spark, data_dir, "collision_reports").select(F.col("time").alias("time_text")).distinct()
    return t.where(F.col("time_text").isNotNull()).withColumn("hhmm", normalize_time(F.col("time_text")))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of each distinct date text (NULL when not a real day)."""
    d = read_raw(spark, data_dir, "collision_reports").select(F.col("date").alias("date_text")).distinct()
    return d.withColumn("day", normalize_date(F.col("date_text")))


def transcode_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event name with its UTF-8 bytes read as Latin-1."""
    n = read_raw(spark, data_dir, "city_events").select("name").distinct().where(F.col("name").isNotNull())
    return n.withColumn("transcoded", utf8_as_latin1(F.col("name")))


def interpolate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures per station name, NULLs filled linearly by row position."""
    w = read_raw(spark, data_dir, "weather_hourly").select("station_name", "date_time", "temp_c").distinct()
    return interpolate_by_position(
        w, ["station_name"], [("date_time", False), ("temp_c", True)], "temp_c", "temperature", fill_leading=False
    )


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude of each distinct grid (x, y) pair."""
    xy = (
        read_raw(spark, data_dir, "collision_reports").select("x", "y")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull() & ~((F.col("x") == 0) & (F.col("y") == 0)))
        .distinct()
    )
    lat, lon = tm_inverse(F.col("x"), F.col("y"))
    return xy.select("x", "y", lat.alias("latitude"), lon.alias("longitude"))


def collision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the events running on each collision's date."""
    m = mart(spark, data_dir)
    ev = events_by_day(m.stages["events"])
    return (
        m.stages["collisions"].select("record", "collision_date").join(ev, "collision_date", "left")
        .select("record", "collision_date", F.coalesce("event_names", F.array().cast("array<string>")).alias("event_names"))
    )


def collisions_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions inside the downtown latitude/longitude box."""
    places = mart(spark, data_dir).places()
    box = in_box(places, "latitude", "longitude", 45.40, 45.44, -75.72, -75.66, MartParams().lookup_tile_deg)
    return box.select("record", "latitude", "longitude")


def collision_density_cells(spark: SparkSession, data_dir: str, cell_deg: float = 0.005) -> DataFrame:
    """Collisions and fatal collisions of the mart per grid cell, densest first.

    The cell is the area-lookup grid key (south-west corner in degrees). One
    aggregate, combined map-side, so a cell holding a large share of all rows
    costs no more than any other.
    """
    f = mart(spark, data_dir).stages["fact"]
    cell = grid_cell(F.col("latitude"), F.col("longitude"), cell_deg)
    return (
        f.groupBy(cell.alias("cell"))
        .agg(F.count(F.lit(1)).alias("collisions"), F.count_if("fatal").alias("fatal"))
        .select((F.col("cell.gy") * cell_deg).alias("cell_south"), (F.col("cell.gx") * cell_deg).alias("cell_west"),
                "collisions", "fatal")
        .orderBy(F.desc("collisions"), "cell_south", "cell_west")
    )


# ---- profiling and validation ----------------------------------------------

PROFILE_SKIP = ["record", "ingested_at", "date", "time", "latitude", "longitude", "x", "y"]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw collision column over all delivered rows."""
    return profile.null_profile(read_raw(spark, data_dir, "collision_reports"))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each descriptive raw collision column."""
    raw = read_raw(spark, data_dir, "collision_reports")
    return profile.distinct_profile(raw, [c for c in raw.columns if c not in PROFILE_SKIP])


def distinct_count_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every raw collision column."""
    return profile.approx_distinct_profile(read_raw(spark, data_dir, "collision_reports"))


def location_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the enriched location columns."""
    return profile.null_profile(mart(spark, data_dir).stages["locations"].select(*LOCATION_COLUMNS))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken not-null, non-empty or range rule of the candidate mart rows."""
    return mart(spark, data_dir).stages["violations"]


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate primary keys and orphan fact keys of the published mart."""
    return quality.key_violations(mart(spark, data_dir).tables)


def cascade_dimension_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unknown-neighbourhood locations and, by cascade, their facts.

    The rewritten location and fact tables are written to a new folder; the
    remaining fact records are returned.
    """
    m = mart(spark, data_dir)
    deleted = m.tables["location"].where(F.col("neighbourhood") == UNKNOWN).select("location_key")
    location = m.tables["location"].join(deleted, "location_key", "left_anti")
    fact = cascade_delete(m.tables["fact_table"], "location_key", deleted, "location_key")
    out = new_run_folder(f"{work_root(spark)}/roadmart/cascade")
    location.write.parquet(f"{out}/location")
    fact.write.parquet(f"{out}/fact_table")
    return spark.read.parquet(f"{out}/fact_table").select("record")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once: deliveries, versions, first and last ingest."""
    return deliveries.repeated_deliveries(read_raw(spark, data_dir, "collision_reports"))


def append_collision_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries one batch at a time (a file's rows of one day) into a stored table.

    Records whose latest delivery is rejected stay stored with the reason, but aren't returned.
    """
    table_dir = new_run_folder(f"{work_root(spark)}/roadmart/deliveries")
    for batch in deliveries.delivery_batches(read_raw(spark, data_dir, "collision_reports")):
        deliveries.merge_batch(spark, table_dir, batch)
    shown = ["collision_date", "road_surface", "collision_classification"]
    return deliveries.stored_deliveries(spark, table_dir, shown).where("reason IS NULL").drop("reason")


def collision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each staged collision with the time it was valid.

    Parsed deliveries are written first; the rejected ones stay there with their reason.
    """
    out = new_run_folder(f"{work_root(spark)}/roadmart/history")
    parsed = deliveries.parsed_deliveries(read_raw(spark, data_dir, "collision_reports"))
    parsed.select("record", "ingested_at", *CLEAN_COLUMNS, "source_file", "date", "time", "reason").write.parquet(out)
    return deliveries.version_history(spark.read.parquet(out), CLEAN_COLUMNS)


# ---- match diagnostics -------------------------------------------------------

def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, temperature gaps and repeats per selected station and year."""
    from roadmart.plans import quality, staging

    selected = staging.select_stations(read_raw(spark, data_dir, "weather_stations"))
    return quality.weather_coverage(read_raw(spark, data_dir, "weather_hourly"), selected)


def station_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: matched collisions, mean and largest distance, mean time gap."""
    f = mart(spark, data_dir).stages["fact_all"]
    return f.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("collisions"), F.avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"), F.avg("gap_min").alias("mean_gap_min"),
    )


def match_gap_quantiles(spark: SparkSession, data_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of match distance and time gap (one aggregation pass)."""
    f = mart(spark, data_dir).stages["fact_all"]
    row = f.agg(
        F.percentile_approx("distance_km", list(qs), 10000).alias("distance_km"),
        F.percentile_approx("gap_min", list(qs), 10000).alias("gap_min"),
    )
    q = F.array(*[F.lit(x) for x in qs])
    return row.select(
        F.explode(F.array(
            F.struct(F.lit("distance_km").alias("measure"), F.arrays_zip(q.alias("q"), F.col("distance_km").alias("value")).alias("v")),
            F.struct(F.lit("gap_min").alias("measure"), F.arrays_zip(q.alias("q"), F.col("gap_min").alias("value")).alias("v")),
        )).alias("m")
    ).select(F.col("m.measure").alias("measure"), F.explode("m.v").alias("p")).select(
        "measure", F.col("p.q").alias("q"), F.col("p.value").cast("double").alias("value")
    )


# ---- reports over the published mart ---------------------------------------

def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(mart(spark, data_dir).tables)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__ or f"The {fn.__name__.replace('_', ' ')} report over the published mart."
    return job


count_fatal = _report(reports.count_fatal)
count_fatal_in_year = _report(reports.count_fatal_in_year)
count_weather_year = _report(reports.count_weather_year)
count_weather_month = _report(reports.count_weather_month)
count_weather_area = _report(reports.count_weather_area)
count_weather_month_area = _report(reports.count_weather_month_area)
count_by_weekday = _report(reports.count_by_weekday)
sets_month_flags = _report(reports.sets_month_flags)
sets_road_surface = _report(reports.sets_road_surface)
sets_environment_wind = _report(reports.sets_environment_wind)
rollup_area_environment = _report(reports.rollup_area_environment)
rollup_low_pressure = _report(reports.rollup_low_pressure)
rollup_pedestrians = _report(reports.rollup_pedestrians)
freq_light = _report(reports.freq_light)
freq_environment = _report(reports.freq_environment)
freq_road_surface = _report(reports.freq_road_surface)
freq_conditions = _report(reports.freq_conditions)
surface_by_weather = _report(reports.surface_by_weather)
fatal_by_intersection = _report(reports.fatal_by_intersection)
fatal_by_intersection_area = _report(reports.fatal_by_intersection_area)
top_intersections = _report(reports.top_intersections)
top_area_light = _report(reports.top_area_light)


event_day_rates = _report(reports.event_day_rates)


def weather_collision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions per 1,000 station-hours of each weather type."""
    m = mart(spark, data_dir)
    return reports.weather_collision_rates(m.tables, read_raw(spark, data_dir, "weather_hourly"), m.stages["stations"])


def daily_collisions_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's collisions beside its temperatures and running events, 2013 to 2017."""
    m = mart(spark, data_dir)
    return reports.daily_collisions_weather(m.tables, read_raw(spark, data_dir, "weather_hourly"), m.stages["stations"])


def street_collision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions per kilometre of each named street."""
    s = mart(spark, data_dir).stages
    return reports.street_collision_rates(read_raw(spark, data_dir, "road_segments"), s["locations"], s["collisions"])


def fatality_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collision's risk of being fatal in its circumstances, learned from the years before 2017."""
    return risk.fatality_risk(risk.circumstances(mart(spark, data_dir).tables))


def collision_star_2014(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """The wide fact-location-hour-accident table of one year for the anomaly study."""
    from roadmart.plans.anomaly import collision_star

    return collision_star(mart(spark, data_dir).tables, year)


# ---- anomaly study -----------------------------------------------------------

def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadmart.plans.anomaly import collision_star

    return collision_star(mart(spark, data_dir).tables, 2014)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadmart.plans import anomaly

    return anomaly.features(anomaly.checkpointed_star(mart(spark, data_dir).tables, 2014))


def _fixed(spark: SparkSession, data_dir: str):
    from roadmart.plans import anomaly

    feats = _features(spark, data_dir)
    return feats, anomaly.fixed_codebook(feats)


def sphere_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-sphere coordinates of each 2014 star row."""
    from roadmart.plans import anomaly

    return anomaly.sphere_features(_star(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per level of each categorical star column, in long form."""
    from roadmart.plans import anomaly

    return anomaly.one_hot_long(_star(spark, data_dir))


def min_max_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and boolean star columns scaled to [0, 1]."""
    from roadmart.plans import anomaly

    return anomaly.min_max_features(_star(spark, data_dir))


def som_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of the full anomaly profile."""
    return _features(spark, data_dir)


def som_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10 x 10 map started from seeded draws of feature rows, unit length."""
    from roadmart.operators.som import SomParams
    from roadmart.plans import anomaly

    init, _w = anomaly.init_codebook(_features(spark, data_dir), SomParams())
    return init


def _trained(spark: SparkSession, data_dir: str, fraction: float) -> DataFrame:
    from roadmart.operators import som
    from roadmart.plans import anomaly

    p = som.SomParams()
    feats = _features(spark, data_dir)
    _init, w0 = anomaly.init_codebook(feats, p)
    return som.codebook_frame(spark, som.train(feats, w0, p, fraction=fraction))


def som_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map trained on every 2014 row in every epoch."""
    return _trained(spark, data_dir, 1.0)


def som_train_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map trained on a seeded half of the rows per epoch."""
    return _trained(spark, data_dir, 0.5)


def som_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every feature row to every node of the fixed codebook."""
    from roadmart.operators import som

    feats, w = _fixed(spark, data_dir)
    return som.activation(feats, w)


def som_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed-codebook node of every feature row."""
    from roadmart.operators import som

    feats, w = _fixed(spark, data_dir)
    return som.winners(feats, w)


def som_distance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-distance score of each fixed-codebook node, scaled to a maximum of 1."""
    from roadmart.operators import som

    _feats, w = _fixed(spark, data_dir)
    return som.distance_map(som.codebook_frame(spark, w))


def som_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row replaced by its winning node's weights."""
    from roadmart.operators import som

    feats, w = _fixed(spark, data_dir)
    return som.quantize(som.winners(feats, w), som.codebook_frame(spark, w))


def som_quantization_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance from feature rows to their winning node."""
    from roadmart.operators import som

    feats, w = _fixed(spark, data_dir)
    return som.quantization_error(som.winners(feats, w))


def som_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows won by each node, zeros included."""
    from roadmart.operators import som

    feats, w = _fixed(spark, data_dir)
    return som.hit_counts(spark, som.winners(feats, w), w.shape[0], w.shape[1])


def som_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted records won by each occupied node."""
    from roadmart.operators import som

    feats, w = _fixed(spark, data_dir)
    return som.members(som.winners(feats, w))


def _fixed_outliers(spark: SparkSession, data_dir: str):
    from roadmart.operators import som

    feats, w = _fixed(spark, data_dir)
    win = som.winners(feats, w)
    return feats, som.outliers(win, som.distance_map(som.codebook_frame(spark, w)), 0.8)


def som_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose winning node scores above 0.8 on the distance map."""
    return _fixed_outliers(spark, data_dir)[1]


def outlier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier rows numbered by node cluster, exported as CSV with a type sidecar."""
    from roadmart.plans import anomaly

    feats, out = _fixed_outliers(spark, data_dir)
    clusters = anomaly.cluster_rows(out, feats)
    folder = anomaly.export_clusters(spark, clusters, "profile_0")
    return spark.read.option("header", True).schema(clusters.schema).csv(f"{folder}/profile_0.csv")


def outlier_cluster_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute values of each outlier cluster beside their share among all collisions of the year."""
    from roadmart.operators import som
    from roadmart.plans import anomaly

    _feats, out = _fixed_outliers(spark, data_dir)
    return anomaly.cluster_traits(som.number_clusters(out), _star(spark, data_dir))


def anomaly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map per feature profile, trained on every row; the union of their outlier clusters."""
    from roadmart.operators import som
    from roadmart.plans import anomaly

    star = anomaly.checkpointed_star(mart(spark, data_dir).tables, 2014)
    p = som.SomParams()
    out = None
    for n, prof in enumerate(anomaly.PROFILES):
        feats = anomaly.features(star, prof)
        cl = anomaly.profile_outliers(feats, prof, p, 1.0)
        folder = anomaly.export_clusters(spark, cl, f"profile_{n}")
        cl = spark.read.option("header", True).schema(cl.schema).csv(f"{folder}/profile_{n}.csv")
        cl = cl.withColumn("profile", F.lit(n))
        out = cl if out is None else out.unionByName(cl)
    return out.select("profile", "cluster", "record", "latitude", "longitude", "distance")


def outlier_stability(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How far the outliers of maps trained from different seeds agree, per feature profile."""
    from roadmart.plans import anomaly

    star = anomaly.checkpointed_star(mart(spark, data_dir).tables, 2014)
    return anomaly.outlier_agreement(star, anomaly.PROFILES, seeds)


# ---- streams -----------------------------------------------------------------

#: Raise this when a stream's state or log changes its columns: it then starts anew.
STREAM_FORMAT = 1


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The stream's own folder: files added to ``data_dir`` later continue the same stream.

    Files must be added under new names, since a stream reads each name once.
    """
    return f"{work_root(spark)}/roadmart/streams/{name}/{fingerprint([data_dir, STREAM_FORMAT])}"


def stream_collision_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged collisions maintained by a checkpointed stream of deliveries."""
    from roadmart.streaming.ingest import collision_ingest

    shown = ["collision_date", "collision_time", "road_surface", "collision_classification"]
    table, _rejects = collision_ingest(spark, data_dir, _stream_dir(spark, data_dir, "collision_ingest"), shown)
    return table.select("record", *shown)


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station name and hour with its delivery count, kept by a stream."""
    from roadmart.streaming.ingest import weather_ingest

    return weather_ingest(spark, data_dir, _stream_dir(spark, data_dir, "weather_ingest"))


def stream_collision_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather matches of streamed collisions, by the batch fact rule."""
    from roadmart.streaming.ingest import collision_weather_match

    m = mart(spark, data_dir)
    k = max(2, m.stages["stations"].count())
    matches, _rejects = collision_weather_match(
        spark, data_dir, _stream_dir(spark, data_dir, "collision_weather_match"), m.stages["weather"], k
    )
    return matches
