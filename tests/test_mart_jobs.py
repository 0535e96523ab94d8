"""Invariants of the built mart and of the jobs over it, on the smallest tables."""

import pytest
from pyspark.sql import functions as F
from roadmart.plans import jobs


@pytest.fixture(scope="module")
def built(spark, small_dir):
    return jobs.mart(spark, small_dir)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keys_are_clean(spark, small_dir, built):
    assert jobs.key_violations(spark, small_dir).count() == 0


def test_report_totals_agree_with_the_fact(spark, small_dir, built):
    fact = built.tables["fact_table"]
    n, fatal = fact.count(), fact.where("fatal").count()
    assert jobs.count_fatal(spark, small_dir).first().n == fatal
    assert sum(r.n for r in jobs.fatal_by_intersection(spark, small_dir).collect()) == fatal
    surf = jobs.sets_road_surface(spark, small_dir).collect()
    totals = [r.n for r in surf if r.grouping_id == 1]
    assert totals == [n] and sum(r.n for r in surf if r.grouping_id == 0) == n
    assert sum(r.n for r in jobs.freq_conditions(spark, small_dir).collect()) == n
    cells = jobs.collision_density_cells(spark, small_dir).collect()
    assert sum(r.collisions for r in cells) == n and sum(r.fatal for r in cells) == fatal
    assert [r.collisions for r in cells] == sorted((r.collisions for r in cells), reverse=True)
    top = jobs.top_intersections(spark, small_dir).collect()
    assert len(top) <= 10 and [r.n for r in top] == sorted((r.n for r in top), reverse=True)


def test_cascade_delete_removes_exactly_the_referencing_facts(spark, small_dir, built):
    kept = {r.record for r in jobs.cascade_dimension_delete(spark, small_dir).collect()}
    loc = built.tables["location"]
    fact = built.tables["fact_table"]
    gone = fact.join(loc.where(F.col("neighbourhood") == "00 - Unknown").select("location_key"), "location_key")
    assert kept == {r.record for r in fact.collect()} - {r.record for r in gone.collect()}


def test_resume_equals_refresh(spark, small_dir, built):
    assert _rows(jobs.resume_mart_build(spark, small_dir)) == _rows(jobs.table_counts(built))


def test_delivery_merge_equals_clean_collisions(spark, small_dir, built):
    cols = ["record", "collision_date", "road_surface", "collision_classification"]
    merged = jobs.append_collision_deliveries(spark, small_dir)
    assert _rows(merged.select(*cols)) == _rows(jobs.clean_collisions(spark, small_dir).select(*cols))
    assert merged.select("record").distinct().count() == merged.count()


def test_streams_equal_their_batch_jobs(spark, small_dir, built):
    cols = ["record", "collision_date", "collision_time", "road_surface", "collision_classification"]
    assert _rows(jobs.stream_collision_ingest(spark, small_dir).select(*cols)) == _rows(
        jobs.clean_collisions(spark, small_dir).select(*cols))
    weather = jobs.stream_weather_ingest(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/weather_hourly.parquet")
    assert weather.agg(F.sum("deliveries")).first()[0] == raw.count()
    assert weather.count() == raw.select("station_name", "date_time").distinct().count()
    mcols = ["record", "station_id", "weather_time"]
    assert _rows(jobs.stream_collision_weather_match(spark, small_dir).select(*mcols)) == _rows(
        jobs.build_fact_table(spark, small_dir).select(*mcols))


def test_box_lookup_equals_a_full_scan(spark, small_dir):
    c = jobs.clean_collisions(spark, small_dir)
    want = {tuple(r) for r in c.where("latitude BETWEEN 45.40 AND 45.44 AND longitude BETWEEN -75.72 AND -75.66")
            .select("record", "latitude", "longitude").collect()}
    got = jobs.collisions_in_box(spark, small_dir).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_table_stored_by_folder_reads_back_without_rows(spark, tmp_path):
    from roadmart.sources.stages import StageStore

    empty = spark.createDataFrame([], "record string, tile int")
    for _ in range(2):
        assert StageStore(spark, str(tmp_path)).stage("places", "one", lambda: empty, by=["tile"]).count() == 0


def test_facts_keep_valid_collisions_and_have_dense_keys(built):
    facts, kept = built.stages["fact_all"], built.stages["fact"]
    keys = [r[0] for r in kept.select("collision_key").orderBy("collision_key").collect()]
    assert keys == list(range(1, len(keys) + 1))
    broken = built.stages["violations"].where("table_name IN ('accident', 'location')").select("row_id")
    want = facts.join(broken, facts.record == broken.row_id, "left_anti").select("record")
    assert _rows(kept.select("record")) == _rows(want)
    assert _rows(built.stages["quarantine"].select("record")) == _rows(facts.select("record").subtract(want))


def test_facts_are_ranked_where_the_weather_match_has_put_them(built):
    from roadmart.operators.keys import with_partition_ranks
    from roadmart.plans.fact import fact_with_reason

    located = built.stages["located"].where("reason IS NULL").drop("reason")
    staged = fact_with_reason(located, built.stages["weather"], built.stages["events"], 2)
    ranked = with_partition_ranks(staged, "rank", "part", ["collision_date"], F.col("reason").isNull())
    steps = ranked._jdf.queryExecution().explainString(
        ranked.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    moved = [s for s in steps if "Exchange" in s.partition("\n")[0]]
    assert moved and not any("record#" in s for s in moved)  # weather and events are moved, collisions never
