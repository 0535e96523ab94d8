"""Adding a delivery to a mart, publishing it, and the versions of its collisions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadmart.plans import jobs, quality
from roadmart.plans.mart import MART_TABLES, PUBLISHED_COLUMNS, build_mart, open_published, publish

DELIVERY = "2017collisions.csv"


def _without_keys(mart):
    """The mart's tables with each surrogate key replaced by what it stands for."""
    t = mart.tables
    hour = t["weather"].select("weather_key", F.struct("station_id", "date_time").alias("hour"))
    fact = t["fact_table"].join(hour, "weather_key").drop("weather_key", "time_key", "location_key", "accident_key")
    tables = {
        "fact_table": fact.drop("event_key"), "event": t["event"].drop("event_key"),
        "hour": t["hour"].drop("time_key"), "weather": t["weather"].drop("weather_key"),
        "location": t["location"].drop("location_key"), "accident": t["accident"].drop("accident_key")}
    return {name: sorted(map(repr, df.select(*sorted(df.columns)).collect())) for name, df in tables.items()}


def test_added_delivery_equals_full_rebuild(spark, small_dir, tmp_path):
    before = build_mart(spark, small_dir, root=str(tmp_path), register=False, delivery=DELIVERY)
    after = build_mart(spark, small_dir, root=str(tmp_path), register=False, delivery=DELIVERY, onto=before)
    assert {"stations", "events"} <= set(after.reused)
    assert before.tables["fact_table"].count() < after.tables["fact_table"].count()
    assert _without_keys(after) == _without_keys(jobs.mart(spark, small_dir))
    again = build_mart(spark, small_dir, root=str(tmp_path), register=False, delivery=DELIVERY, onto=before)
    assert again.built == []


def test_published_tables_outlast_session_and_failed_build(spark, small_dir, tmp_path, monkeypatch):
    mart = jobs.mart(spark, small_dir)
    with pytest.raises(FileNotFoundError):
        open_published(spark.newSession(), str(tmp_path))
    publish(mart, str(tmp_path))
    broken = spark.createDataFrame([("hour", "duplicate key")], "table_name string, problem string")
    with monkeypatch.context() as m, pytest.raises(ValueError, match="key check failed"):
        m.setattr(quality, "key_violations", lambda tables: broken)
        publish(build_mart(spark, small_dir, root=str(tmp_path / "other"), register=False), str(tmp_path))
    later = spark.newSession()
    open_published(later, str(tmp_path))
    for name in MART_TABLES:
        assert later.table(name).columns == PUBLISHED_COLUMNS[name]
        assert later.table(name).count() == mart.tables[name].count()


def test_history_holds_the_current_collisions(spark, small_dir):
    history = jobs.collision_history(spark, small_dir)
    now = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    current = jobs.clean_collisions(spark, small_dir).select(*now.columns)
    assert now.exceptAll(current).isEmpty() and current.exceptAll(now).isEmpty()
    assert history.count() > current.count()
