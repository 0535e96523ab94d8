"""Weather coverage on a small made-up delivery."""

from datetime import datetime

from pyspark.sql import functions as F

from roadmart.plans.jobs import weather_coverage as coverage_job
from roadmart.plans.quality import weather_coverage


def test_gaps_and_repeats_per_station_and_year(spark):
    selected = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "station_id bigint, name string")
    at = lambda *d: datetime(*d)
    rows = [
        ("A", at(2012, 12, 31, 23), 9.0), ("A", at(2013, 1, 1, 0), None), ("A", at(2013, 1, 1, 1), None),
        ("A", at(2013, 1, 1, 1), 2.0), ("A", at(2013, 1, 1, 2), None), ("A", at(2014, 1, 1, 0), None),
        ("A ", at(2014, 1, 1, 1), 1.0), ("B", at(2015, 5, 5, 5), None)]
    weather = spark.createDataFrame(rows, "station_name string, date_time timestamp_ntz, temp_c double")
    got = {(r.station_id, r.year): tuple(r)[3:] for r in weather_coverage(weather, selected).collect()}
    assert len(got) == 15
    filled = {k: v for k, v in got.items() if any(v)}
    assert filled == {(1, 2013): (3, 2, 1, 1), (2, 2013): (3, 2, 1, 1), (1, 2014): (1, 1, 0, 0), (2, 2014): (1, 1, 0, 0),
                      (3, 2015): (1, 1, 1, 0)}


def test_job_reads_the_raw_tables(spark, small_dir):
    out = coverage_job(spark, small_dir)
    assert out.groupBy("station_id").count().where(F.col("count") != 5).isEmpty()
    assert out.where("no_temp_after > no_temp_before OR no_temp_before > hours").isEmpty() and not out.isEmpty()
