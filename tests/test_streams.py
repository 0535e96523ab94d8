"""Streams read tables stored as one file or as a folder of part files, and take up new files."""

import os

from pyspark.sql import functions as F

from roadmart.plans import jobs


def test_added_deliveries_continue_the_stream(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "collision_reports.parquet"))
    early = F.col("ingested_at") < raw.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    table = f"{tmp_path}/collision_reports.parquet"
    raw.where(early).write.parquet(table)
    first = jobs.stream_collision_ingest(spark, str(tmp_path)).count()
    raw.where(~early).write.mode("append").parquet(table)
    whole = jobs.stream_collision_ingest(spark, str(tmp_path))
    want = jobs.stream_collision_ingest(spark, small_dir)
    assert first < whole.count() == want.count()
    assert whole.exceptAll(want).isEmpty()
