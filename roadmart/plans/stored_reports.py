"""Stored results of the counting reports, kept up to date by adding and taking off counts.

Every counting report is a sum over collisions. After a delivery its new result is the
stored one, less what the changed collisions counted before, plus what they count now. So
the reports run over the changed collisions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.plans import reports
from roadmart.plans.mart import Mart
from roadmart.sources.stages import StageStore, fingerprint, new_run_folder

COUNTING_REPORTS = [
    reports.count_fatal, reports.count_fatal_in_year, reports.count_weather_year, reports.count_weather_month,
    reports.count_weather_area, reports.count_weather_month_area, reports.count_by_weekday, reports.sets_month_flags,
    reports.sets_road_surface, reports.sets_environment_wind, reports.rollup_area_environment,
    reports.rollup_low_pressure, reports.rollup_pedestrians, reports.freq_light, reports.freq_environment,
    reports.freq_road_surface, reports.freq_conditions, reports.surface_by_weather, reports.fatal_by_intersection,
    reports.fatal_by_intersection_area,
]

#: Tables with one row per collision, and what the reports read of them besides keys.
COLLISION_TABLES = {
    "fact_table": ["fatal", "intersection", "num_pedestrians"],
    "location": ["neighbourhood"],
    "accident": ["environment", "road_surface", "visibility"],
}


def report_counts(t: reports.Tables) -> DataFrame:
    """All counting reports in one table: report, its group columns as texts, and the count."""
    out = None
    for report in COUNTING_REPORTS:
        rows = report(t)
        groups = F.array(*[F.col(c).cast("string") for c in rows.columns if c != "n"]).cast("array<string>")
        rows = rows.select(F.lit(report.__name__).alias("report"), groups.alias("group_values"), "n")
        out = rows if out is None else out.unionByName(rows)
    return out


def _read_by_reports(t: reports.Tables) -> DataFrame:
    """Per record, everything that decides where the reports count it."""
    rows = t["fact_table"].select("record", "time_key", "weather_key", *COLLISION_TABLES["fact_table"])
    for name in ("location", "accident"):
        rows = rows.join(t[name].select("record", *COLLISION_TABLES[name]), "record")
    rows = rows.join(t["hour"].select("time_key", "year", "month", "day_of_week"), "time_key").join(
        t["weather"].select("weather_key", "type", "wind_speed", "pressure"), "weather_key")
    return rows.select("record", F.struct(*[c for c in rows.columns if c not in ("record", "time_key", "weather_key")])
                       .alias("seen"))


def changed_collisions(before: reports.Tables, after: reports.Tables) -> DataFrame:
    """Records that the reports count differently in the two marts, or in one of them only."""
    old = _read_by_reports(before).withColumnRenamed("seen", "old")
    new = _read_by_reports(after).withColumnRenamed("seen", "new")
    return old.join(new, "record", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("record")


def updated_counts(stored: DataFrame, before: reports.Tables, after: reports.Tables, folder: str) -> DataFrame:
    """The stored counts brought from one mart to the next; the changed rows are written to ``folder``."""
    spark = stored.sparkSession
    changed_collisions(before, after).write.parquet(f"{folder}/changed")
    changed = spark.read.parquet(f"{folder}/changed")

    def of_changed(t: reports.Tables, part: str) -> DataFrame:
        small = dict(t)
        for name in COLLISION_TABLES:
            t[name].join(changed, "record", "left_semi").write.parquet(f"{folder}/{part}/{name}")
            small[name] = spark.read.parquet(f"{folder}/{part}/{name}")
        return report_counts(small)

    # Rows that the reports have without any collision, such as totals, stay when their count falls to 0.
    always = report_counts({name: df.limit(0) for name, df in after.items()})
    counts = (
        stored.withColumn("lasting", F.lit(False))
        .unionByName(of_changed(before, "before").withColumns({"n": -F.col("n"), "lasting": F.lit(False)}))
        .unionByName(of_changed(after, "after").withColumn("lasting", F.lit(False)))
        .unionByName(always.withColumn("lasting", F.lit(True)))
    )
    return counts.groupBy("report", "group_values").agg(F.sum("n").alias("n"), F.max("lasting").alias("lasting")).where(
        "n > 0 OR lasting").drop("lasting")


def stored_counts(m: Mart, root: str, before: Mart | None = None) -> DataFrame:
    """The report counts stored for this state of the mart.

    If there are none yet, they follow from those of ``before``, or else from all facts.
    Counts belong to one state, so adding a delivery again finds them and adds nothing.
    """
    def counts() -> DataFrame:
        if before is None:
            return report_counts(m.tables)
        return updated_counts(stored_counts(before, root), before.tables, m.tables, new_run_folder(f"{root}/report_changes"))

    return StageStore(m.tables["hour"].sparkSession, root).stage("report_counts", fingerprint([m.version]), counts)


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each report row of either state with both counts, 0 where a state lacks the row."""
    return before.withColumnRenamed("n", "n_before").join(after, ["report", "group_values"], "full_outer").select(
        "report", "group_values", F.coalesce("n_before", F.lit(0)).alias("n_before"), F.coalesce("n", F.lit(0)).alias("n"))
