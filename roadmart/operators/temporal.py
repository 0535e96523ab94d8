"""Time-based joins and fills: band semi join, interval join, interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions.timeparse import epoch_seconds


def band_semi_join(obs: DataFrame, obs_ts: str, events: DataFrame, event_ts: str, width_s: int) -> DataFrame:
    """Keep rows of ``obs`` whose timestamp lies strictly less than ``width_s``
    seconds from some timestamp of ``events`` (either direction, any date).

    Event timestamps are reduced to (bucket, min, max) per ``width_s`` bucket:
    within its own bucket any event matches, and in the two neighbouring buckets
    only the nearest extreme matters. The reduced side has at most one row per
    bucket of the covered time span, however many events there are, and the
    join is an equi join on the bucket (no nested loop).
    """
    w = F.lit(width_s)
    ev = (
        events.select(epoch_seconds(F.col(event_ts)).alias("_es"))
        .where(F.col("_es").isNotNull())
        .groupBy(F.floor(F.col("_es") / w).alias("_b"))
        .agg(F.min("_es").alias("_lo"), F.max("_es").alias("_hi"))
    )
    o = obs.withColumn("_os", epoch_seconds(F.col(obs_ts))).withColumn("_ob", F.floor(F.col("_os") / w))
    near = F.array(
        F.struct((F.col("_ob") - 1).alias("b"), F.lit(-1).alias("side")),
        F.struct(F.col("_ob").alias("b"), F.lit(0).alias("side")),
        F.struct((F.col("_ob") + 1).alias("b"), F.lit(1).alias("side")),
    )
    probes = o.select("_os", F.explode(near).alias("_p")).select(
        "_os", F.col("_p.b").alias("_b"), F.col("_p.side").alias("_side")
    )
    hits = (
        probes.join(ev, "_b")
        .where(
            (F.col("_side") == 0)
            | ((F.col("_side") == -1) & (F.col("_hi") > F.col("_os") - w))
            | ((F.col("_side") == 1) & (F.col("_lo") < F.col("_os") + w))
        )
        .select("_os")
        .distinct()
    )
    return o.join(hits, "_os", "left_semi").drop("_os", "_ob")


def interval_days(intervals: DataFrame, start: str, end: str, day_col: str = "day") -> DataFrame:
    """Explode each interval [start, end] (inclusive dates) to one row per day.

    Intervals whose end precedes their start produce no rows. The result has one
    row per interval and covered day, bounded by the days in the covered span.
    """
    days = F.sequence(F.col(start), F.col(end))
    valid = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    return intervals.where(valid).withColumn(day_col, F.explode(days))


def interpolate_by_position(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_specs: Sequence[tuple[str, bool]],
    value_col: str,
    out_col: str,
    fill_leading: bool = False,
) -> DataFrame:
    """Linear fill of NULLs in ``value_col`` by row position within each partition.

    ``order_specs`` lists ascending sort columns as (name, nulls_last). A NULL
    between known values is interpolated by row number, whatever the gaps in the
    ordering column; NULLs after the last known value repeat it; NULLs before the
    first stay NULL unless ``fill_leading`` copies the first known value. Two
    running windows over the same partitioning (one ascending, one exactly
    reversed) avoid the quadratic unbounded-following frame and share one shuffle.
    """
    asc_order = [F.col(c).asc_nulls_last() if nl else F.col(c).asc_nulls_first() for c, nl in order_specs]
    rev_order = [F.col(c).desc_nulls_first() if nl else F.col(c).desc_nulls_last() for c, nl in order_specs]
    run = Window.partitionBy(*partition_cols).orderBy(*asc_order).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*partition_cols).orderBy(*rev_order).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value_col)
    known_pos = F.when(v.isNotNull(), F.col("_rn"))
    out = (
        df.withColumn("_rn", F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*asc_order)))
        .withColumn("_pv", F.last(v, ignorenulls=True).over(run))
        .withColumn("_pp", F.last(known_pos, ignorenulls=True).over(run))
        .withColumn("_nv", F.last(v, ignorenulls=True).over(back))
        .withColumn("_np", F.last(known_pos, ignorenulls=True).over(back))
    )
    between = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_rn") - F.col("_pp")) / (
        F.col("_np") - F.col("_pp")
    )
    filled = (
        F.when(v.isNotNull(), v)
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), between)
        .when(F.col("_pv").isNotNull(), F.col("_pv"))
    )
    if fill_leading:
        filled = filled.otherwise(F.col("_nv"))
    return out.withColumn(out_col, filled).drop("_rn", "_pv", "_pp", "_nv", "_np")
