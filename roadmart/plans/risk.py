"""How likely a collision is to be fatal in its circumstances, learned from earlier years.

Fatal collisions are rare, so most exact combinations of circumstances have none. The share of
fatal collisions is therefore refined one circumstance at a time: each group's own share is drawn
towards the risk of the wider group it belongs to, and the fewer collisions it has, the more. A
combination that was never seen keeps the risk of the nearest wider group that was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: From the one that tells most about the outcome to the one that splits finest.
CIRCUMSTANCES = ["pedestrian", "impact_type", "visibility", "intersection", "environment", "neighbourhood"]


def circumstances(tables: dict[str, DataFrame]) -> DataFrame:
    """(record, year, fatal) and the circumstances of every fact row, as texts; a missing one is empty."""
    rows = (
        tables["fact_table"].select("record", "time_key", "location_key", "accident_key", "fatal", "intersection",
                                    (F.col("num_pedestrians") > 0).alias("pedestrian"))
        .join(tables["hour"].select("time_key", "year"), "time_key")
        .join(tables["location"].select("location_key", "neighbourhood"), "location_key")
        .join(tables["accident"].select("accident_key", "impact_type", "visibility", "environment"), "accident_key")
    )
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CIRCUMSTANCES]
    return rows.select("record", F.col("year").cast("int").alias("year"), "fatal", *texts)


def fatality_risk(rows: DataFrame, unseen_from: int = 2017, weight: float = 2000.0) -> DataFrame:
    """(record, year, training, fatal, risk) for rows of :func:`circumstances`.

    Years before ``unseen_from`` are learned from. A wider group's risk counts as much as
    ``weight`` collisions of the group itself, of which a few are fatal at the usual share. Everything rests on whole counts, so a rerun gives
    the same risks. If no training row is fatal, or all are, that share is everyone's risk;
    without training rows it is NULL.

    Rows are counted by combination before anything is ordered or ranked, so the windows below
    see as many rows as there are combinations of labels, however many collisions there are.
    """
    rows = rows.withColumn("training", F.col("year") < unseen_from)
    seen = rows.where("training").agg(F.count_if("fatal"), F.count(F.lit(1))).first()
    risk = F.lit(seen[0] / seen[1] if seen[1] else None).cast("double")
    groups = rows.groupBy(*CIRCUMSTANCES).agg(
        F.count_if("training").alias("_n"), F.count_if(F.col("training") & F.col("fatal")).alias("_fatal"))
    for depth in range(1, len(CIRCUMSTANCES) + 1):
        group = Window.partitionBy(*CIRCUMSTANCES[:depth])
        risk = (F.sum("_fatal").over(group) + weight * risk) / (F.sum("_n").over(group) + weight)
    # a share of 0 or 1 is kept as it is: rounding must not move it
    if seen[1] and seen[0] in (0, seen[1]):
        risk = F.lit(seen[0] / seen[1])
    return rows.join(groups.select(*CIRCUMSTANCES, risk.alias("risk")), CIRCUMSTANCES).select(
        "record", "year", "training", "fatal", "risk")
