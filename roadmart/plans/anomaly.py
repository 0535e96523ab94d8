"""The anomaly study: star table of one year, feature profiles, maps and outliers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadmart.operators import som
from roadmart.operators.features import (
    FeatureProfile,
    assemble_features,
    fit_levels,
    fit_min_max,
    min_max_column,
    one_hot_columns,
    sphere_columns,
)
from roadmart.operators.ranks import with_global_rank
from roadmart.sources.stages import new_run_folder, work_root

STAR_COLUMNS = [
    "record", "latitude", "longitude", "neighbourhood", "fatal", "intersection", "num_pedestrians", "time", "weekend",
    "holiday", "environment", "road_surface", "traffic_control", "visibility", "impact_type",
]
ONE_HOT_COLUMNS = ("neighbourhood", "environment", "road_surface", "traffic_control", "visibility", "impact_type")
NUMERIC_COLUMNS = ("fatal", "intersection", "num_pedestrians", "holiday")

FULL_PROFILE = FeatureProfile(True, NUMERIC_COLUMNS, ONE_HOT_COLUMNS, 0.8)

# The study's six feature profiles (coordinates, numeric, categorical, threshold).
PROFILES: list[FeatureProfile] = [
    FULL_PROFILE,
    FeatureProfile(True, ("holiday", "weekend"), ("neighbourhood",), 0.8),
    FeatureProfile(True, ("holiday", "weekend"), (), 0.8),
    FeatureProfile(True, (), ("visibility", "time"), 0.8),
    FeatureProfile(True, (), ("time",), 0.8),
    FeatureProfile(False, (), ("time",), 0.0),
]


def collision_star(tables: dict[str, DataFrame], year: int = 2014) -> DataFrame:
    """Fact rows whose hour lies in ``year``, widened with location, hour and accident columns.

    ``time`` is the matched observation's HH:mm. The hour filter is applied to
    the small hour table before the joins.
    """
    hour = tables["hour"].where(F.col("year") == year).select("time_key", "time", "weekend", "holiday")
    return (
        tables["fact_table"].select("record", "time_key", "location_key", "accident_key", "fatal", "intersection", "num_pedestrians")
        .join(hour, "time_key")
        .join(tables["location"].select("location_key", "latitude", "longitude", "neighbourhood"), "location_key")
        .join(tables["accident"].select("accident_key", "environment", "road_surface", "traffic_control", "visibility", "impact_type"), "accident_key")
        .select(*STAR_COLUMNS)
    )


def sphere_features(star: DataFrame) -> DataFrame:
    sx, sy, sz = sphere_columns(F.col("latitude"), F.col("longitude"), degrees=True)
    return star.select("record", sx.alias("sx"), sy.alias("sy"), sz.alias("sz"))


def one_hot_long(star: DataFrame, cols: tuple[str, ...] = ONE_HOT_COLUMNS) -> DataFrame:
    """(record, feature, value): one row per row and level."""
    levels = fit_levels(star, cols)
    oh = one_hot_columns(levels)
    packed = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in oh])
    return star.select("record", F.explode(packed).alias("p")).select("record", "p.feature", "p.value")


def min_max_features(star: DataFrame, cols: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    stats = fit_min_max(star, cols)
    return star.select("record", *[min_max_column(F.col(c), *stats[c]).alias(f"{c}_s") for c in cols])


def features(star: DataFrame, profile: FeatureProfile = FULL_PROFILE) -> DataFrame:
    """(record, latitude, longitude, features) with lineage cut by a reliable checkpoint.

    ``star`` is read by the fitting passes and the assembly, so pass a
    checkpointed one (see :func:`checkpointed_star`) when it comes from joins.
    """
    df, _names = assemble_features(star, profile, degrees=False)
    return df.checkpoint()


def checkpointed_star(tables: dict[str, DataFrame], year: int = 2014) -> DataFrame:
    """The star table of one year, written once to the checkpoint folder."""
    return collision_star(tables, year).checkpoint()


def ranked_features(feats: DataFrame) -> tuple[DataFrame, int]:
    ranked = with_global_rank(feats, ["record"], "rank")
    return ranked, ranked.count()


def fixed_codebook(feats: DataFrame, rows: int = 10, cols: int = 10) -> np.ndarray:
    """Node k = rows*i + j takes the features of the row at position floor(k N / (rows cols))
    in record order, unscaled."""
    ranked, n = ranked_features(feats)
    k_total = rows * cols
    spark = feats.sparkSession
    picks = spark.range(k_total).select(
        (F.col("id") / cols).cast("int").alias("i"), (F.col("id") % cols).cast("int").alias("j"),
        F.floor(F.col("id") * F.lit(n) / F.lit(k_total)).cast("long").alias("rank"))
    cb = picks.join(ranked.select("rank", F.col("features").alias("weights")), "rank").select("i", "j", "weights")
    return som.codebook_from_frame(cb, rows, cols)


def init_codebook(feats: DataFrame, p: som.SomParams) -> tuple[DataFrame, np.ndarray]:
    ranked, n = ranked_features(feats)
    init = som.init_from_rows(ranked, n, p)
    return init, som.codebook_from_frame(init.select("i", "j", "weights"), p.rows, p.cols)


def export_clusters(spark: SparkSession, clusters: DataFrame, name: str) -> str:
    """Write clusters as CSV with a header and a JSON sidecar of column types naming it."""
    out = new_run_folder(f"{work_root(spark)}/roadmart/outliers")
    csv_path = f"{out}/{name}.csv"
    clusters.write.option("header", True).csv(csv_path)
    sidecar = {"file": csv_path, "columns": {f.name: f.dataType.simpleString() for f in clusters.schema.fields}}
    spark.createDataFrame([(json.dumps(sidecar),)], "value string").coalesce(1).write.text(f"{out}/{name}.types.json")
    return out


def profile_outliers(feats: DataFrame, profile: FeatureProfile, p: som.SomParams, fraction: float) -> DataFrame:
    """Train one map on a profile's features and return its numbered outlier clusters."""
    return cluster_rows(trained_outliers(feats, profile, p, fraction), feats)


def trained_outliers(feats: DataFrame, profile: FeatureProfile, p: som.SomParams, fraction: float = 1.0) -> DataFrame:
    """Rows whose node on a newly trained map scores above the profile's threshold."""
    _init, w0 = init_codebook(feats, p)
    w = som.train(feats, w0, p, fraction=fraction)
    cb = som.codebook_frame(feats.sparkSession, w)
    return som.outliers(som.winners(feats, w), som.distance_map(cb), profile.threshold)


def outlier_agreement(star: DataFrame, profiles: Sequence[FeatureProfile], seeds: Sequence[int]) -> DataFrame:
    """Per profile and pair of seeds: each map's outliers, those they share, and shared over either.

    A record's seeds are gathered in one row of flags, so one aggregate compares all pairs.
    """
    found = None
    for number, profile in enumerate(profiles):
        feats = features(star, profile)
        for seed in seeds:
            out = trained_outliers(feats, profile, som.SomParams(seed=seed)).select(
                F.lit(number).alias("profile"), "record", F.lit(seed).alias("seed"))
            found = out if found is None else found.unionByName(out)
    flags = found.groupBy("profile", "record").agg(*[F.bool_or(F.col("seed") == s).alias(f"s{s}") for s in seeds])
    pairs = [
        F.struct(F.lit(a).alias("seed_a"), F.lit(b).alias("seed_b"), F.count_if(f"s{a}").alias("outliers_a"),
                 F.count_if(f"s{b}").alias("outliers_b"), F.count_if(F.col(f"s{a}") & F.col(f"s{b}")).alias("shared"))
        for a, b in combinations(sorted(seeds), 2)]
    every = star.sparkSession.range(len(profiles)).select(F.col("id").cast("int").alias("profile"))
    counts = every.join(flags, "profile", "left").groupBy("profile").agg(F.array(*pairs).alias("pairs"))
    either = F.col("outliers_a") + F.col("outliers_b") - F.col("shared")
    return counts.select("profile", F.inline("pairs")).withColumn("jaccard", F.when(either > 0, F.col("shared") / either))


#: What describes a cluster's collisions.
TRAITS = ["neighbourhood", "fatal", "intersection", "num_pedestrians", "holiday", "environment", "road_surface",
          "traffic_control", "visibility", "impact_type"]


def cluster_traits(clusters: DataFrame, star: DataFrame) -> DataFrame:
    """(cluster, attribute, value, collisions, cluster_share, overall_share, lift) of each value a cluster has.

    ``lift`` tells how many times more common the value is in the cluster than among all
    collisions. A missing value counts as a value of its own. One count by value and cluster
    serves both shares, so the collisions themselves are shuffled once, to find their cluster.
    """
    tagged = star.select("record", *[F.col(c).cast("string").alias(c) for c in TRAITS]).join(
        clusters.select("record", "cluster"), "record", "left")
    counts = tagged.unpivot(["cluster"], TRAITS, "attribute", "value").groupBy("attribute", "value", "cluster").agg(
        F.count(F.lit(1)).alias("collisions"))

    def total(*keys: str) -> F.Column:
        return F.sum("collisions").over(Window.partitionBy(*keys))

    shares = counts.withColumns({
        "cluster_share": F.col("collisions") / total("attribute", "cluster"),
        "overall_share": total("attribute", "value") / total("attribute"),
    })
    return shares.where(F.col("cluster").isNotNull()).select(
        "cluster", "attribute", "value", "collisions", "cluster_share", "overall_share",
        (F.col("cluster_share") / F.col("overall_share")).alias("lift"))


def cluster_rows(out: DataFrame, feats: DataFrame) -> DataFrame:
    return som.number_clusters(out).join(feats.select("record", "latitude", "longitude"), "record").select(
        "cluster", "record", "latitude", "longitude", F.col("node_value").alias("distance"))
