"""Spatial joins on projected (metre) coordinates, as equi joins on grid keys.

Layers are indexed once into small tables keyed by a grid cell; points look up
their own cell with an equi join (Spark broadcasts
the index while it is small in bytes) and finish the exact test with
higher-order array functions, so there is no nested-loop join and no
explode of point-candidate pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _path_segments(path: Column) -> Column:
    n = F.size(path)
    return F.arrays_zip(F.slice(path, 1, n - 1).alias("a"), F.slice(path, 2, n - 1).alias("b"))


def segment_cell_index(
    roads: DataFrame, id_col: str, name_col: str, path_col: str, max_dist: float
) -> DataFrame:
    """(cx, cy, segs) where segs lists every road segment within ``max_dist`` of the cell.

    Cells are squares of side ``max_dist``; a segment is registered in every cell
    its bounding box, grown by ``max_dist``, touches, so a point only needs its
    own cell. Roads without a name are left out.
    """
    d = float(max_dist)
    segs = (
        roads.where(F.col(name_col).isNotNull() & (F.size(path_col) >= 2))
        .select(F.col(id_col).alias("id"), F.col(name_col).alias("name"), F.explode(_path_segments(F.col(path_col))).alias("s"))
        .select(
            "id", "name",
            F.col("s.a.x").alias("x1"), F.col("s.a.y").alias("y1"),
            F.col("s.b.x").alias("x2"), F.col("s.b.y").alias("y2"),
        )
    )
    cx = F.sequence(F.floor((F.least("x1", "x2") - d) / d), F.floor((F.greatest("x1", "x2") + d) / d))
    cy = F.sequence(F.floor((F.least("y1", "y2") - d) / d), F.floor((F.greatest("y1", "y2") + d) / d))
    return (
        segs.withColumn("cx", F.explode(cx))
        .withColumn("cy", F.explode(cy))
        .groupBy("cx", "cy")
        .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2", "id", "name")).alias("segs"))
    )


def _segment_distance(px: Column, py: Column, s: Column) -> Column:
    dx = s["x2"] - s["x1"]
    dy = s["y2"] - s["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(((px - s["x1"]) * dx + (py - s["y1"]) * dy) / len2)
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), t))
    return F.sqrt(F.pow(px - (s["x1"] + t * dx), 2) + F.pow(py - (s["y1"] + t * dy), 2))


def nearest_segment(
    points: DataFrame, index: DataFrame, x: str, y: str, max_dist: float, prefix: str = "road"
) -> DataFrame:
    """Add ``{prefix}_id``, ``{prefix}_name`` and ``{prefix}_dist`` of the nearest
    segment within ``max_dist`` (distance to the polyline; ties to the lowest id).

    Distances are rounded to the micrometre before ranking so ties do not hinge
    on the last bit of floating point.
    """
    d = float(max_dist)
    px, py = F.col(x), F.col(y)
    keyed = points.withColumn("_cx", F.floor(px / d)).withColumn("_cy", F.floor(py / d))
    joined = keyed.join(
        index.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy"), ["_cx", "_cy"], "left"
    )
    scored = F.transform(
        F.coalesce(F.col("segs"), F.array()),
        lambda s: F.struct(F.round(_segment_distance(px, py, s), 6).alias("d"), s["id"].alias("id"), s["name"].alias("name")),
    )
    best = F.array_min(F.filter(scored, lambda c: c["d"] <= F.lit(d)))
    return (
        joined.withColumn("_best", F.when(px.isNotNull() & py.isNotNull(), best))
        .withColumn(f"{prefix}_id", F.col("_best.id"))
        .withColumn(f"{prefix}_name", F.col("_best.name"))
        .withColumn(f"{prefix}_dist", F.col("_best.d"))
        .drop("_cx", "_cy", "segs", "_best")
    )


def _crossed(e: Column, px: Column, py: Column) -> Column:
    """Whether a ray from the point toward +x crosses the edge, its lower end included."""
    return ((e["y1"] > py) != (e["y2"] > py)) & (
        px < e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    )


def polygon_cell_index(polygons: DataFrame, id_col: str, name_col: str, rings_col: str, side: float) -> DataFrame:
    """(cx, cy, polys): the polygons over each square cell of the given side.

    ``edges`` is NULL for a polygon that covers the whole cell, so points there need no test. For
    a polygon whose border passes the cell, it lists the edges that a ray toward +x from within
    the cell can cross. Edges of every ring (outer and holes) count, so the even-odd rule handles
    holes.
    """
    h = float(side)
    edges = (
        polygons.select(F.col(id_col).alias("id"), F.col(name_col).alias("name"), F.explode(rings_col).alias("ring"))
        .select("id", "name", F.explode(_path_segments(F.col("ring"))).alias("s"))
        .select(
            "id", "name",
            F.col("s.a.x").alias("x1"), F.col("s.a.y").alias("y1"),
            F.col("s.b.x").alias("x2"), F.col("s.b.y").alias("y2"),
        )
    )
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    edges = edges.withColumn("cy", F.explode(F.sequence(F.floor(low / h), F.floor(high / h))))
    # the part of the edge within the row of cells, with a millimetre to spare for rounding
    slope = F.try_divide(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    ends = [F.col("x1") + (F.least(F.greatest(y, low), high) - F.col("y1")) * slope for y in (F.col("cy") * h, (F.col("cy") + 1) * h)]
    rows = (
        edges.withColumns({"left": F.coalesce(F.least(*[F.when(slope.isNotNull(), x) for x in ends]), F.least("x1", "x2")) - 1e-3,
                           "right": F.coalesce(F.greatest(*[F.when(slope.isNotNull(), x) for x in ends]), F.greatest("x1", "x2")) + 1e-3})
        .groupBy("cy", "id", "name")
        .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2", "left", "right")).alias("edges"),
             F.floor(F.min("left") / h).alias("_first"), F.floor(F.max("right") / h).alias("_last"))
    )
    cells = rows.withColumn("cx", F.explode(F.sequence("_first", "_last")))
    west = F.col("cx") * h
    border = F.exists("edges", lambda e: (e["left"] <= west + h) & (e["right"] >= west))
    ahead = F.filter("edges", lambda e: (e["y1"] != e["y2"]) & (e["right"] >= west))
    cells = cells.select("cx", "cy", "id", "name", border.alias("border"), ahead.alias("edges"))
    centre = [(F.col(c) + 0.5) * h for c in ("cx", "cy")]
    covered = F.size(F.filter("edges", lambda e: _crossed(e, *centre))) % 2 == 1
    plain = F.transform("edges", lambda e: F.struct(*[e[c].alias(c) for c in ("x1", "y1", "x2", "y2")]))
    return (
        cells.where(F.col("border") | covered)
        .groupBy("cx", "cy")
        .agg(F.collect_list(F.struct("id", "name", F.when(F.col("border"), plain).alias("edges"))).alias("polys"))
    )


def containing_polygon(
    points: DataFrame, index: DataFrame, x: str, y: str, side: float, out_id: str, out_name: str
) -> DataFrame:
    """Add the id and name of the polygon containing each point (lowest id if several).

    Each point looks up its cell in a :func:`polygon_cell_index` of the same ``side``. Only in
    cells that a border passes are edges tested, by half-open even-odd ray casting toward +x: an
    edge counts when exactly one end lies above the point and it crosses strictly to the right. A
    point on an edge shared by two polygons is therefore inside exactly one of them. Points in no
    polygon get NULL.
    """
    h = float(side)
    px, py = F.col(x), F.col(y)
    keyed = points.withColumn("_cx", F.floor(px / h)).withColumn("_cy", F.floor(py / h))
    joined = keyed.join(index.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy"), ["_cx", "_cy"], "left")
    inside = F.filter(
        F.coalesce(F.col("polys"), F.array()),
        lambda p: p["edges"].isNull() | (F.size(F.filter(p["edges"], lambda e: _crossed(e, px, py))) % 2 == 1),
    )
    best = F.array_min(F.transform(inside, lambda p: F.struct(p["id"].alias("id"), p["name"].alias("name"))))
    return (
        joined.withColumn("_best", best)
        .withColumn(out_id, F.col("_best.id"))
        .withColumn(out_name, F.col("_best.name"))
        .drop("_cx", "_cy", "polys", "_best")
    )


def grid_cell(lat: Column, lon: Column, cell_deg: float) -> Column:
    """A coarse grid-cell key for area lookups (row-major cell index)."""
    return F.struct(F.floor(lat / cell_deg).cast("long").alias("gy"), F.floor(lon / cell_deg).cast("long").alias("gx"))


def curve_key(lat: Column, lon: Column, step_deg: float = 1e-4) -> Column:
    """Position of a point on a Z-order curve: points near each other mostly have keys near each other."""

    def spread(v: Column) -> Column:  # a zero bit after every bit
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
        return v

    y, x = (F.floor((c + low) / step_deg).cast("long") for c, low in ((lat, 90.0), (lon, 180.0)))
    return F.shiftleft(spread(y), 1).bitwiseOR(spread(x))


#: Columns that name a row's tile; tables are stored in one folder for each.
TILE_COLUMNS = ("tile_lat", "tile_lon")


def by_tile(df: DataFrame, lat: str, lon: str, key: str, tile_deg: float) -> DataFrame:
    """Rows with coordinates, tagged with their tile and brought into curve order.

    Write the result with ``partitionBy(*TILE_COLUMNS)``. A tile's rows lie in few files, and a
    file's row groups cover small areas. ``key`` tells rows at one place apart, so a place that
    holds a large share of all rows is dealt to several tasks.
    """
    tiles = {c: F.floor(F.col(v) / tile_deg).cast("int") for c, v in zip(TILE_COLUMNS, (lat, lon))}
    rows = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).withColumns(
        {**tiles, "_curve": curve_key(F.col(lat), F.col(lon))})
    order = [*TILE_COLUMNS, "_curve", key]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")


def in_box(df: DataFrame, lat: str, lon: str, south: float, north: float, west: float, east: float, tile_deg: float) -> DataFrame:
    """Rows of a table stored :func:`by_tile` whose point lies in the inclusive latitude/longitude box.

    Files of tiles outside the box are never opened. In the others, the plain range predicates let
    Parquet's statistics skip row groups.
    """
    tiles = [F.col(c).between(math.floor(low / tile_deg), math.floor(high / tile_deg))
             for c, low, high in zip(TILE_COLUMNS, (south, west), (north, east))]
    return df.where(tiles[0] & tiles[1] & F.col(lat).between(south, north) & F.col(lon).between(west, east))
