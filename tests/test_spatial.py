"""Nearest-road and point-in-polygon joins against brute-force answers."""

import math
import random

from pyspark.sql import functions as F

from roadmart.operators.spatial import (
    TILE_COLUMNS,
    by_tile,
    containing_polygon,
    curve_key,
    in_box,
    nearest_segment,
    polygon_cell_index,
    segment_cell_index,
)


def _seg_dist(px, py, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - a[0]) * dx + (py - a[1]) * dy) / l2))
    return math.hypot(px - (a[0] + t * dx), py - (a[1] + t * dy))


def test_nearest_segment_matches_brute_force(spark):
    rnd = random.Random(11)
    roads = []
    for rid in range(1, 41):
        x, y = rnd.uniform(0, 3000), rnd.uniform(0, 3000)
        path = [(x, y)]
        for _ in range(rnd.randint(1, 4)):
            x, y = x + rnd.uniform(-400, 400), y + rnd.uniform(-400, 400)
            path.append((x, y))
        name = None if rid % 13 == 0 else f"R{rid % 9}"
        roads.append((rid, name, [{"x": p[0], "y": p[1]} for p in path]))
    # a shared vertex makes an exact tie between road 1 and road 2
    roads[1] = (2, "TIE", [roads[0][2][0], {"x": -50.0, "y": -50.0}])
    pts = [(i, rnd.uniform(-300, 3300), rnd.uniform(-300, 3300)) for i in range(400)]
    pts.append((999, roads[0][2][0]["x"], roads[0][2][0]["y"]))
    rdf = spark.createDataFrame(roads, "road_id long, road_name string, path array<struct<x:double,y:double>>")
    pdf = spark.createDataFrame(pts, "pid long, x double, y double")
    idx = segment_cell_index(rdf, "road_id", "road_name", "path", 250.0)
    got = {r.pid: (r.road_id, r.road_name) for r in nearest_segment(pdf, idx, "x", "y", 250.0).collect()}
    for pid, px, py in pts:
        best = None
        for rid, name, path in roads:
            if name is None:
                continue
            for a, b in zip(path, path[1:]):
                d = round(_seg_dist(px, py, (a["x"], a["y"]), (b["x"], b["y"])), 6)
                if d <= 250.0 and (best is None or (d, rid) < best[:2]):
                    best = (d, rid, name)
        assert got[pid] == ((best[1], best[2]) if best else (None, None)), pid


def _inside(px, py, rings):
    c = False
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a[1] > py) != (b[1] > py) and px < a[0] + (py - a[1]) * (b[0] - a[0]) / (b[1] - a[1]):
                c = not c
    return c


def test_point_in_polygon_with_holes_shared_edges_and_concavity(spark):
    def sq(x0, y0, x1, y1):
        return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]

    polys = [
        (1, "West", [sq(0, 0, 100, 100), sq(40, 40, 60, 60)]),        # with a hole
        (2, "East", [sq(100, 0, 200, 100)]),                          # shares the edge x = 100
        (3, "Park", [sq(40, 40, 60, 60)]),                            # fills the hole
        (4, "Vee", [[(300, 0), (400, 0), (350, 50), (400, 100), (300, 100), (300, 0)]]),  # concave
    ]
    rows = [(i, n, [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]) for i, n, rings in polys]
    gdf = spark.createDataFrame(rows, "ons_id long, name string, rings array<array<struct<x:double,y:double>>>")
    pts = [(1, 10.0, 10.0), (2, 50.0, 50.0), (3, 100.0, 50.0), (4, 150.0, 50.0), (5, 250.0, 50.0),
           (6, 390.0, 50.0), (7, 320.0, 50.0), (8, 100.0, 100.0), (9, 0.0, 0.0)]
    rnd = random.Random(5)
    pts += [(100 + i, rnd.uniform(-20, 420), rnd.uniform(-20, 120)) for i in range(300)]
    pdf = spark.createDataFrame(pts, "pid long, x double, y double")
    idx = polygon_cell_index(gdf, "ons_id", "name", "rings", 30.0)
    got = {r.pid: r.pid_poly for r in containing_polygon(pdf, idx, "x", "y", 30.0, "pid_poly", "pname").collect()}
    for pid, px, py in pts:
        want = [i for i, _n, rings in polys if _inside(px, py, rings)]
        assert got[pid] == (min(want) if want else None), pid
    assert got[2] == 3 and got[4] == 2 and got[6] is None and got[7] == 4
    assert got[3] in (1, 2)


def test_most_points_of_large_polygons_test_no_edge(spark):
    # three made-up stars side by side, the last one far smaller than a cell
    rnd = random.Random(8)
    polys = []
    for pid, (cx, cy, reach) in enumerate([(-2000.0, 500.0, 2500.0), (3000.0, -700.0, 2000.0), (6010.0, 6010.0, 9.0)], 1):
        ring = [(cx + r * math.cos(a), cy + r * math.sin(a))
                for a, r in ((2 * math.pi * k / 24, reach * rnd.uniform(0.7, 1.0)) for k in range(24))]
        polys.append((pid, f"P{pid}", [ring + ring[:1]]))
    rows = [(i, n, [[{"x": x, "y": y} for x, y in r] for r in rings]) for i, n, rings in polys]
    gdf = spark.createDataFrame(rows, "ons_id long, name string, rings array<array<struct<x:double,y:double>>>")
    pts = [(i, rnd.uniform(-5000, 6000), rnd.uniform(-3500, 3500)) for i in range(3000)]
    pts += [(5000 + i, rnd.uniform(6000, 6020), rnd.uniform(6000, 6020)) for i in range(100)]
    pts += [(6000 + i, *p) for i, p in enumerate(v for _i, _n, rings in polys for v in rings[0])]
    pdf = spark.createDataFrame(pts + [(9000, None, 1.0), (9001, 1.0, None)], "pid long, x double, y double")
    index = polygon_cell_index(gdf, "ons_id", "name", "rings", 100.0).cache()
    got = {r.pid: r.area for r in containing_polygon(pdf, index, "x", "y", 100.0, "area", "area_name").collect()}
    for pid, px, py in pts:
        want = [i for i, _n, rings in polys if _inside(px, py, rings)]
        assert got[pid] == (min(want) if want else None), pid
    assert got[9000] is None and got[9001] is None and len(got) == len(pts) + 2
    border = {(r.cx, r.cy) for r in index.where(F.exists("polys", lambda p: p["edges"].isNotNull())).collect()}
    tested = sum((x // 100, y // 100) in border for _p, x, y in pts[:3000])
    assert tested < 0.2 * 3000


def test_curve_key_interleaves_bits(spark):
    pts = [(45.42, -75.69), (-33.9, 151.2), (89.99, 179.99), (-90.0, -180.0)]
    got = spark.createDataFrame(pts, "lat double, lon double").select("lat", "lon", curve_key(F.col("lat"), F.col("lon")).alias("k"))
    for lat, lon, k in got.collect():
        y, x = math.floor((lat + 90.0) / 1e-4), math.floor((lon + 180.0) / 1e-4)
        assert k == sum((y >> b & 1) << (2 * b + 1) | (x >> b & 1) << (2 * b) for b in range(30))


def test_box_lookup_opens_few_files(spark, tmp_path):
    rnd = random.Random(3)
    pts = [(f"p{i}", 45 + rnd.random(), -76 + rnd.random()) for i in range(4000)]
    pts += [(f"hot{i}", 45.4, -75.7) for i in range(2000)]  # one place with a third of all rows
    df = spark.createDataFrame(pts + [("nowhere", None, None)], "record string, latitude double, longitude double")
    by_tile(df, "latitude", "longitude", "record", 0.1).write.partitionBy(*TILE_COLUMNS).parquet(f"{tmp_path}/places")
    stored = spark.read.parquet(f"{tmp_path}/places")
    assert stored.count() == len(pts)
    for south, north, west, east in [(45.4, 45.55, -75.7, -75.61), (45.0, 45.05, -76.0, -75.95), (50.0, 51.0, -75.7, -75.6)]:
        box = in_box(stored, "latitude", "longitude", south, north, west, east, 0.1)
        got = {r.record for r in box.collect()}
        assert got == {r for r, y, x in pts if south <= y <= north and west <= x <= east}
        scan = box._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() <= 0.15 * len(stored.inputFiles())
