import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firescope.functions.geo import MTM8, NUMPY, geodesic_metres
from firescope.operators.geometry import multipolygon_area, polygon_centroid, ring_simple
from firescope.operators.spatial_join import point_in_polygon_join
from firescope.plans import territories
from firescope.sources.tables import SCHEMAS, read_table
from tests.reference_impl import dbscan, even_odd_contains, vincenty_m


def test_projection_round_trip_and_known_point():
    lon = np.array([-73.5, -73.9, -73.2, -74.0])
    lat = np.array([0.0, 45.5, 45.7, 45.3])
    x, y = MTM8.forward(lon, lat, NUMPY)
    assert abs(x[0] - 304800.0) < 1e-6 and abs(y[0]) < 1e-6
    back_lon, back_lat = MTM8.inverse(x, y, NUMPY)
    assert np.max(np.abs(back_lon - lon)) < 1e-9 and np.max(np.abs(back_lat - lat)) < 1e-9
    # On the central meridian y is the scaled meridian arc: 4984944.378 m to
    # 45 degrees on GRS80.
    _, y45 = MTM8.forward(np.array([-73.5]), np.array([45.0]), NUMPY)
    assert abs(y45[0] - 0.9999 * 4984944.378) < 0.01


def test_geodesic_close_to_vincenty():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lat1, lon1 = rng.uniform(45.3, 45.8), rng.uniform(-74.0, -73.4)
        lat2, lon2 = lat1 + rng.normal(0, 0.1), lon1 + rng.normal(0, 0.1)
        got = float(geodesic_metres(np.array([lat1]), np.array([lon1]), np.array([lat2]),
                                    np.array([lon2]), NUMPY)[0])
        want = vincenty_m(lat1, lon1, lat2, lon2)
        assert abs(got - want) <= 1e-5 * want + 1e-6
    assert float(geodesic_metres(np.array([45.0]), np.array([-73.0]), np.array([45.0]),
                                 np.array([-73.0]), NUMPY)[0]) == 0.0


def _square(x0, y0, s):
    x0, y0, s = float(x0), float(y0), float(s)
    return [{"x": x0, "y": y0}, {"x": x0 + s, "y": y0}, {"x": x0 + s, "y": y0 + s},
            {"x": x0, "y": y0 + s}, {"x": x0, "y": y0}]


def _ring(pairs):
    return [{"x": float(x), "y": float(y)} for x, y in pairs]


def _shapes(spark):
    # Made-up layer: a square with a hole, a concave L, a two-part territory,
    # a shape inside the hole, and a bow-tie ring.
    layer = [
        (1, 1, "A", [[_square(0, 0, 100), _square(40, 40, 20)]]),
        (2, 2, "B", [[_ring([(100, 0), (200, 0), (200, 50), (150, 50), (150, 100), (100, 100), (100, 0)])]]),
        (3, 3, "C", [[_square(300, 0, 10)], [_square(320, 0, 10)]]),
        (4, 4, "D", [[_square(45, 45, 10)]]),
        (5, 5, "E", [[_ring([(400, 0), (410, 10), (410, 0), (400, 10), (400, 0)])]]),
    ]
    return spark.createDataFrame(layer, SCHEMAS["station_territories"])


def test_point_in_polygon_matches_brute_force(spark):
    layer = _shapes(spark)
    rng = np.random.default_rng(7)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-10, 420, size=(3000, 2)))]
    # Boundary, vertex and hole cases.
    extra = [(100.0, 30.0), (100.0, 100.0), (50.0, 50.0), (40.0, 50.0), (45.0, 45.0), (150.0, 75.0),
             (175.0, 50.0), (305.0, 5.0), (325.0, 10.0), (315.0, 5.0), (405.0, 5.0), (402.0, 5.0)]
    pts += [(10_000 + i, x, y) for i, (x, y) in enumerate(extra)]
    points = spark.createDataFrame(pts, "pid long, x double, y double")
    for tile in (7.0, 50.0, 1000.0):
        got = point_in_polygon_join(points, layer, "x", "y", ["objectid"], tile=tile, tolerance=1e-6)
        got = {(r.pid, r.objectid) for r in got.collect()}
        rows = layer.collect()
        want = set()
        for pid, x, y in pts:
            hits = [r.objectid for r in rows
                    if any(even_odd_contains(x, y, [[(p.x, p.y) for p in ring[:-1]] for ring in poly])
                           for poly in r.geometry)]
            want |= {(pid, h) for h in hits} if hits else {(pid, None)}
        assert got == want, tile


def test_strict_interior_excludes_boundary(spark):
    layer = _shapes(spark)
    points = spark.createDataFrame([(1, 100.0, 30.0), (2, 10.0, 10.0)], "pid long, x double, y double")
    got = point_in_polygon_join(points, layer, "x", "y", ["objectid"], tile=50.0, tolerance=1e-6,
                                boundary=False)
    assert {(r.pid, r.objectid) for r in got.collect()} == {(1, None), (2, 1)}


def test_areas_validity_and_clipped_cells(spark):
    layer = _shapes(spark)
    areas = {r.objectid: r.a for r in layer.select("objectid", multipolygon_area(F.col("geometry")).alias("a"))
             .collect()}
    assert areas[1] == pytest.approx(10000 - 400)
    assert areas[2] == pytest.approx(7500)
    assert areas[3] == pytest.approx(200)
    simple = {r.objectid: r.s for r in layer.select(
        "objectid", F.forall(F.flatten("geometry"), ring_simple).alias("s")).collect()}
    assert simple == {1: True, 2: True, 3: True, 4: True, 5: False}
    cells = territories.grid_cells(layer, cell=30.0).groupBy("objectid").agg(F.sum("area_m2").alias("a"))
    got = {r.objectid: r.a for r in cells.collect()}
    assert set(got) == {1, 2, 3, 4}
    for k, v in got.items():
        assert v == pytest.approx(areas[k], rel=1e-9)


def test_territory_cells_sum_to_area(spark, small_dir):
    terr = read_table(spark, small_dir, "station_territories")
    areas = {r.objectid: r.area_sq_km for r in territories.territory_areas(terr).collect()}
    cells = territories.grid_cells(terr).groupBy("objectid").agg(F.sum("area_m2").alias("a")).collect()
    assert {r.objectid for r in cells} == set(areas)
    for r in cells:
        assert round(r.a / 1e6, 2) == pytest.approx(areas[r.objectid], abs=0.0100001)


def test_centroid_of_square_with_hole(spark):
    df = spark.createDataFrame([([_square(0, 0, 10), _square(0, 0, 5)],)], "g array<array<struct<x:double,y:double>>>")
    c = df.select(polygon_centroid(F.col("g")).alias("c")).first().c
    # Square 10x10 minus the 5x5 corner: centroid at (5*100 - 2.5*25) / 75.
    assert c.x == pytest.approx((500 - 62.5) / 75) and c.y == pytest.approx((500 - 62.5) / 75)


def test_point_from_geojson_and_collect_geometry(spark):
    from firescope.functions.geo import point_from_geojson
    from firescope.operators.geometry import collect_geometry
    df = spark.createDataFrame([("[-73.5, 45.5]",), ("not json",)], "p string")
    got = [r.q for r in df.select(point_from_geojson(F.col("p")).alias("q")).collect()]
    assert (got[0].x, got[0].y) == (-73.5, 45.5) and got[1] is None
    layer = _shapes(spark).withColumn("grp", F.when(F.col("objectid") <= 2, 1).otherwise(2))
    merged = {r.grp: r.geometry for r in collect_geometry(layer, ["grp"], "objectid").collect()}
    assert len(merged[1]) == 2 and len(merged[2]) == 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crime_clusters_match_brute_force_on_tables(spark, folder):
    from firescope.plans import crimes
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = pd.read_parquet(os.path.join(base, "crime_reports.parquet"))
    located = raw.dropna(subset=["longitude", "latitude"])
    located = located[pd.to_datetime(located["date"]).dt.year < 2025]
    uniq = located.groupby(["longitude", "latitude"]).size().reset_index(name="w")
    arr = uniq[["longitude", "latitude"]].to_numpy()
    core, label, order = dbscan(arr, uniq["w"].to_numpy(), 0.005, 5)
    got = {(r.longitude, r.latitude): r for r in
           crimes.density_clusters(read_table(spark, base, "crime_reports")).collect()}
    assert len(got) == len(arr)
    for i, (x, y) in enumerate(arr):
        r = got[(x, y)]
        assert r.weight == uniq["w"].iloc[i] and r.is_core == bool(core[i])
        if label[i] == -1:
            assert r.cluster_lon is None
        else:
            assert (r.cluster_lon, r.cluster_lat) == tuple(arr[order[label[i]]])
    flags = crimes.clean_crimes(read_table(spark, base, "crime_reports")).toPandas()
    noise = {tuple(arr[i]) for i in range(len(arr)) if label[i] == -1}
    assert len(flags) == len(located)
    assert all(o == ((lo, la) in noise) for lo, la, o in zip(flags.longitude, flags.latitude, flags.outlier))


def test_incidents_in_territories_match_brute_force(spark, small_dir):
    from firescope.plans import incident_reports, incidents
    clean = incidents.clean_incidents(read_table(spark, small_dir, "incident_exports"))
    terr = read_table(spark, small_dir, "station_territories")
    got = incident_reports.incidents_in_territories(clean, terr).toPandas()
    pts = clean.toPandas()
    x, y = MTM8.forward(pts.longitude.to_numpy(), pts.latitude.to_numpy(), NUMPY)
    layer = terr.collect()
    want = set()
    for (nbr, day), px, py in zip(zip(pts.incident_nbr, pts.creation_date), x, y):
        hits = [r.objectid for r in layer
                if any(even_odd_contains(px, py, [[(p.x, p.y) for p in ring[:-1]] for ring in poly], tol=1e-4)
                       for poly in r.geometry)]
        want |= {(nbr, day, h) for h in hits} if hits else {(nbr, day, None)}
    have = {(r.incident_nbr, r.creation_date, None if pd.isna(r.objectid) else int(r.objectid))
            for r in got.itertuples()}
    assert have == want


def _segments_touch(p1, p2, p3, p4):
    def orient(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def on(a, b, p):
        return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])

    d1, d2, d3, d4 = orient(p3, p4, p1), orient(p3, p4, p2), orient(p1, p2, p3), orient(p1, p2, p4)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return ((d1 == 0 and on(p3, p4, p1)) or (d2 == 0 and on(p3, p4, p2))
            or (d3 == 0 and on(p1, p2, p3)) or (d4 == 0 and on(p1, p2, p4)))


def test_territory_validity_matches_python(spark, small_dir):
    terr = read_table(spark, small_dir, "station_territories")
    got = {r.objectid: r for r in territories.validity(terr).collect()}
    for t in terr.collect():
        rings = [[(p.x, p.y) for p in ring] for poly in t.geometry for ring in poly]
        simple = True
        for r in rings:
            m = len(r) - 1
            for i in range(m):
                for j in range(i + 2, m):
                    if i == 0 and j == m - 1 and r[0] == r[-1]:
                        continue
                    if _segments_touch(r[i], r[i + 1], r[j], r[j + 1]):
                        simple = False
        closed = all(r[0] == r[-1] for r in rings)
        g = got[t.objectid]
        assert (g.simple, g.closed, g.n_rings, g.n_vertices) == (simple, closed, len(rings), sum(map(len, rings)))
    assert any(not g.simple for g in got.values())
