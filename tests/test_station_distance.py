import numpy as np
import pytest
from pyspark.sql import functions as F

from firescope.functions.geo import MTM8, NUMPY
from firescope.plans.parcels import station_distance


def _seg_dist(p, a, b):
    a, b, p = np.array(a), np.array(b), np.array(p)
    d = b - a
    t = 0.0 if not d.any() else np.clip(np.dot(p - a, d) / np.dot(d, d), 0, 1)
    return float(np.linalg.norm(p - (a + t * d)))


def test_station_distance_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    # Made-up parcels: small squares in MTM8 metres, one far from every station.
    parcels = []
    for i in range(60):
        x0, y0 = rng.uniform(280000, 300000), rng.uniform(5030000, 5050000)
        s = rng.uniform(10, 60)
        ring = [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]
        parcels.append((str(i), [[{"x": float(x), "y": float(y)} for x, y in ring]]))
    far = [(400000.0, 5200000.0), (400010.0, 5200000.0), (400010.0, 5200010.0), (400000.0, 5200000.0)]
    parcels.append(("far", [[{"x": x, "y": y} for x, y in far]]))
    df = spark.createDataFrame(parcels, "uev_id string, geometry_mtm8 array<array<struct<x:double,y:double>>>")
    sx = rng.uniform(282000, 298000, 12)
    sy = rng.uniform(5032000, 5048000, 12)
    # One station sits inside the first parcel.
    first = parcels[0][1][0][0]
    sx[0], sy[0] = first["x"] + 1.0, first["y"] + 1.0
    lon, lat = MTM8.inverse(sx, sy, NUMPY)
    st = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lat, lon)], "latitude double, longitude double")
    got = {r.uev_id: r.distance_m for r in station_distance(df, st).collect()}
    back_x, back_y = MTM8.forward(lon, lat, NUMPY)
    for uid, rings in parcels:
        ring = [(p["x"], p["y"]) for p in rings[0]]
        best = np.inf
        for px, py in zip(back_x, back_y):
            inside = min(x for x, _ in ring) <= px <= max(x for x, _ in ring) and \
                min(y for _, y in ring) <= py <= max(y for _, y in ring)
            d = 0.0 if inside else min(_seg_dist((px, py), ring[i], ring[i + 1]) for i in range(len(ring) - 1))
            best = min(best, d)
        assert got[uid] == pytest.approx(best, abs=1e-6)
    assert got["0"] == 0.0
