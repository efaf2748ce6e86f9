"""Planning jobs against plain loops."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from firescope.functions.geo import METRES_PER_MILE, MTM8, NUMPY, geodesic_metres
from firescope.plans import incidents, planning
from firescope.sources.tables import read_table

FIRES = "incident_nbr long, creation_date date, caserne int, latitude double, longitude double"
STATIONS = "caserne string, latitude double, longitude double, date_debut string"


def test_dispatch_distance(spark):
    """Made-up stations: one number at two places, an opening to come, dates that are missing or no dates."""
    stations = [("7", 45.5, -73.6, "2005-03-01"), ("7", 45.9, -73.9, None), ("8", 45.6, -73.5, "2012-01-01"),
                ("A", 45.51, -73.61, "soon"), ("9", None, None, None), ("10", 45.5, -73.6, "2005-03-01")]
    fires = [(1, dt.date(2005, 2, 28), 7, 45.5, -73.6), (1, dt.date(2005, 3, 1), 7, 45.5, -73.6),
             (2, dt.date(2011, 12, 31), 8, 45.6, -73.5), (3, dt.date(2012, 1, 1), 8, 45.6, -73.5),
             (4, dt.date(2012, 1, 1), 9, 45.7, -73.7)]
    rows = planning.dispatch_distance(spark.createDataFrame(fires, FIRES), spark.createDataFrame(stations, STATIONS))
    rows = {(r.incident_nbr, r.creation_date): r for r in rows.collect()}
    assert len(rows) == len(fires)
    for number, day, sent, lat, lon in fires:
        opened = [(geodesic_metres(lat, lon, a, b, NUMPY) / METRES_PER_MILE, name) for name, a, b, since in stations
                  if a is not None and (since is None or since == "soon" or since <= str(day))]
        own = [d for d, name in opened if name == str(sent)]
        row = rows[number, day]
        assert (row.nearest_station, row.nearest_miles) == (min(opened)[1], pytest.approx(float(min(opened)[0])))
        assert row.sent_miles == (pytest.approx(float(min(own))) if own else None)
        assert row.sent_nearest == (min(own) == min(opened)[0] if own else None)
    none = planning.dispatch_distance(spark.createDataFrame(fires, FIRES), spark.createDataFrame([], STATIONS)).collect()
    assert [tuple(r)[3:] for r in none] == [(None,) * 4] * len(fires)


def test_new_sites_equal_trying_all(spark):
    square = lambda lon, lat: [[[{"x": lon + a, "y": lat + b} for a, b in ((0, 0), (0.02, 0), (0.02, 0.02), (0, 0.02), (0, 0))]]]
    places = [(i, -73.9 + 0.02 * (i % 8), 45.4 + 0.02 * (i // 8)) for i in range(56)]
    pick = np.random.default_rng(6)
    held = np.where(pick.random(56) < 0.5, pick.integers(1, 9, 56), 0)
    cells = spark.createDataFrame([(i, square(a, b)) for i, a, b in places],
                                  "cell_id long, geometry array<array<array<struct<x:double,y:double>>>>")
    coverage = spark.createDataFrame([(i, int(n)) for i, n in enumerate(held)], "cell_id long, fire_count long")
    stations = spark.createDataFrame([("1", 45.41, -73.89, None), ("2", 45.2, -73.5, None)], STATIONS)
    rows = planning.new_sites(coverage, cells, stations).collect()
    x, y = MTM8.forward(np.array([a + 0.01 for _, a, _ in places]), np.array([b + 0.01 for *_, b in places]), NUMPY)
    sx, sy = MTM8.forward(np.array([-73.89, -73.5]), np.array([45.41, 45.2]), NUMPY)
    way = np.hypot(x[:, None] - sx, y[:, None] - sy).min(axis=1)
    apart = np.hypot(x[:, None] - x, y[:, None] - y)
    for step, row in enumerate(rows, 1):
        means = [np.average(np.minimum(way, apart[:, c]), weights=held) for c in range(56)]
        best = next(c for c in range(56) if means[c] <= min(means) * (1 + 1e-9))
        assert (row.step, row.cell_id) == (step, best)
        assert row.mean_m_before == pytest.approx(np.average(way, weights=held)) and row.mean_m_after == pytest.approx(means[best])
        way = np.minimum(way, apart[:, best])
    assert len(rows) == 5
    assert planning.new_sites(coverage.limit(0), cells, stations).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_plain_mean(spark, folder):
    clean = incidents.clean_incidents(read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "incident_exports"))
    clean = clean.persist()
    rows = {(r.caserne, r.month): r for r in planning.fire_forecast(clean).collect()}
    stations = {r.caserne for r in clean.where("year(creation_date) < 2024").select("caserne").distinct().collect()}
    assert set(rows) == {(s, m) for s in stations for m in range(1, 13)}
    fires = clean.where("year(creation_date) >= 2019").select("caserne", F.month("creation_date").alias("m"), F.year("creation_date").alias("y")).collect()
    for (station, month), row in rows.items():
        own = [r.y for r in fires if (r.caserne, r.m) == (station, month)]
        assert (row.actual, row.baseline) == (own.count(2024), pytest.approx(sum(2019 <= y < 2024 for y in own) / 5))
    error = {c: np.mean([(r[c] - r.actual) ** 2 for r in rows.values()]) for c in ("predicted", "baseline")}
    assert error["predicted"] <= error["baseline"]
    unseen = planning.fire_forecast(clean.where("year(creation_date) < 2024")).collect()
    assert {(r.caserne, r.month): pytest.approx(r.predicted) for r in unseen} == {k: r.predicted for k, r in rows.items()}
    clean.unpersist()
