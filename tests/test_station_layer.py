import os
from statistics import mean, median

import numpy as np
import pytest
from firescope.operators.geometry import collect_geometry
from firescope.plans import station_layer
from firescope.plans.crimes import run_clean_crimes
from firescope.plans.incidents import run_clean_incidents
from firescope.plans.territories import run_territory_areas
from firescope.sources.tables import read_table


def test_shapes_keep_their_order(spark):
    shape = lambda x: [[[{"x": float(x), "y": 0.0}]]]
    rows = spark.createDataFrame([(1, 3, shape(1)), (1, 2, shape(5)), (1, 4, shape(1)), (1, 1, None), (2, 1, None)],
                                 "k int, o int, geometry array<array<array<struct<x:double,y:double>>>>")
    got = {r.k: [p[0][0].x for p in r.geometry] for r in collect_geometry(rows, ["k"], "o").collect()}
    assert got == {1: [5.0, 1.0, 1.0], 2: []}


def test_risk_factors(spark):
    """Made-up stations: one without an area, one without buildings."""
    rows = [(i, a, f, u, h, c, 10, age) for i, (a, f, u, h, c, age) in enumerate(
        [(2.0, 10, 3.0, 8, 4, 50.0), (1.0, 9, 4.0, 3, 9, None), (4.0, 8, None, 7, 1, 70.0), (3.0, 2, 5.0, 9, 2, 20.0),
         (None, 99, 9.0, 99, 99, 99.0)])]
    layer = spark.createDataFrame(rows, "no_cas_adm int, area_sq_km double, fires long, median_units double, hydrants long, "
                                        "crimes long, buildings long, bld_age_mean double").selectExpr(
        "*", "fires / area_sq_km as fires_per_sq_km")
    got = {(r.factor, r.outcome): (r.n, r.r, r.p) for r in station_layer.risk_factors(layer).collect()}
    assert len(got) == 8 and got["hydrants_per_sq_km", "fires_per_sq_km"][0] == 4
    x, y = [8 / 2, 3, 7 / 4, 3], [5, 9, 2, 2 / 3]
    assert got["hydrants_per_sq_km", "fires_per_sq_km"][1] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got["bld_age_mean", "median_units"] == (2, None, None)
