"""CSV round trips; all rows are made up."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firescope.functions.geo import point_from_geojson

TEXTS = ["plain", 'a "quoted" word', '"', "a,b", " outer ", "\ttab\t", "two\nlines", "two\r\nlines", "back\\slash\\",
         "é À 日本", "null", "#", "", None]


def test_points_in_text(spark):
    given = {'{"type":"Point","coordinates":[1.5,2]}': (1.5, 2.0), "[3, 4.5]": (3.0, 4.5), "no": None,
             '{"type":"Polygon","coordinates":[[1,2]]}': None, '{"type":"Point","coordinates":[1]}': None}
    rows = spark.createDataFrame([(x,) for x in given], "t string").select("t", point_from_geojson(F.col("t")).alias("p"))
    assert {r.t: r.p and tuple(r.p) for r in rows.collect()} == given
