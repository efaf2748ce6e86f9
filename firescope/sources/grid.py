"""Analysis grid given as GeoJSON features, one feature per row.

The feature's position is the cell id.  Geometry coordinates are declared as
text and parsed by geometry type, since one schema cannot hold both polygon
and multipolygon nesting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEATURE = "struct<type:string, geometry:struct<type:string, coordinates:string>>"


def _to_points(ring):
    return F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))


def grid_cells(features: DataFrame) -> DataFrame:
    """cell_id and its geometry as a multipolygon of (x = longitude,
    y = latitude) vertices."""
    parsed = features.select(F.col("feature_pos").alias("cell_id"),
                             F.from_json("feature", _FEATURE).alias("f"))
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    geom = (F.when(gtype == "Polygon", F.array(F.transform(poly, _to_points)))
            .when(gtype == "MultiPolygon",
                  F.transform(multi, lambda rings: F.transform(rings, _to_points))))
    return parsed.select("cell_id", geom.alias("geometry"))


def cell_bounds(cells: DataFrame) -> DataFrame:
    pts = F.flatten(F.flatten(F.col("geometry")))
    return cells.select(
        "cell_id",
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("min_lon"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("min_lat"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("max_lon"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("max_lat"),
        F.size(F.get(F.get(F.col("geometry"), 0), 0)).alias("n_vertices"))
