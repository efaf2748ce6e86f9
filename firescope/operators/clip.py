"""Cutting polygons into square grid cells clipped to the polygon.

Each (polygon ring, cell) pair is clipped by the Sutherland-Hodgman method
against the cell's four half-planes, one projection per half-plane so the
expression trees stay small.  A concave ring can leave zero-width bridges in
the clipped ring; they add no area, so areas are exact, but clipped rings must
not be used for boundary tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.operators.geometry import ring_area

_EMPTY_RING = "array<struct<x:double,y:double>>"


def _clip_half_plane(ring: Column, axis: str, bound: Column, keep_greater: bool) -> Column:
    """Clip a ring (closing edge implied) to x >= b, x <= b, y >= b or y <= b."""
    other = "y" if axis == "x" else "x"
    n = F.size(ring)

    def inside(p):
        return p[axis] >= bound if keep_greater else p[axis] <= bound

    def cut(a, b):
        t = (bound - a[axis]) / (b[axis] - a[axis])
        val = a[other] + t * (b[other] - a[other])
        if axis == "x":
            return F.struct(bound.alias("x"), val.alias("y"))
        return F.struct(val.alias("x"), bound.alias("y"))

    def step(i):
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        return (F.when(inside(a) & inside(b), F.array(b))
                .when(inside(a) & ~inside(b), F.array(cut(a, b)))
                .when(~inside(a) & inside(b), F.array(cut(a, b), b))
                .otherwise(F.array().cast(_EMPTY_RING)))

    idx = F.when(n >= 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(idx, step))


def clipped_cells(polygons: DataFrame, keys: list[str], cell: float,
                  geom_col: str = "geometry") -> DataFrame:
    """Area of each grid cell clipped to each multipolygon.

    Cells start at the polygon's bounding-box minimum (x0, y0); cell (col, row)
    is [x0 + cell*col, x0 + cell*(col+1)] x [y0 + cell*row, y0 + cell*(row+1)].
    Returns keys + col, row, area (holes removed); cells with zero area are
    dropped.
    """
    c = F.lit(float(cell))
    pts = F.flatten(F.flatten(F.col(geom_col)))
    boxed = polygons.select(
        *keys, geom_col,
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("x0"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("y0"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("x1"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("y1"))
    rings = (boxed
             .select(*keys, "x0", "y0", "x1", "y1", F.posexplode(geom_col).alias("part", "rings"))
             .select(*keys, "x0", "y0", "x1", "y1", "part",
                     F.posexplode("rings").alias("ring", "pts")))
    ncols = F.greatest(F.ceil((F.col("x1") - F.col("x0")) / c), F.lit(1)).cast("int")
    nrows = F.greatest(F.ceil((F.col("y1") - F.col("y0")) / c), F.lit(1)).cast("int")
    rxs = F.transform(F.col("pts"), lambda p: p["x"])
    rys = F.transform(F.col("pts"), lambda p: p["y"])
    # Only cells overlapping the ring's own bounding box can receive area.
    c_lo = F.greatest(F.floor((F.array_min(rxs) - F.col("x0")) / c), F.lit(0)).cast("int")
    c_hi = F.least(F.floor((F.array_max(rxs) - F.col("x0")) / c), ncols - 1).cast("int")
    r_lo = F.greatest(F.floor((F.array_min(rys) - F.col("y0")) / c), F.lit(0)).cast("int")
    r_hi = F.least(F.floor((F.array_max(rys) - F.col("y0")) / c), nrows - 1).cast("int")
    cells = (rings
             .withColumn("col", F.explode(F.sequence(c_lo, F.greatest(c_lo, c_hi))))
             .withColumn("row", F.explode(F.sequence(r_lo, F.greatest(r_lo, r_hi))))
             .withColumn("cx0", F.col("x0") + c * F.col("col"))
             .withColumn("cy0", F.col("y0") + c * F.col("row")))
    clipped = (cells
               .withColumn("pts", _clip_half_plane(F.col("pts"), "x", F.col("cx0"), True))
               .withColumn("pts", _clip_half_plane(F.col("pts"), "x", F.col("cx0") + c, False))
               .withColumn("pts", _clip_half_plane(F.col("pts"), "y", F.col("cy0"), True))
               .withColumn("pts", _clip_half_plane(F.col("pts"), "y", F.col("cy0") + c, False)))
    signed = clipped.select(
        *keys, "col", "row",
        F.when(F.col("ring") == 0, ring_area(F.col("pts"))).otherwise(-ring_area(F.col("pts"))).alias("a"))
    return (signed.groupBy(*keys, "col", "row").agg(F.sum("a").alias("area"))
            .where(F.col("area") > 0))
