"""Planar geometry on nested array columns.

Geometries use the nested types of :mod:`firescope.sources.tables`: a ring is
``array<struct<x,y>>``, a polygon is an array of rings (ring 0 the shell, later
rings holes) and a multipolygon an array of polygons.  Every function here
returns a column expression built from Spark's higher-order array functions, so
it runs inside the JVM next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firescope.functions.geo import reproject_point_struct


def _edge_indices(ring: Column) -> Column:
    """0 .. n-1 for a ring of n >= 1 vertices, else an empty array."""
    n = F.size(ring)
    return F.when(n >= 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a ring (closing edge implied), taken
    about the first vertex to keep precision with large coordinates."""
    n = F.size(ring)
    o = F.get(ring, 0)

    def step(acc, i):
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        return acc + ((a["x"] - o["x"]) * (b["y"] - o["y"]) - (b["x"] - o["x"]) * (a["y"] - o["y"]))

    return F.aggregate(_edge_indices(ring), F.lit(0.0), step)


def ring_area(ring: Column) -> Column:
    """Unsigned area of one ring."""
    return F.abs(ring_signed_area2(ring)) / 2.0


def polygon_area(rings: Column) -> Column:
    """Shell area minus hole areas, orientation ignored."""
    return F.aggregate(
        F.transform(rings, lambda r, i: F.when(i == 0, ring_area(r)).otherwise(-ring_area(r))),
        F.lit(0.0), lambda acc, a: acc + a)


def multipolygon_area(polys: Column) -> Column:
    return F.aggregate(F.transform(polys, polygon_area), F.lit(0.0), lambda acc, a: acc + a)


def centroid_moments(rings: Column) -> Column:
    """struct(a, mx, my, ox, oy): twice the net area and the first moments of
    a polygon with holes, taken about its first vertex (ox, oy); holes
    subtract whatever their orientation."""
    o = F.get(F.get(rings, 0), 0)

    def ring_terms(ring, ridx):
        n = F.size(ring)

        def step(acc, i):
            a = F.get(ring, i)
            b = F.get(ring, F.pmod(i + 1, n))
            ax, ay = a["x"] - o["x"], a["y"] - o["y"]
            bx, by = b["x"] - o["x"], b["y"] - o["y"]
            cross = ax * by - bx * ay
            return F.struct((acc["a"] + cross).alias("a"),
                            (acc["mx"] + (ax + bx) * cross).alias("mx"),
                            (acc["my"] + (ay + by) * cross).alias("my"))

        zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
        t = F.aggregate(_edge_indices(ring), zero, step)
        sign = F.when(ridx == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct(t["a"].alias("a"), t["mx"].alias("mx"), t["my"].alias("my"), sign.alias("s"))

    def add(acc, t):
        k = F.signum(t["a"]) * t["s"]
        return F.struct((acc["a"] + t["a"] * k).alias("a"), (acc["mx"] + t["mx"] * k).alias("mx"),
                        (acc["my"] + t["my"] * k).alias("my"))

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    tot = F.aggregate(F.transform(rings, ring_terms), zero, add)
    return F.struct(tot.alias("t"), o["x"].alias("ox"), o["y"].alias("oy"))


def centroid_from_moments(m: Column) -> Column:
    """Centroid struct<x,y> from :func:`centroid_moments`; null for zero area."""
    area2 = m["t"]["a"]
    return F.when(area2 != 0, F.struct(
        (m["ox"] + m["t"]["mx"] / (3.0 * area2)).alias("x"),
        (m["oy"] + m["t"]["my"] / (3.0 * area2)).alias("y")))


def with_centroid(df, rings_col: str, out: str, area_out: str | None = None):
    """Add the area-weighted centroid (and optionally the net area) of a
    polygon column.  The moments are computed once in their own projection."""
    tmp = f"__{out}_moments"
    df = df.withColumn(tmp, centroid_moments(F.col(rings_col)))
    df = df.withColumn(out, centroid_from_moments(F.col(tmp)))
    if area_out:
        df = df.withColumn(area_out, F.col(tmp)["t"]["a"] / 2.0)
    return df.drop(tmp)


def polygon_centroid(rings: Column) -> Column:
    """Area-weighted centroid of a polygon with holes (single expression; use
    :func:`with_centroid` on wide inputs)."""
    return centroid_from_moments(centroid_moments(rings))


def ring_closed(ring: Column) -> Column:
    first, last = F.get(ring, 0), F.element_at(ring, -1)
    return (F.size(ring) >= 1) & (first["x"] == last["x"]) & (first["y"] == last["y"])


def _orient(a, b, c):
    return (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"])


def _on_segment(a, b, p):
    return ((F.least(a["x"], b["x"]) <= p["x"]) & (p["x"] <= F.greatest(a["x"], b["x"]))
            & (F.least(a["y"], b["y"]) <= p["y"]) & (p["y"] <= F.greatest(a["y"], b["y"])))


def segments_touch(p1, p2, p3, p4) -> Column:
    """True when closed segments p1-p2 and p3-p4 share at least one point."""
    d1, d2 = _orient(p3, p4, p1), _orient(p3, p4, p2)
    d3, d4 = _orient(p1, p2, p3), _orient(p1, p2, p4)
    proper = (((d1 > 0) & (d2 < 0)) | ((d1 < 0) & (d2 > 0))) & \
             (((d3 > 0) & (d4 < 0)) | ((d3 < 0) & (d4 > 0)))
    return (proper
            | ((d1 == 0) & _on_segment(p3, p4, p1)) | ((d2 == 0) & _on_segment(p3, p4, p2))
            | ((d3 == 0) & _on_segment(p1, p2, p3)) | ((d4 == 0) & _on_segment(p1, p2, p4)))


def ring_simple(ring: Column) -> Column:
    """No two non-adjacent edges of the ring touch or cross.  Edges join
    consecutive vertices; in a closed ring the first and last edges are
    adjacent."""
    m = F.size(ring) - 1
    closed = ring_closed(ring)
    idx = F.when(m >= 1, F.sequence(F.lit(0), m - 1)).otherwise(F.array().cast("array<int>"))

    def clash(i, j):
        a1, a2 = F.get(ring, i), F.get(ring, i + 1)
        b1, b2 = F.get(ring, j), F.get(ring, j + 1)
        adjacent_wrap = closed & (i == 0) & (j == m - 1)
        boxes = ((F.greatest(a1["x"], a2["x"]) >= F.least(b1["x"], b2["x"]))
                 & (F.greatest(b1["x"], b2["x"]) >= F.least(a1["x"], a2["x"]))
                 & (F.greatest(a1["y"], a2["y"]) >= F.least(b1["y"], b2["y"]))
                 & (F.greatest(b1["y"], b2["y"]) >= F.least(a1["y"], a2["y"])))
        return (j >= i + 2) & ~adjacent_wrap & boxes & segments_touch(a1, a2, b1, b2)

    return ~F.exists(idx, lambda i: F.exists(idx, lambda j: clash(i, j)))


def reproject_rings(rings: Column, inverse: bool = True) -> Column:
    """Convert every vertex of a polygon between MTM8 metres and degrees."""
    return F.transform(rings, lambda r: F.transform(r, lambda p: reproject_point_struct(p, inverse)))


def reproject_multipolygon(polys: Column, inverse: bool = True) -> Column:
    return F.transform(polys, lambda rings: reproject_rings(rings, inverse))


def bounds(rings_flat: Column) -> Column:
    """struct(min_x, min_y, max_x, max_y) over an array of rings."""
    pts = F.flatten(rings_flat)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))


def point_segment_distance(p, a, b) -> Column:
    """Planar distance from point p to the closed segment a-b."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.greatest(
        ((p["x"] - a["x"]) * dx + (p["y"] - a["y"]) * dy) / len2, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    qx, qy = a["x"] + t * dx, a["y"] + t * dy
    return F.sqrt((p["x"] - qx) ** 2 + (p["y"] - qy) ** 2)


def collect_geometry(df, keys: list[str], order: str, geom_col: str = "geometry", out: str = "geometry"):
    """Gather the polygons of each group's rows (a multipolygon column) into one
    multipolygon, in ascending ``order`` of the rows; repeated shapes stay.  A null
    geometry adds nothing.  A group's size is bounded by the layer's shapes."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(order).alias("order"), F.col(geom_col).alias("shape"))))
    shapes = F.filter(F.transform(rows, lambda r: r["shape"]), lambda s: s.isNotNull())
    return df.groupBy(*keys).agg(F.flatten(shapes).alias(out))
