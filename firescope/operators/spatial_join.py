"""Point-in-polygon join without a nested loop.

Spark has no spatial index, so a bare containment predicate would compare
every point with every polygon.  Here the polygon layer is turned into a tile
index: each polygon registers under every square tile its bounding box
touches, carrying only the edges that span that tile's horizontal band.  A point
computes its own tile and finds its candidates with one equi-join; the exact
test is a crossing-number count along a ray to +x (even-odd rule, so holes and
self-crossing rings behave) plus an on-edge check, evaluated with array
functions on the candidate list.  Points never fan out before the test, and
unmatched points can be kept as one row with null polygon columns.

The index is broadcast when its measured size is below a bound; otherwise the
join is a shuffle join on the tile key, where adaptive execution splits a tile
that holds a large share of the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.operators.geometry import point_segment_distance
from firescope.session import durable

# Broadcast the tile index when it holds at most this many entries: edges, and
# polygons with their attributes in each tile (some 50 to 100 bytes each).
BROADCAST_ENTRY_LIMIT = 2_000_000


def _edges(polygons: DataFrame, pid: str, geom_col: str, multipart: bool) -> DataFrame:
    """One row per polygon edge: (pid, part, ring, x1, y1, x2, y2)."""
    geom = F.col(geom_col) if multipart else F.array(F.col(geom_col))
    parts = polygons.select(pid, F.posexplode(geom).alias("part", "rings"))
    rings = parts.select(pid, "part", F.posexplode("rings").alias("ring", "pts"))
    n = F.size("pts")
    return (rings.where(n >= 2)
            .select(pid, "part", "ring", "pts",
                    F.explode(F.sequence(F.lit(0), n - 1)).alias("k"))
            .select(pid, "part", "ring",
                    F.get("pts", "k").alias("a"),
                    F.get("pts", F.pmod(F.col("k") + 1, F.size("pts"))).alias("b"))
            .select(pid, "part", "ring",
                    F.col("a.x").alias("x1"), F.col("a.y").alias("y1"),
                    F.col("b.x").alias("x2"), F.col("b.y").alias("y2"))
            .where(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2")))))


def build_tile_index(polygons: DataFrame, attrs: list[str], tile: float,
                     geom_col: str = "geometry", multipart: bool = True) -> DataFrame:
    """Tile index of a polygon layer: one row per (tx, ty) with the array of
    candidate polygons, each holding its attributes, bounding box and the edges
    (grouped by part and ring) that span the tile's band."""
    pid = "__pid"
    # A content hash, so every branch of the plan (and any recomputation after
    # a lost task) assigns the same id; polygon rows are expected distinct.
    polys = polygons.withColumn(pid, F.xxhash64(F.struct(*attrs), F.col(geom_col)))
    edges = _edges(polys, pid, geom_col, multipart)
    t = F.lit(float(tile))
    banded = edges.withColumn(
        "ty", F.explode(F.sequence(F.floor(F.least("y1", "y2") / t),
                                   F.floor(F.greatest("y1", "y2") / t))))
    rings = (banded.groupBy(pid, "ty", "part", "ring")
             .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
             .groupBy(pid, "ty")
             .agg(F.collect_list(F.struct("part", "ring", "edges")).alias("rings")))
    box = edges.groupBy(pid).agg(
        F.min(F.least("x1", "x2")).alias("min_x"), F.max(F.greatest("x1", "x2")).alias("max_x"),
        F.min(F.least("y1", "y2")).alias("min_y"), F.max(F.greatest("y1", "y2")).alias("max_y"))
    cols = polys.select(pid, *attrs).join(box, pid)
    tiles = (cols
             .withColumn("tx", F.explode(F.sequence(F.floor(F.col("min_x") / t), F.floor(F.col("max_x") / t))))
             .withColumn("ty", F.explode(F.sequence(F.floor(F.col("min_y") / t), F.floor(F.col("max_y") / t)))))
    cand = tiles.join(rings, [pid, "ty"], "left")
    return (cand.groupBy("tx", "ty")
            .agg(F.collect_list(F.struct(
                F.struct(*attrs).alias("attrs"),
                F.struct("min_x", "min_y", "max_x", "max_y").alias("box"),
                F.coalesce(F.col("rings"), F.array().cast(
                    "array<struct<part:int,ring:int,edges:array<struct<x1:double,y1:double,x2:double,y2:double>>>>"))
                .alias("rings"))).alias("cands")))


def _contains(c: Column, px: Column, py: Column, tolerance: float, boundary: bool) -> Column:
    """Whether candidate polygon ``c`` contains (px, py)."""
    p = F.struct(px.alias("x"), py.alias("y"))

    def crossing(e):
        spans = (e["y1"] > py) != (e["y2"] > py)
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return F.when(spans & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    def on_edge(e):
        a = F.struct(e["x1"].alias("x"), e["y1"].alias("y"))
        b = F.struct(e["x2"].alias("x"), e["y2"].alias("y"))
        return point_segment_distance(p, a, b) <= F.lit(tolerance)

    stats = F.transform(c["rings"], lambda r: F.struct(
        r["part"].alias("part"), r["ring"].alias("ring"),
        (F.aggregate(r["edges"], F.lit(0), lambda acc, e: acc + crossing(e)) % 2 == 1).alias("odd"),
        F.exists(r["edges"], on_edge).alias("on")))
    in_box = ((px >= c["box"]["min_x"] - tolerance) & (px <= c["box"]["max_x"] + tolerance)
              & (py >= c["box"]["min_y"] - tolerance) & (py <= c["box"]["max_y"] + tolerance))
    touches = F.exists(stats, lambda s: s["on"])

    def part_holds(s):
        in_shell = (s["ring"] == 0) & (s["odd"] | s["on"])
        in_hole = F.exists(stats, lambda h: (h["part"] == s["part"]) & (h["ring"] > 0)
                           & h["odd"] & ~h["on"])
        return in_shell & ~in_hole

    inside = F.exists(stats, part_holds)
    if boundary:
        return in_box & inside
    return in_box & inside & ~touches


def index_entry_count(index: DataFrame) -> int:
    """Number of edges and of polygons over all tiles of an index (a small aggregate)."""
    row = index.select((F.size("cands") + F.aggregate(F.transform("cands", lambda c: F.aggregate(
        F.transform(c["rings"], lambda r: F.size(r["edges"])), F.lit(0), lambda a, b: a + b)),
        F.lit(0), lambda a, b: a + b)).alias("n")).agg(F.sum("n")).first()[0]
    return int(row or 0)


def point_in_polygon_join(points: DataFrame, polygons: DataFrame, x: str, y: str,
                          attrs: list[str], tile: float, tolerance: float,
                          geom_col: str = "geometry", multipart: bool = True,
                          boundary: bool = True, how: str = "left",
                          index: DataFrame | None = None) -> DataFrame:
    """Attach to each point the attributes of every polygon containing it.

    ``boundary=True`` counts points on an edge (within ``tolerance``) as inside;
    ``False`` keeps only strictly interior points.  ``how='left'`` keeps points
    in no polygon once, with null attributes; ``'inner'`` drops them.  Output:
    the point's columns plus ``attrs``.
    """
    if index is None:
        index = build_tile_index(polygons, attrs, tile, geom_col, multipart)
    # The index is measured before deciding to broadcast it; it is stored, so that
    # the measurement and the join share one computation.
    index = durable(index)
    index_side = F.broadcast(index) if index_entry_count(index) <= BROADCAST_ENTRY_LIMIT else index
    t = F.lit(float(tile))
    keyed = (points
             .withColumn("__tx", F.floor(F.col(x) / t))
             .withColumn("__ty", F.floor(F.col(y) / t)))
    joined = keyed.join(index_side.withColumnRenamed("tx", "__tx").withColumnRenamed("ty", "__ty"),
                        ["__tx", "__ty"], "left")
    px, py = F.col(x), F.col(y)
    hits = F.filter(F.coalesce(F.col("cands"), F.array()),
                    lambda c: _contains(c, px, py, tolerance, boundary))
    point_cols = [c for c in points.columns]
    gen = F.explode_outer if how == "left" else F.explode
    out = joined.select(*point_cols, gen(F.transform(hits, lambda c: c["attrs"])).alias("__m"))
    return out.select(*point_cols, *[F.col("__m")[a].alias(a) for a in attrs])
