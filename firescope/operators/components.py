"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al. (2014,
"Connected Components in MapReduce and Beyond"): each step is a grouped min and
a join, and the edge set converges to stars around each component's smallest
node in O(log^2 n) rounds.  Node ids may be any orderable type (numbers,
structs).  Each round's edges are checkpointed to the shared folder, which
also keeps the plan from growing with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.session import shared_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = nb.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    spokes = nb.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hub = m.select("u", F.col("m").alias("v"))
    out = spokes.unionByName(hub)
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame,
                         checkpoint: bool = True) -> DataFrame:
    """``nodes`` has column ``id``; ``edges`` columns ``u``, ``v``.  Returns
    (id, component) with component = the smallest id of the component;
    isolated nodes are their own component."""
    if checkpoint:
        shared_root(edges.sparkSession)
    e = edges.select("u", "v").where(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    if checkpoint:
        e = e.checkpoint()
    while True:
        # Each round references the previous edges several times, so the
        # plan would double per round without cutting the lineage.
        e = _small_star(_large_star(e))
        if checkpoint:
            e = e.checkpoint()
        # Converged when the edges form stars around each component's
        # smallest node: no edge target is the source of another edge.
        is_star = e.alias("a").join(e.alias("b"), F.col("a.v") == F.col("b.u"), "left_semi").isEmpty()
        if is_star:
            break
    comp = _both_ways(e).groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return (nodes.select("id").distinct()
            .join(comp.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
