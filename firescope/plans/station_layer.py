"""One map layer of the station territories with all sources of the study, and what
in a territory goes with frequent or severe fires."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.functions.geo import lonlat_to_mtm8
from firescope.operators.geometry import collect_geometry, reproject_multipolygon, with_centroid
from firescope.operators.spatial_join import build_tile_index, point_in_polygon_join
from firescope.operators.stats import moment_aggs, pearson_from_moments, pearson_p
from firescope.plans.crimes import stored_clean_crimes
from firescope.plans.hydrants import stored_clean_hydrants
from firescope.plans.incident_reports import EDGE_TOLERANCE_M, TILE_METRES
from firescope.plans.incidents import stored_clean_incidents
from firescope.plans.parcels import stored_full
from firescope.plans.stages import raw, stage
from firescope.plans.territories import stored_station_areas

FACTORS = ["hydrants_per_sq_km", "crimes_per_sq_km", "buildings_per_sq_km", "bld_age_mean"]
OUTCOMES = ["fires_per_sq_km", "median_units"]


def station_layer(territories: DataFrame, areas: DataFrame, fires: DataFrame, hydrants: DataFrame,
                  crimes: DataFrame, parcels: DataFrame) -> DataFrame:
    """One row per station number with its polygons in degrees, its area and what lies
    inside: fires and their median units, hydrants, crimes, buildings and their mean age.

    A station's territory rows become one shape first, so a record counts once per
    station however many of its rows contain it; on a shared border it counts for
    each station.  ``fires``, ``hydrants`` and ``crimes`` have points in degrees,
    ``parcels`` their MTM8 polygon, placed by its centroid."""
    shapes = collect_geometry(territories, ["no_cas_adm"], "objectid")
    index = build_tile_index(shapes, ["no_cas_adm"], TILE_METRES)

    def inside(points: DataFrame, *figures) -> DataFrame:
        held = point_in_polygon_join(points, shapes, "x", "y", ["no_cas_adm"], TILE_METRES, EDGE_TOLERANCE_M,
                                     how="inner", index=index)
        return held.groupBy("no_cas_adm").agg(*figures)

    def placed(rows: DataFrame, *columns: str) -> DataFrame:
        x, y = lonlat_to_mtm8(F.col("longitude"), F.col("latitude"))
        return rows.select(x.alias("x"), y.alias("y"), *columns)

    count = F.count(F.lit(1))
    centres = with_centroid(parcels, "geometry_mtm8", "centre").select("centre.x", "centre.y", "bld_age")
    parts = [areas.select("no_cas_adm", "area_sq_km"),
             inside(placed(fires, "nombre_unites"), count.alias("fires"), F.median("nombre_unites").alias("median_units")),
             inside(placed(hydrants), count.alias("hydrants")), inside(placed(crimes), count.alias("crimes")),
             inside(centres, count.alias("buildings"), F.avg("bld_age").alias("bld_age_mean"))]
    layer = reduce(lambda left, right: left.join(right, "no_cas_adm", "left"), parts,
                   shapes.withColumn("geometry", reproject_multipolygon(F.col("geometry"))))
    layer = layer.na.fill(0, ["fires", "hydrants", "crimes", "buildings"])
    density = F.when(F.col("area_sq_km") > 0, F.col("fires") / F.col("area_sq_km"))
    return layer.select("no_cas_adm", "geometry", "area_sq_km", "fires", density.alias("fires_per_sq_km"),
                        "median_units", "hydrants", "crimes", "buildings", "bld_age_mean")


def risk_factors(layer: DataFrame) -> DataFrame:
    """Pearson correlation of each factor with each outcome over stations that have an
    area; a station lacking one of the two is left out of that pair."""
    known = layer.where("area_sq_km > 0").select(
        *[(F.col(c) / F.col("area_sq_km")).alias(f"{c}_per_sq_km") for c in ("hydrants", "crimes", "buildings")],
        "bld_age_mean", *OUTCOMES)
    names = [(factor, outcome) for factor in FACTORS for outcome in OUTCOMES]
    sums = known.agg(*[F.struct(*moment_aggs(F.col(a), F.col(b))).alias(f"{a}__{b}") for a, b in names])
    pairs = sums.select(F.inline(F.array(*[F.struct(
        F.lit(a).alias("factor"), F.lit(b).alias("outcome"), F.col(f"{a}__{b}").alias("m")) for a, b in names])))
    r = pearson_from_moments(F.col("m.n"), F.col("m.cxy"), F.col("m.vx"), F.col("m.vy"))
    return pairs.select("factor", "outcome", F.col("m.n").alias("n"), F.when(F.col("m.n") >= 3, r).alias("r")).withColumn(
        "p", pearson_p(F.col("r"), F.col("n")))


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def run_station_layer(spark, base_dir: str) -> DataFrame:
    return stage(spark, "station_layer", base_dir, lambda: station_layer(
        raw(spark, base_dir, "station_territories"), stored_station_areas(spark, base_dir),
        stored_clean_incidents(spark, base_dir), stored_clean_hydrants(spark, base_dir),
        stored_clean_crimes(spark, base_dir), stored_full(spark, base_dir)))


def run_risk_factors(spark, base_dir: str) -> DataFrame:
    return risk_factors(run_station_layer(spark, base_dir))
