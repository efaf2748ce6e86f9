"""Station territory layer: validity, areas, grid cells and reprojection.

The territory layer is small and fixed in size (one row per station
territory), but every function here is a plain DataFrame job, so a larger
polygon layer runs the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.functions.numeric import round_half_even
from firescope.operators.clip import clipped_cells
from firescope.operators.geometry import (multipolygon_area, reproject_multipolygon,
                                          ring_closed, ring_simple)

CELL_METRES = 500.0


def validity(territories: DataFrame) -> DataFrame:
    """Per territory row: counts of polygons, rings and vertices, ring closure,
    simplicity, area and overall validity."""
    rings = F.flatten(F.col("geometry"))
    return territories.select(
        "objectid", "no_cas_adm",
        F.size("geometry").alias("n_polygons"),
        F.size(rings).alias("n_rings"),
        F.aggregate(F.transform(rings, F.size), F.lit(0), lambda a, b: a + b).alias("n_vertices"),
        F.forall(rings, ring_closed).alias("closed"),
        F.forall(rings, ring_simple).alias("simple"),
        multipolygon_area(F.col("geometry")).alias("area_m2"),
        F.forall(rings, lambda r: F.size(r) >= 4).alias("_min_vertices"),
    ).select("objectid", "no_cas_adm", "n_polygons", "n_rings", "n_vertices", "closed",
             "simple", "area_m2",
             (F.col("closed") & F.col("simple") & F.col("_min_vertices")
              & (F.col("area_m2") > 0)).alias("valid"))


def simple_territories(territories: DataFrame) -> DataFrame:
    """Territory rows whose rings are all simple."""
    return territories.where(F.forall(F.flatten(F.col("geometry")), ring_simple))


def territory_areas(territories: DataFrame) -> DataFrame:
    """The layer of territories with only simple rings: area in km² (two decimals) and geometry."""
    return simple_territories(territories).select(
        "objectid", "no_cas_adm", "nom_cas_ad",
        round_half_even(multipolygon_area(F.col("geometry")) / 1e6, 2).alias("area_sq_km"), "geometry")


def station_areas(areas: DataFrame) -> DataFrame:
    """Station number to total area: the sum over its territory rows."""
    return areas.groupBy("no_cas_adm").agg(F.sum("area_sq_km").alias("area_sq_km"))


def grid_cells(territories: DataFrame, cell: float = CELL_METRES) -> DataFrame:
    """500 m cells of each simple territory clipped to it, with their areas."""
    cells = clipped_cells(simple_territories(territories), ["objectid", "no_cas_adm"], cell)
    return cells.select("objectid", "no_cas_adm", "col", "row", F.col("area").alias("area_m2"))


def to_wgs84(territories: DataFrame) -> DataFrame:
    """The layer with every vertex converted from MTM8 metres to degrees."""
    return territories.select("objectid", "no_cas_adm", "nom_cas_ad",
                              reproject_multipolygon(F.col("geometry")).alias("geometry"))


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def stored_territory_areas(spark, base_dir: str) -> DataFrame:
    """Territory rows with their area (written), for joins and reports."""
    from firescope.plans.stages import raw, stage
    return stage(spark, "territory_areas", base_dir,
                 lambda: territory_areas(raw(spark, base_dir, "station_territories")))


def stored_station_areas(spark, base_dir: str) -> DataFrame:
    """Station number to area (written)."""
    from firescope.plans.stages import stage
    return stage(spark, "station_areas", base_dir,
                 lambda: station_areas(stored_territory_areas(spark, base_dir)))


def run_territory_areas(spark, base_dir: str) -> DataFrame:
    stored_station_areas(spark, base_dir)
    return stored_territory_areas(spark, base_dir).drop("geometry")


def run_territory_validity(spark, base_dir: str) -> DataFrame:
    from firescope.plans.stages import raw
    return validity(raw(spark, base_dir, "station_territories"))


def run_territory_grid_cells(spark, base_dir: str) -> DataFrame:
    from firescope.plans.stages import raw
    return grid_cells(raw(spark, base_dir, "station_territories"))


def run_territories_wgs84(spark, base_dir: str) -> DataFrame:
    from firescope.plans.stages import raw
    return to_wgs84(raw(spark, base_dir, "station_territories"))
