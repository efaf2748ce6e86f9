"""Crime reports: cleaning, density outliers, grid counts and their relation
to fires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.operators.density import core_flags, dbscan_labels, dbscan_noise, weighted_locations
from firescope.operators.spatial_join import build_tile_index, point_in_polygon_join
from firescope.operators.stats import correlation_matrix, pearson_from_moments, pearson_p, moment_aggs
from firescope.plans.incidents import stored_clean_incidents
from firescope.plans.risk import min_max_scale
from firescope.plans.stages import raw, stage
from firescope.sources.grid import cell_bounds, grid_cells
from firescope.operators.scalars import with_scalars

CUTOFF_YEAR = 2025
EPS_DEG = 0.005
MIN_SAMPLES = 5
RARE_QUANTILE = 0.05
GRID_TILE_DEG = 0.02
# Points closer than this to a cell edge (degrees) count as on it.
GRID_EDGE_TOLERANCE = 1e-10
# The six crime categories, as written in the reports.
CATEGORIES = [
    "Méfait",
    "Introduction",
    "Vol de véhicule à moteur",
    "Vol dans / sur véhicule à moteur",
    "Vols qualifiés",
    "Infractions entrainant la mort",
]
# Weights of the grid risk score: mischief, break-ins, vehicle thefts (fires
# weigh 1).
RISK_WEIGHTS = {"Méfait": 0.94, "Introduction": 0.93, "Vol de véhicule à moteur": 0.71}


def located_crimes(crimes: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    return crimes.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                        & (F.col("date") < F.make_date(F.lit(cutoff_year), F.lit(1), F.lit(1))))


def category_rarity(located: DataFrame, q: float = RARE_QUANTILE) -> DataFrame:
    counts = located.groupBy("categorie").agg(F.count(F.lit(1)).alias("n"))
    thr = counts.agg(F.percentile("n", q).alias("threshold"))
    return (with_scalars(counts, thr)
            .withColumn("rare", F.col("n") < F.col("threshold")))


def location_density(located: DataFrame, eps: float = EPS_DEG,
                     min_samples: int = MIN_SAMPLES) -> DataFrame:
    locs = weighted_locations(located, "longitude", "latitude")
    return core_flags(locs, eps, min_samples)


def clean_crimes(crimes: DataFrame, eps: float = EPS_DEG, min_samples: int = MIN_SAMPLES,
                 cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    located = located_crimes(crimes, cutoff_year)
    noise = dbscan_noise(location_density(located, eps, min_samples), eps).select(
        F.col("x").alias("longitude"), F.col("y").alias("latitude"), F.col("is_noise").alias("outlier"))
    rarity = category_rarity(located).select("categorie", F.col("rare").alias("rare_crime"))
    return (located.join(noise, ["longitude", "latitude"])
            .join(rarity, "categorie")
            .select("categorie", "date", "quart", "pdq", "longitude", "latitude", "outlier", "rare_crime"))


def density_clusters(crimes: DataFrame, eps: float = EPS_DEG, min_samples: int = MIN_SAMPLES,
                     cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    flags = location_density(located_crimes(crimes, cutoff_year), eps, min_samples)
    labelled = dbscan_labels(flags, eps)
    return labelled.select(F.col("x").alias("longitude"), F.col("y").alias("latitude"),
                           F.col("w").alias("weight"), "is_core",
                           F.col("label.x").alias("cluster_lon"), F.col("label.y").alias("cluster_lat"))


def year_counts(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(F.year("date").alias("year"), "categorie")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("outlier").alias("n_outliers")))


def coverage(crimes: DataFrame) -> DataFrame:
    return crimes.groupBy("categorie").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("n_unlocated"))


def points_in_cells(points: DataFrame, cells: DataFrame, boundary: bool = True,
                    how: str = "inner") -> DataFrame:
    """Each point (longitude, latitude) with the id of every cell holding it:
    closed cells with ``boundary``, else interiors only."""
    return point_in_polygon_join(points, cells, "longitude", "latitude", ["cell_id"],
                                 tile=GRID_TILE_DEG, tolerance=GRID_EDGE_TOLERANCE,
                                 boundary=boundary, how=how)


def cell_variables(crimes: DataFrame, fires: DataFrame, cells: DataFrame) -> DataFrame:
    """Per cell (every cell): the six category counts and fire_count."""
    index = build_tile_index(cells, ["cell_id"], GRID_TILE_DEG)
    located = crimes.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    crime_cells = point_in_polygon_join(located.select("categorie", "longitude", "latitude"), cells,
                                        "longitude", "latitude", ["cell_id"], GRID_TILE_DEG,
                                        GRID_EDGE_TOLERANCE, how="inner", index=index)
    wide = (crime_cells.groupBy("cell_id").pivot("categorie", CATEGORIES).count())
    fire_cells = point_in_polygon_join(fires.select("longitude", "latitude"), cells, "longitude",
                                       "latitude", ["cell_id"], GRID_TILE_DEG, GRID_EDGE_TOLERANCE,
                                       how="inner", index=index)
    fire_n = fire_cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("fire_count"))
    out = cells.select("cell_id").join(wide, "cell_id", "left").join(fire_n, "cell_id", "left")
    return out.select("cell_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c)
                                   for c in CATEGORIES],
                      F.coalesce("fire_count", F.lit(0)).cast("long").alias("fire_count"))


def dense_cell_counts(variables: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{c}', `{c}`" for c in CATEGORIES)
    return variables.selectExpr("cell_id", f"stack({len(CATEGORIES)}, {stack}) as (categorie, n)")


def fire_correlation(variables: DataFrame) -> DataFrame:
    lf = dense_cell_counts(variables).join(variables.select("cell_id", "fire_count"), "cell_id")
    stats = lf.groupBy("categorie").agg(F.sum("n").alias("total"),
                                        *moment_aggs(F.col("n"), F.col("fire_count")))
    r = pearson_from_moments(F.col("n"), F.col("cxy"), F.col("vx"), F.col("vy"))
    return (stats.where(F.col("total") > 0)
            .select("categorie", F.col("n").cast("long").alias("n"), r.alias("r"))
            .withColumn("p", pearson_p(F.col("r"), F.col("n"))))


def cell_correlation_matrix(variables: DataFrame) -> DataFrame:
    return correlation_matrix(variables, CATEGORIES + ["fire_count"])


def grid_risk(variables: DataFrame) -> DataFrame:
    score = F.lit(0.0)
    for cat, w in RISK_WEIGHTS.items():
        score = score + F.lit(w) * F.col(f"`{cat}`")
    scored = variables.withColumn("risk_score", score + F.col("fire_count"))
    scored = min_max_scale(scored, "risk_score", "risk_norm", scale=1.0, as_int=False)
    return scored.select("cell_id", F.col("`Méfait`").alias("mefait"),
                         F.col("Introduction").alias("introduction"),
                         F.col("`Vol de véhicule à moteur`").alias("vol_vehicule"),
                         "fire_count", "risk_score", "risk_norm")


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def stored_grid(spark, base_dir: str) -> DataFrame:
    return stage(spark, "grid_cells", base_dir, lambda: grid_cells(raw(spark, base_dir, "grid_features")))


def stored_clean_crimes(spark, base_dir: str) -> DataFrame:
    return stage(spark, "clean_crimes", base_dir,
                 lambda: clean_crimes(raw(spark, base_dir, "crime_reports")))


def stored_cell_variables(spark, base_dir: str) -> DataFrame:
    return stage(spark, "crime_cell_variables", base_dir, lambda: cell_variables(
        raw(spark, base_dir, "crime_reports"), stored_clean_incidents(spark, base_dir),
        stored_grid(spark, base_dir)))


def run_clean_crimes(spark, base_dir: str) -> DataFrame:
    return stored_clean_crimes(spark, base_dir)


def run_crime_year_counts(spark, base_dir: str) -> DataFrame:
    return year_counts(stored_clean_crimes(spark, base_dir))


def run_crime_coverage(spark, base_dir: str) -> DataFrame:
    return coverage(raw(spark, base_dir, "crime_reports"))


def run_rare_crime_categories(spark, base_dir: str) -> DataFrame:
    return category_rarity(located_crimes(raw(spark, base_dir, "crime_reports")))


def run_crime_density_clusters(spark, base_dir: str) -> DataFrame:
    return density_clusters(raw(spark, base_dir, "crime_reports"))


def run_grid_cells_from_geojson(spark, base_dir: str) -> DataFrame:
    return cell_bounds(stored_grid(spark, base_dir))


def run_crime_grid_cells(spark, base_dir: str) -> DataFrame:
    return dense_cell_counts(stored_cell_variables(spark, base_dir))


def run_crime_fire_correlation(spark, base_dir: str) -> DataFrame:
    return fire_correlation(stored_cell_variables(spark, base_dir))


def run_crime_cell_correlation_matrix(spark, base_dir: str) -> DataFrame:
    return cell_correlation_matrix(stored_cell_variables(spark, base_dir))


def run_grid_risk_score(spark, base_dir: str) -> DataFrame:
    return grid_risk(stored_cell_variables(spark, base_dir))


# Reference SQL (DuckDB dialect): date coverage and location completeness per
# crime category.
CRIME_COVERAGE_SQL = """
SELECT categorie, min(date) AS first_date, max(date) AS last_date, count(*) AS n,
  count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS n_unlocated
FROM crime_reports GROUP BY categorie
"""

# Reference SQL: category counts of located crimes before 2025 against the 5th
# percentile of those counts.
RARE_CRIME_CATEGORIES_SQL = """
WITH c AS (
  SELECT categorie, count(*) AS n FROM crime_reports
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND year(date) < 2025 GROUP BY categorie
), t AS (SELECT quantile_cont(n, 0.05) AS threshold FROM c)
SELECT categorie, n, threshold, n < threshold AS rare FROM c, t
"""
