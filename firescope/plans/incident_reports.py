"""Reports over clean incidents and the incident-to-territory fact table.

The fact table locates every clean fire in the territory polygons that contain
it (a point on a shared border belongs to each) and is stored once, partitioned
by year, so the map, severity and frequency reports read it instead of
repeating the spatial join; filters on year prune partitions.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from firescope.functions.dates import month_name
from firescope.functions.geo import lonlat_to_mtm8, mtm8_to_lonlat
from firescope.operators.spatial_join import point_in_polygon_join
from firescope.operators.stats import box_summary, contingency_test, describe, gaussian_kde, histogram
from firescope.plans.incidents import CLEAN_COLUMNS, stored_clean_incidents
from firescope.plans.risk import station_month_panel
from firescope.plans.stages import raw, stage
from firescope.session import store

TERRITORY_ATTRS = ["objectid", "no_cas_adm", "nom_cas_ad"]
TILE_METRES = 1000.0
# Points closer than this to a territory edge (metres) count as on it.
EDGE_TOLERANCE_M = 1e-4
# Rows of places that one task of the fire map sums up.
PLACES_IN_TASK = 100_000
SEVERITY_BIN_WIDTH = 14.9
# Fire categories in the order that reports list them.
CATEGORY_ORDER = ["Other fires", "Building fire"]


def with_mtm8(points: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    x, y = lonlat_to_mtm8(F.col(lon), F.col(lat))
    return points.withColumn("__x", x).withColumn("__y", y)


def locate_in_territories(points: DataFrame, territories: DataFrame, how: str = "left",
                          lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Each point (degrees) with every territory containing it, boundary
    included; the point's columns plus objectid, no_cas_adm, nom_cas_ad."""
    projected = with_mtm8(points, lon, lat)
    joined = point_in_polygon_join(projected, territories, "__x", "__y", TERRITORY_ATTRS,
                                   tile=TILE_METRES, tolerance=EDGE_TOLERANCE_M, how=how)
    return joined.drop("__x", "__y")


def incidents_in_territories(clean: DataFrame, territories: DataFrame) -> DataFrame:
    located = locate_in_territories(clean.select("incident_nbr", "creation_date", "caserne",
                                                 "longitude", "latitude"), territories)
    return located.select("incident_nbr", "creation_date", "caserne", *TERRITORY_ATTRS)


def fact_rows(clean: DataFrame, territories: DataFrame) -> DataFrame:
    located = locate_in_territories(clean, territories)
    return located.select("incident_nbr", "creation_date",
                          F.year("creation_date").alias("year"),
                          *[c for c in CLEAN_COLUMNS if c not in ("incident_nbr", "creation_date")],
                          *TERRITORY_ATTRS)


def _ranked(df: DataFrame, measure: str) -> DataFrame:
    """Rank territories by a measure, highest first, ties by number.  The input
    has one row per territory number, so the single-partition window is
    small."""
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc(measure), F.asc("no_cas_adm"))))


def median_severity_by_territory(fact: DataFrame) -> DataFrame:
    agg = (fact.where(F.col("objectid").isNotNull()).groupBy("no_cas_adm")
           .agg(F.count(F.lit(1)).alias("n"), F.median("nombre_unites").alias("median_units")))
    return _ranked(agg, "median_units").select("no_cas_adm", "n", "median_units", "rank")


def approx_median_severity_by_territory(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median units per territory from a quantile sketch: the returned value's
    rank is within n / accuracy of the middle."""
    return (fact.where(F.col("objectid").isNotNull()).groupBy("no_cas_adm")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("nombre_unites", 0.5, accuracy).alias("approx_median")))


def fires_per_year_by_territory(fact: DataFrame) -> DataFrame:
    agg = (fact.where(F.col("objectid").isNotNull()).groupBy("no_cas_adm")
           .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("year").alias("years"))
           .withColumn("mean_per_year", F.col("n") / F.col("years")))
    return _ranked(agg, "mean_per_year").select("no_cas_adm", "n", "years", "mean_per_year", "rank")


def _sole_value(col: str):
    """The group's only value (null counting as a value), else '*'."""
    v = F.col(col).cast("string")
    n_null = F.count_if(v.isNull())
    n_val = F.count(v)
    single = (n_val == 0) | ((n_null == 0) & (F.min(v) == F.max(v)))
    return F.when(single, F.min(v)).otherwise(F.lit("*")).alias(col)


def incident_location_points(fact: DataFrame) -> DataFrame:
    """One row per incident coordinate with minimum units of at least 1."""
    return (fact.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("n"), F.min("nombre_unites").alias("__min_units"),
                 _sole_value("caserne"), _sole_value("nom_arrond"),
                 _sole_value("desc_group_english"), _sole_value("no_cas_adm"))
            .where(F.col("__min_units") >= 1)
            .select("latitude", "longitude", "n", "caserne", "nom_arrond",
                    "desc_group_english", "no_cas_adm"))


def severity_box_by_year(clean: DataFrame) -> DataFrame:
    dated = clean.withColumn("year", F.year("creation_date"))
    per_year = box_summary(dated, "nombre_unites", ["year"])
    overall = box_summary(dated, "nombre_unites", []).select(
        F.lit(None).cast("int").alias("year"), "*")
    return per_year.unionByName(overall)


def fires_per_year_by_month(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("desc_group_english", F.month("creation_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct(F.year("creation_date")).alias("years"))
            .withColumn("mean_per_year", F.col("n") / F.col("years")))


def _choices() -> list[list[str]]:
    """Every choice of report filters that are set."""
    return [[c for c, taken in zip(("year", "month", "desc_group_english"), mask) if taken]
            for mask in product((False, True), repeat=3)]


def fire_map_slices(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """The marks of the fire map for every choice of year, month, category and
    territory, each one member or null for all: one row for each place with a fire in
    the slice, if all of them took at least one unit.

    An attribute is the value that all fires of the mark share, or '*'.  A fire counts
    once per territory number that contains it, and once under all.  Fires of one
    place, month and category are summed up before the choices multiply them."""
    shared = {"caserne": "caserne", "division": "division", "nom_ville": "nom_ville", "nom_arrond": "nom_arrond",
              "desc_group_english": "shared_category"}
    fields = ["incident_nbr", "creation_date", "latitude", "longitude", "nombre_unites", *shared]
    inside = fact.where(F.col("no_cas_adm").isNotNull()).select("no_cas_adm", *fields).distinct()
    fires = inside.unionByName(clean.select(F.lit(None).cast("int").alias("no_cas_adm"), *fields))
    place = ["latitude", "longitude", "no_cas_adm"]
    text = {c: F.col(c).cast("string") for c in shared}
    summed = fires.groupBy(*place, F.year("creation_date").alias("year"), F.month("creation_date").alias("month"),
                           "desc_group_english").agg(
        F.count(F.lit(1)).alias("n"), F.min("nombre_unites").alias("min_units"), F.max("nombre_unites").alias("max_units"),
        *[measure(text[c]).alias(f"{name}_{out}") for c, out in shared.items() for name, measure in (("least", F.min), ("most", F.max))])
    # Dealt by place, which every choice keeps, into as many parts as the rows need: a task
    # sorts one part for one choice, so its memory does not grow with the table.
    summed = store(summed, summed.sparkSession, "fire_map_places", uuid.uuid4().hex)
    summed = summed.repartition(max(8, summed.count() // PLACES_IN_TASK), *place)
    when = ["year", "month", "desc_group_english"]
    measures = [F.sum("n").alias("n"), F.min("min_units").alias("min_units"), F.max("max_units").alias("max_units"), *[
        F.when(F.min(f"least_{out}") == F.max(f"most_{out}"), F.min(f"least_{out}")).otherwise("*").alias(f"the_{out}")
        for out in shared.values()]]
    marks = reduce(DataFrame.unionByName, [
        summed.groupBy(*place, *chosen).agg(*measures).withColumns(
            {c: F.lit(None).cast(summed.schema[c].dataType) for c in when if c not in chosen})
        for chosen in _choices()])
    return marks.where("min_units >= 1").select(
        "year", "month", F.col("desc_group_english").alias("category"), F.col("no_cas_adm").alias("territory"),
        "latitude", "longitude", "n", "min_units", "max_units", *[F.col(f"the_{out}").alias(out) for out in shared.values()])


def fire_report_slices(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Fires, yearly mean and median units for every choice of year, month,
    category and territory, each one member or null for all: any filter of the
    reports is one row.

    A fire counts once per territory number that contains it, and once under all.
    Equal fires are counted before the choices multiply them."""
    when = [F.year("creation_date").alias("year"), F.month("creation_date").alias("month")]
    fields = ["desc_group_english", "nombre_unites"]
    inside = (fact.where(F.col("no_cas_adm").isNotNull()).select("incident_nbr", "creation_date", "no_cas_adm", *fields)
              .distinct().select("no_cas_adm", *when, *fields))
    fires = inside.unionByName(clean.select(F.lit(None).cast("int").alias("no_cas_adm"), *when, *fields))
    counted = fires.groupBy("no_cas_adm", "year", "month", *fields).agg(F.count(F.lit(1)).alias("fires"))
    slices = counted.groupingSets(
        [["no_cas_adm", *chosen] for chosen in _choices()], "no_cas_adm", "year", "month", "desc_group_english"
    ).agg(F.sum("fires").alias("n"), F.count_distinct(F.col("year") + 0).alias("years"),
          F.percentile("nombre_unites", F.lit(0.5), F.col("fires")).alias("median_units"))
    order = F.coalesce(F.array_position(F.array(*map(F.lit, CATEGORY_ORDER)), F.col("desc_group_english")), F.lit(0))
    return slices.select(
        "year", "month", "desc_group_english", "no_cas_adm", order.cast("int").alias("category_order"), "n", "years",
        (F.col("n") / F.col("years")).alias("mean_per_year"), "median_units"
    ).orderBy(*[F.asc_nulls_first(c) for c in ("no_cas_adm", "year", "month", "category_order")])


def station_severity_test(clean: DataFrame, high_above: int = 4) -> DataFrame:
    """Do some stations face more severe fires than chance explains?  Chi-square
    test of station against severity, high where more than ``high_above`` units went."""
    severity = F.when(F.col("nombre_unites") > high_above, "high").otherwise("low")
    return contingency_test(clean.select("caserne", severity.alias("severity")), "caserne", "severity")


def units_fixed_bins(clean: DataFrame, width: float = SEVERITY_BIN_WIDTH) -> DataFrame:
    b = F.floor(F.col("nombre_unites") / F.lit(width)).cast("int")
    return (clean.groupBy("desc_group_english", b.alias("bin_index"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("desc_group_english", "bin_index",
                    (F.col("bin_index") * F.lit(width)).alias("bin_start"), "n"))


def approx_distinct_locations(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct (latitude, longitude) per year from a HyperLogLog sketch."""
    return (clean.groupBy(F.year("creation_date").alias("year"))
            .agg(F.approx_count_distinct(F.struct("latitude", "longitude"), rsd)
                 .cast("double").alias("approx_locations"),
                 F.count(F.lit(1)).alias("exact_rows")))


def yearly_fire_trend(clean: DataFrame) -> DataFrame:
    counts = (clean.groupBy("desc_group_english", F.year("creation_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("fire_count")))
    fit = counts.groupBy("desc_group_english").agg(
        F.count(F.lit(1)).alias("__years"),
        F.regr_slope("fire_count", "year").alias("slope"),
        F.regr_intercept("fire_count", "year").alias("intercept"))
    fit = fit.select("desc_group_english",
                     F.when(F.col("__years") >= 2, F.col("slope")).alias("slope"),
                     F.when(F.col("__years") >= 2, F.col("intercept")).alias("intercept"))
    return (counts.join(fit, "desc_group_english")
            .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("year"))
            .select("desc_group_english", "year", "fire_count", "slope", "intercept", "fitted"))


def monthly_fire_profile(clean: DataFrame) -> DataFrame:
    monthly = (clean.groupBy("desc_group_english", F.year("creation_date").alias("year"),
                             F.month("creation_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("cnt"), F.median("nombre_unites").alias("med")))
    return (monthly.groupBy("desc_group_english", "month")
            .agg(F.median("cnt").alias("median_monthly_count"),
                 F.median("med").alias("median_monthly_units"))
            .select("desc_group_english", "month", month_name(F.col("month")).alias("month_name"),
                    "median_monthly_count", "median_monthly_units"))


def station_month_describe(clean: DataFrame) -> DataFrame:
    return describe(station_month_panel(clean), ["fire_count", "median_nombre_unites"])


def severity_histogram(clean: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(station_month_panel(clean), "median_nombre_unites", [], bins)


def severity_kde(clean: DataFrame, points: int = 200) -> DataFrame:
    return gaussian_kde(station_month_panel(clean), "median_nombre_unites", points)


def density_surface(clean: DataFrame, cell: float = 250.0, bandwidth: float = 750.0) -> DataFrame:
    """Hot-spot intensity on a square grid in MTM8 metres: each fire spreads a
    quartic kernel of the given bandwidth over the cells whose centres lie
    within it; intensity is fires per km² at the cell centre.  Fires at one
    spot are first collapsed into a weight, so a hot spot costs one row."""
    pts = with_mtm8(clean.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()))
    spots = pts.groupBy("__x", "__y").agg(F.count(F.lit(1)).alias("w"))
    reach = int(math.ceil(bandwidth / cell))
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    c = F.lit(cell)
    spread = (spots
              .withColumn("di", F.explode(offsets)).withColumn("dj", F.explode(offsets))
              .withColumn("ci", F.floor(F.col("__x") / c).cast("long") + F.col("di"))
              .withColumn("cj", F.floor(F.col("__y") / c).cast("long") + F.col("dj")))
    cx, cy = (F.col("ci") + 0.5) * c, (F.col("cj") + 0.5) * c
    d2 = (cx - F.col("__x")) ** 2 + (cy - F.col("__y")) ** 2
    h2 = bandwidth * bandwidth
    kernel = F.when(d2 < h2, F.lit(3.0 / (math.pi * h2)) * (1 - d2 / h2) ** 2)
    surface = (spread.withColumn("k", F.col("w") * kernel).where(F.col("k").isNotNull())
               .groupBy("ci", "cj").agg(F.sum("k").alias("k")))
    lon, lat = mtm8_to_lonlat((F.col("ci") + 0.5) * c, (F.col("cj") + 0.5) * c)
    return surface.select(F.col("ci").alias("cell_i"), F.col("cj").alias("cell_j"),
                          ((F.col("ci") + 0.5) * c).alias("x"), ((F.col("cj") + 0.5) * c).alias("y"),
                          lon.alias("longitude"), lat.alias("latitude"),
                          (F.col("k") * 1e6).alias("intensity_per_sq_km"))


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def stored_fact(spark, base_dir: str) -> DataFrame:
    """The incident-to-territory fact table, written partitioned by year and
    read back."""
    return stage(spark, "incident_fact", base_dir, lambda: fact_rows(
        stored_clean_incidents(spark, base_dir), raw(spark, base_dir, "station_territories")),
        partition_by=["year"])


def run_incidents_in_territories(spark, base_dir: str) -> DataFrame:
    return stored_fact(spark, base_dir).select("incident_nbr", "creation_date", "caserne",
                                               *TERRITORY_ATTRS)


def run_incident_fact_store(spark, base_dir: str) -> DataFrame:
    return stored_fact(spark, base_dir)


def run_median_severity_by_territory(spark, base_dir: str) -> DataFrame:
    return median_severity_by_territory(stored_fact(spark, base_dir))


def run_approx_median_severity_by_territory(spark, base_dir: str) -> DataFrame:
    return approx_median_severity_by_territory(stored_fact(spark, base_dir))


def run_fires_per_year_by_territory(spark, base_dir: str) -> DataFrame:
    return fires_per_year_by_territory(stored_fact(spark, base_dir))


def run_incident_location_points(spark, base_dir: str) -> DataFrame:
    return incident_location_points(stored_fact(spark, base_dir))


def _clean(spark, base_dir):
    return stored_clean_incidents(spark, base_dir)


def run_severity_box_by_year(spark, base_dir: str) -> DataFrame:
    return severity_box_by_year(_clean(spark, base_dir))


def run_fires_per_year_by_month(spark, base_dir: str) -> DataFrame:
    return fires_per_year_by_month(_clean(spark, base_dir))


def run_units_fixed_bins(spark, base_dir: str) -> DataFrame:
    return units_fixed_bins(_clean(spark, base_dir))


def run_approx_distinct_locations(spark, base_dir: str) -> DataFrame:
    return approx_distinct_locations(_clean(spark, base_dir))


def run_yearly_fire_trend(spark, base_dir: str) -> DataFrame:
    return yearly_fire_trend(_clean(spark, base_dir))


def run_monthly_fire_profile(spark, base_dir: str) -> DataFrame:
    return monthly_fire_profile(_clean(spark, base_dir))


def run_station_month_describe(spark, base_dir: str) -> DataFrame:
    return station_month_describe(_clean(spark, base_dir))


def run_severity_histogram(spark, base_dir: str) -> DataFrame:
    return severity_histogram(_clean(spark, base_dir))


def run_severity_kde(spark, base_dir: str) -> DataFrame:
    return severity_kde(_clean(spark, base_dir))


def run_incident_density_surface(spark, base_dir: str) -> DataFrame:
    return density_surface(_clean(spark, base_dir))


def run_fire_map_slices(spark, base_dir: str) -> DataFrame:
    return fire_map_slices(stored_clean_incidents(spark, base_dir), stored_fact(spark, base_dir))


def run_fire_report_slices(spark, base_dir: str) -> DataFrame:
    return fire_report_slices(stored_clean_incidents(spark, base_dir), stored_fact(spark, base_dir))


def run_station_severity_test(spark, base_dir: str) -> DataFrame:
    return station_severity_test(stored_clean_incidents(spark, base_dir))
