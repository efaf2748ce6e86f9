"""Property assessment units: cleaning, building-stock profiles per station
territory, and distances to the nearest station."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.functions.geo import lonlat_to_mtm8
from firescope.functions.text import lower_strings, strip_brackets
from firescope.operators.geometry import point_segment_distance, reproject_rings, with_centroid
from firescope.operators.spatial_join import point_in_polygon_join
from firescope.operators.stats import describe
from firescope.plans.stages import raw, stage
from firescope.session import durable, shared_root
from firescope.operators.scalars import with_scalars

AS_OF_YEAR = 2025
VALID_YEARS = (1678, 2262)
RENAMES = {"id_uev": "uev_id", "civique_de": "cvc_start", "no_arrond_": "dist_id",
           "etage_hors": "flrs_agnd", "nombre_log": "nbr_units", "annee_cons": "cons_year",
           "superfic_1": "bld_area"}
# Age bands (lower bound inclusive) and their labels.
AGE_BANDS = [(0, "<20"), (20, "20-50"), (50, "50-100"), (100, "100-150"), (150, "150-200"),
             (200, "200-250"), (250, "250-300"), (300, ">300")]
COARSE_AGE_BANDS = [(0, "<20"), (20, "20-50"), (50, "50-100"), (100, ">100")]
# Municipality codes and names.
MUNICIPALITIES = {50: "Grandville", 2: "Baie-des-Hérons", 3: "Bellerive", 4: "Côte-aux-Pins",
                  5: "Mont-Clair", 6: "Pointe-Verte", 7: "Saint-Ours-du-Lac", 9: "L'Île-Basse"}
UNASSIGNED_DISTRICT = "rem99"
CLEAN_COLUMNS = ["uev_id", "cvc_start", "str_name", "muni_code", "muni_name", "dist_id", "flrs_agnd",
                 "nbr_units", "use_code", "use_des", "use_cat", "cons_year", "bld_age", "age_gr",
                 "bld_area", "geometry"]
STATION_TILE_M = 2000.0


def band(col, bands):
    expr = None
    for i, (lo, label) in enumerate(bands):
        cond = col >= lo
        if i + 1 < len(bands):
            cond = cond & (col < bands[i + 1][0])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _id_number(col):
    return col.try_cast("decimal(38,0)")


def clean_parcels_full(units: DataFrame, use_codes: DataFrame, as_of_year: int = AS_OF_YEAR,
                       valid_years: tuple[int, int] = VALID_YEARS) -> DataFrame:
    """Clean parcels with the published columns plus the raw ``civique_fi``,
    ``uev_num`` and the original MTM8 polygon ``geometry_mtm8``."""
    rows = units.na.drop(subset=["nom_rue", "civique_de", "civique_fi"])
    rows = rows.withColumn("str_name", strip_brackets(F.col("nom_rue")))
    # The smallest id as a number, others last; then the first row by all columns
    # in table order.  Structs compare field by field, nulls first.
    number = _id_number(F.col("id_uev"))
    first = rows.groupBy("civique_fi", "str_name", "municipali").agg(
        F.min(F.struct(number.isNull().alias("__other"), number.alias("__n"), *units.columns)).alias("r")
    ).select("str_name", *[F.col("r")[c].alias(c) for c in units.columns])
    lo, hi = valid_years
    kept = first.where(F.col("annee_cons").between(lo, hi))
    uses = use_codes.groupBy("use_code").agg(
        F.min_by(F.struct("use_description", "category"), F.col("use_description")).alias("u"))
    muni = F.col("municipali").try_cast("double").try_cast("int")
    names = None
    for code, name in MUNICIPALITIES.items():
        names = F.when(muni == code, F.lit(name)) if names is None else names.when(muni == code, F.lit(name))
    out = (kept.withColumnsRenamed(RENAMES)
           .withColumn("bld_age", F.lit(as_of_year) - F.col("cons_year"))
           .withColumn("age_gr", band(F.col("bld_age"), AGE_BANDS))
           .withColumn("muni_code", muni)
           .withColumn("muni_name", names)
           .withColumn("use_code", F.col("code_utili").try_cast("double").try_cast("int"))
           .join(uses, "use_code", "left")
           .withColumn("use_des", F.col("u.use_description"))
           .withColumn("use_cat", F.col("u.category"))
           .withColumn("geometry_mtm8", F.col("geometry"))
           .withColumn("geometry", reproject_rings(F.col("geometry")))
           .withColumn("uev_num", _id_number(F.col("uev_id"))))
    out = out.select(*CLEAN_COLUMNS, "civique_fi", "uev_num", "geometry_mtm8")
    return lower_strings(out, keep=("civique_fi",))


def clean_parcels(units: DataFrame, use_codes: DataFrame) -> DataFrame:
    return clean_parcels_full(units, use_codes).select(*CLEAN_COLUMNS)


def territory_buildings(full: DataFrame, territories: DataFrame, limits: DataFrame) -> DataFrame:
    """Per territory: parcel count, mean floors, dwellings, age and area, and
    the first non-null territory name, district and municipality in id order;
    an unassigned district is repaired from the municipal limits."""
    pts = with_centroid(full, "geometry_mtm8", "__c").where(F.col("__c").isNotNull()) \
        .withColumn("__x", F.col("__c.x")).withColumn("__y", F.col("__c.y"))
    located = point_in_polygon_join(
        pts.select("uev_num", "flrs_agnd", "nbr_units", "bld_age", "bld_area", "dist_id", "muni_name",
                   "__x", "__y"),
        territories, "__x", "__y", ["objectid", "no_cas_adm", "nom_cas_ad"], tile=1000.0,
        tolerance=1e-4, how="inner")

    def first(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("uev_num"))).alias(f"{c}_first")

    prof = located.groupBy("objectid", "no_cas_adm").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.avg("flrs_agnd").alias("flrs_agnd_mean"), F.avg("nbr_units").alias("nbr_units_mean"),
        F.avg("bld_age").alias("bld_age_mean"), F.avg("bld_area").alias("bld_area_mean"),
        first("nom_cas_ad"), first("dist_id"), first("muni_name"))
    codes = (limits.where(F.col("nom").isNotNull())
             .groupBy(F.lower("nom").alias("__nom")).agg(F.max("codemamh").alias("__code")))
    fixed = prof.join(codes, prof["muni_name_first"] == codes["__nom"], "left")
    return fixed.select(
        "objectid", "no_cas_adm", "n_parcels", "flrs_agnd_mean", "nbr_units_mean", "bld_age_mean",
        "bld_area_mean", "nom_cas_ad_first",
        F.when(F.col("dist_id_first") == UNASSIGNED_DISTRICT, F.col("__code"))
        .otherwise(F.col("dist_id_first")).alias("dist_id_first"),
        "muni_name_first")


def age_band_counts(parcels: DataFrame) -> DataFrame:
    banded = parcels.select(band(F.col("bld_age"), COARSE_AGE_BANDS).alias("age_band")) \
        .where(F.col("age_band").isNotNull())
    counts = banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("n"))
    frame = parcels.sparkSession.createDataFrame([(label,) for _, label in COARSE_AGE_BANDS], "age_band string")
    out = frame.join(counts, "age_band", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = out.agg(F.sum("n").alias("__t"))
    return with_scalars(out, total).select(
        "age_band", "n", F.when(F.col("__t") > 0, F.col("n") / F.col("__t")).otherwise(F.lit(0.0)).alias("share"))


def use_counts(parcels: DataFrame) -> DataFrame:
    pairs = parcels.groupBy("use_cat", "use_des").agg(F.count(F.lit(1)).alias("n"))
    cats = parcels.groupBy("use_cat").agg(F.count(F.lit(1)).alias("cat_n"))
    return pairs.join(cats, pairs["use_cat"].eqNullSafe(cats["use_cat"])).select(
        pairs["use_cat"], "use_des", "n", "cat_n")


def floor_summary(parcels: DataFrame) -> DataFrame:
    return describe(parcels, ["flrs_agnd", "nbr_units", "bld_age", "bld_area"])


def age_outliers(parcels: DataFrame) -> DataFrame:
    q = parcels.agg(F.percentile("bld_age", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    q = q.select((F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("low"),
                 (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("high"))
    return (with_scalars(parcels.select("uev_id", "bld_age"), q)
            .where((F.col("bld_age") < F.col("low")) | (F.col("bld_age") > F.col("high"))))


def null_overlap(units: DataFrame) -> DataFrame:
    """For each ordered pair of columns, rows where both are null.  Each row
    emits the pairs among its own null columns (few per row), counted with
    partial aggregation; pairs that never occur are listed with 0."""
    cols = units.columns
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(i)) for i, c in enumerate(cols)]),
                     lambda x: x.isNotNull())
    pairs = F.flatten(F.transform(nulls, lambda a: F.transform(nulls, lambda b: F.struct(
        a.alias("a"), b.alias("b")))))
    counts = (units.select(F.explode(pairs).alias("p"))
              .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
              .agg(F.count(F.lit(1)).alias("both_null")))
    names = F.array(*[F.lit(c) for c in cols])
    frame = units.sparkSession.range(len(cols)).select(
        F.col("id").cast("int").alias("a"), F.explode(F.sequence(F.lit(0), F.lit(len(cols) - 1))).alias("b"))
    out = frame.join(counts, ["a", "b"], "left")
    return out.select(F.element_at(names, F.col("a") + 1).alias("col_a"),
                      F.element_at(names, F.col("b") + 1).alias("col_b"),
                      F.coalesce("both_null", F.lit(0)).cast("long").alias("both_null"))


def centroids(units: DataFrame) -> DataFrame:
    """Area and centroid of every different polygon of an id."""
    one = with_centroid(units.select("id_uev", "geometry").distinct(), "geometry", "c", area_out="area_m2")
    return one.select("id_uev", "area_m2",
                      F.when(F.col("area_m2") > 0, F.col("c.x")).alias("centroid_x"),
                      F.when(F.col("area_m2") > 0, F.col("c.y")).alias("centroid_y"))


def address_keys(full: DataFrame) -> DataFrame:
    addr = F.concat(F.col("civique_fi"), F.lit(" "), F.col("str_name"), F.lit(", "),
                    F.col("muni_name"), F.lit(", QC, Canada"))
    return full.select("uev_id", addr.alias("address"))


def _ring_edges_min_distance(rings, px, py):
    p = F.struct(px.alias("x"), py.alias("y"))
    per_ring = F.transform(rings, lambda r: F.array_min(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(r) - 1, F.lit(0))),
        lambda i: point_segment_distance(p, F.get(r, i), F.get(r, F.pmod(i + 1, F.size(r)))))))
    return F.array_min(per_ring)


def station_distance(full: DataFrame, stations: DataFrame, tile: float = STATION_TILE_M,
                     max_levels: int = 16) -> DataFrame:
    """Least planar distance (metres) from each parcel polygon to any station,
    one row per row of ``full``; null if there is no station or no polygon.

    Exact and without a cross join.  Stations are keyed by square tiles at
    levels of side ``tile * 4**k``.  An upper bound U comes from the first
    level whose 3x3 block around the polygon's first vertex holds a station;
    then only stations in that level's tiles within U of the polygon's
    bounding box are measured exactly (0 inside or on the polygon, else to the
    edges).  U is at most about three tiles of its level, so each parcel looks
    at a bounded number of tiles however far the stations are."""
    shared_root(full.sparkSession)
    sx, sy = lonlat_to_mtm8(F.col("longitude"), F.col("latitude"))
    st = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
          .select(sx.alias("sx"), sy.alias("sy")))
    sizes = [tile * 4 ** k for k in range(max_levels)]
    size_of = F.element_at(F.array(*[F.lit(v) for v in sizes]), F.col("k") + 1)
    st_levels = (st.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(max_levels - 1))))
                 .withColumn("ti", F.floor(F.col("sx") / size_of))
                 .withColumn("tj", F.floor(F.col("sy") / size_of)))
    # Parcels can share an id; rows equal in id and polygon have equal distances.
    keyed = full.select("uev_id", F.col("geometry_mtm8").alias("g")).withColumn("parcel", F.xxhash64("uev_id", "g"))
    parcels = keyed.dropDuplicates(["parcel"])
    pts = F.flatten(F.col("g"))
    parcels = parcels.select(
        "parcel", "g",
        F.get(pts, 0)["x"].alias("vx"), F.get(pts, 0)["y"].alias("vy"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("bx0"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("by0"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("bx1"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("by1"))
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    bounds = []
    open_p = parcels.select("parcel", "vx", "vy")
    for k, size in enumerate(sizes):
        probe = (open_p.withColumn("di", F.explode(offsets)).withColumn("dj", F.explode(offsets))
                 .withColumn("k", F.lit(k))
                 .withColumn("ti", F.floor(F.col("vx") / size) + F.col("di"))
                 .withColumn("tj", F.floor(F.col("vy") / size) + F.col("dj")))
        best = (probe.join(st_levels, ["k", "ti", "tj"])
                .groupBy("parcel", "k").agg(F.min(F.sqrt((F.col("vx") - F.col("sx")) ** 2
                                                         + (F.col("vy") - F.col("sy")) ** 2)).alias("u")))
        best = durable(best)
        bounds.append(best)
        open_p = open_p.join(best, "parcel", "left_anti").persist()
        if open_p.isEmpty():
            break
    upper = bounds[0]
    for more in bounds[1:]:
        upper = upper.unionByName(more)
    # Exact distance over the stations in that level's tiles within U.
    cand = (parcels.join(upper, "parcel")
            .withColumn("__s", size_of)
            .withColumn("ti", F.explode(F.sequence(F.floor((F.col("bx0") - F.col("u")) / F.col("__s")),
                                                   F.floor((F.col("bx1") + F.col("u")) / F.col("__s")))))
            .withColumn("tj", F.explode(F.sequence(F.floor((F.col("by0") - F.col("u")) / F.col("__s")),
                                                   F.floor((F.col("by1") + F.col("u")) / F.col("__s")))))
            .join(st_levels, ["k", "ti", "tj"]))
    edge_d = _ring_edges_min_distance(F.col("g"), F.col("sx"), F.col("sy"))
    measured = cand.withColumn("__edge", edge_d)
    contains = _contains_point(F.col("g"), F.col("sx"), F.col("sy"))
    dist = F.when(contains, F.lit(0.0)).otherwise(F.col("__edge"))
    least = measured.groupBy("parcel").agg(F.min(dist).alias("distance_m"))
    return keyed.select("uev_id", "parcel").join(least, "parcel", "left").select("uev_id", "distance_m")


def _contains_point(rings, px, py):
    """Even-odd containment of (px, py) in a polygon with holes, boundary
    included (a point on an edge has edge distance 0 anyway)."""
    def crossings(r):
        n = F.size(r)
        return F.aggregate(
            F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), F.lit(0),
            lambda acc, i: acc + F.when(
                ((F.get(r, i)["y"] > py) != (F.get(r, F.pmod(i + 1, n))["y"] > py))
                & (px < F.get(r, i)["x"] + (py - F.get(r, i)["y"])
                   * (F.get(r, F.pmod(i + 1, n))["x"] - F.get(r, i)["x"])
                   / (F.get(r, F.pmod(i + 1, n))["y"] - F.get(r, i)["y"])), F.lit(1)).otherwise(F.lit(0)))
    odd = F.transform(rings, lambda r: crossings(r) % 2 == 1)
    holes = F.slice(odd, 2, F.greatest(F.size(odd), F.lit(1)))
    return F.get(odd, 0) & ~F.exists(holes, lambda h: h)


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def stored_full(spark, base_dir: str) -> DataFrame:
    return stage(spark, "clean_parcels_full", base_dir, lambda: clean_parcels_full(
        raw(spark, base_dir, "property_units"), raw(spark, base_dir, "use_codes")))


def run_clean_parcels(spark, base_dir: str) -> DataFrame:
    return stored_full(spark, base_dir).select(*CLEAN_COLUMNS)


def run_territory_buildings(spark, base_dir: str) -> DataFrame:
    """The profile of each territory, stored as a layer with its MTM8 geometry."""
    territories = raw(spark, base_dir, "station_territories")
    layer = stage(spark, "territory_buildings", base_dir, lambda: territory_buildings(
        stored_full(spark, base_dir), territories, raw(spark, base_dir, "municipal_limits")
    ).join(territories.select("objectid", "geometry"), "objectid"))
    return layer.drop("geometry")


def run_parcel_age_band_counts(spark, base_dir: str) -> DataFrame:
    return age_band_counts(run_clean_parcels(spark, base_dir))


def run_parcel_use_counts(spark, base_dir: str) -> DataFrame:
    return use_counts(run_clean_parcels(spark, base_dir))


def run_parcel_floor_summary(spark, base_dir: str) -> DataFrame:
    return floor_summary(run_clean_parcels(spark, base_dir))


def run_parcel_age_outliers(spark, base_dir: str) -> DataFrame:
    return age_outliers(run_clean_parcels(spark, base_dir))


def run_parcel_station_distance(spark, base_dir: str) -> DataFrame:
    return station_distance(stored_full(spark, base_dir), raw(spark, base_dir, "fire_stations"))


def run_parcel_null_overlap(spark, base_dir: str) -> DataFrame:
    return null_overlap(raw(spark, base_dir, "property_units"))


def run_parcel_centroids(spark, base_dir: str) -> DataFrame:
    return centroids(raw(spark, base_dir, "property_units"))


def run_parcel_address_keys(spark, base_dir: str) -> DataFrame:
    return address_keys(stored_full(spark, base_dir))
