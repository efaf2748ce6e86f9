"""Census population and housing tables, geocoded from a gazetteer, and
their link to station territories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.plans.incident_reports import locate_in_territories
from firescope.plans.stages import raw, stage
from firescope.sources.census import SUPPRESSED, report_cells, report_table, split_name_type

POPULATION_FILES = {
    "recensement_population.csv": ["population_2021", "population_2016", "population_change_pct"],
    "recensement_menages_revenu.csv": ["households_2021", "households_2016", "households_change_pct",
                                       "income_2020", "income_2015", "income_change_pct"],
}
# Housing reports in order, with the output name of each one's share column.
HOUSING_FILES = [
    ("recensement_logement_1.csv", "single_detached_pct"),
    ("recensement_logement_2.csv", "semi_detached_pct"),
    ("recensement_logement_3.csv", "row_house_pct"),
    ("recensement_logement_4.csv", "duplex_pct"),
    ("recensement_logement_5.csv", "low_rise_pct"),
    ("recensement_logement_6.csv", "high_rise_pct"),
]


def place_key(col):
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def gazetteer_matches(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Best gazetteer entry per (geography, type): lowest rank, then latitude,
    then longitude; n_candidates counts all matching entries."""
    g = gazetteer.select(place_key(F.col("place_name")).alias("__k"), "match_rank", "latitude", "longitude")
    best = g.groupBy("__k").agg(
        F.min(F.struct("match_rank", "latitude", "longitude")).alias("best"),
        F.count(F.lit(1)).alias("n_candidates"))
    keyed = places.withColumn("__k", place_key(F.col("geography")))
    return (keyed.join(best, "__k", "left")
            .select(*places.columns,
                    F.col("best.latitude").alias("latitude"), F.col("best.longitude").alias("longitude"),
                    F.col("best.match_rank").alias("match_rank"),
                    F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates")))


def population(cells: DataFrame, gazetteer: DataFrame) -> DataFrame:
    (f1, n1), (f2, n2) = POPULATION_FILES.items()
    merged = report_table(cells, f1, n1).join(report_table(cells, f2, n2), ["geography", "type"], "left")
    return gazetteer_matches(merged, gazetteer).drop("match_rank", "n_candidates")


def housing(cells: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Share columns: the header ending '(%)' of each housing report."""
    tables = []
    for file_name, out in HOUSING_FILES:
        f = cells.where(F.col("file_name") == file_name)
        pct_pos = f.where(F.col("column_name").endswith("(%)")).select(F.col("pos").alias("__p")).distinct()
        geo = f.where(F.col("pos") == 0).select("line_no", F.col("value").alias("__g"))
        name, kind = split_name_type(F.col("__g"))
        num = F.when(~F.col("value").isin(*SUPPRESSED), F.col("value").try_cast("double"))
        share = (f.join(F.broadcast(pct_pos), F.col("pos") == F.col("__p"))
                 .select("line_no", num.alias(out)))
        t = (geo.select("line_no", name.alias("geography"), kind.alias("type"))
             .where(F.col("geography").isNotNull() & F.col("type").isNotNull())
             .join(share, "line_no", "left").drop("line_no"))
        tables.append(t)
    merged = tables[0]
    for t in tables[1:]:
        merged = merged.join(t, ["geography", "type"], "left")
    merged = merged.na.drop(subset=[out for _, out in HOUSING_FILES])
    return gazetteer_matches(merged, gazetteer).drop("match_rank", "n_candidates")


def with_wkt(df: DataFrame) -> DataFrame:
    return df.withColumn("geometry", F.when(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
        F.format_string("POINT (%s %s)", F.col("longitude").cast("string"), F.col("latitude").cast("string"))))


def places(cells: DataFrame) -> DataFrame:
    geo = cells.where(F.col("pos") == 0).select(F.col("value").alias("__g"))
    name, kind = split_name_type(F.col("__g"))
    return (geo.select(name.alias("geography"), kind.alias("type"))
            .where(F.col("geography").isNotNull() & F.col("type").isNotNull()).distinct())


def infer_types(cells: DataFrame) -> DataFrame:
    """Narrowest type (bigint, double, string), width and count of the
    non-empty values of each report column."""
    v = F.col("value")
    nonempty = cells.where(v.isNotNull() & (v != "") & F.col("column_name").isNotNull())
    is_int = v.rlike(r"^[+-]?\d+$") & v.try_cast("long").isNotNull()
    is_num = v.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$") & v.try_cast("double").isNotNull()
    agg = nonempty.groupBy("file_name", "column_name").agg(
        F.bool_and(is_int).alias("all_int"), F.bool_and(is_num).alias("all_num"),
        F.max(F.length(v)).alias("max_width"), F.count(F.lit(1)).alias("n_values"))
    return agg.select("file_name", "column_name",
                      F.when(F.col("all_int"), "bigint").when(F.col("all_num"), "double")
                      .otherwise("string").alias("inferred_type"),
                      F.col("max_width").cast("int"), "n_values")


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Long table (table_name, column_name, metric, value) of row counts,
    nulls, distinct counts, numeric summaries, category values and point
    validity for each named table."""
    parts = []
    for tname, df in tables.items():
        numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "long", "integer")]
        texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                     F.count_distinct(F.col(c)).alias(f"{c}__distinct")]
        for c in numeric:
            aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                     F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
        if "latitude" in df.columns and "longitude" in df.columns:
            aggs.append(F.count_if(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
                        .alias("__valid_points"))
        stats = df.agg(*aggs)
        rows = [F.struct(F.lit("*").alias("column_name"), F.lit("rows").alias("metric"),
                         F.col("__rows").cast("string").alias("value"))]
        for c in df.columns:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("nulls").alias("metric"),
                                 F.col(f"{c}__nulls").cast("string").alias("value")))
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("distinct").alias("metric"),
                                 F.col(f"{c}__distinct").cast("string").alias("value")))
        for c in numeric:
            for m in ("min", "max", "mean", "std"):
                rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric"),
                                     F.col(f"{c}__{m}").cast("string").alias("value")))
        if "latitude" in df.columns and "longitude" in df.columns:
            rows.append(F.struct(F.lit("geometry").alias("column_name"), F.lit("valid_points").alias("metric"),
                                 F.col("__valid_points").cast("string").alias("value")))
        parts.append(stats.select(F.lit(tname).alias("table_name"), F.inline(F.array(*rows))))
        for c in [t for t in texts if t == "type"]:
            parts.append(df.groupBy(c).count().select(
                F.lit(tname).alias("table_name"), F.lit(c).alias("column_name"),
                F.concat(F.lit("value:"), F.coalesce(F.col(c), F.lit("<null>"))).alias("metric"),
                F.col("count").cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def by_territory(housing_table: DataFrame, stations: DataFrame, territories: DataFrame) -> DataFrame:
    """Housing places inside a territory that has a known station."""
    numbered = stations.where(F.trim("caserne").rlike(r"^[+-]?\d+$")).select(
        "caserne", F.trim("caserne").cast("int").alias("__n"))
    served = territories.join(numbered, territories["no_cas_adm"] == numbered["__n"]).drop("__n")
    located = locate_in_territories(
        housing_table.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
        served.select("objectid", "no_cas_adm", "nom_cas_ad", "geometry").dropDuplicates(["objectid"]),
        how="inner")
    pairs = located.join(served.select("objectid", "caserne"), "objectid")
    return pairs.select("geography", "type", "objectid", "no_cas_adm", "nom_cas_ad", "caserne",
                        "single_detached_pct", "high_rise_pct")


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def _cells(spark, base_dir):
    return stage(spark, "census_cells", base_dir, lambda: report_cells(raw(spark, base_dir, "census_lines")))


def stored_population(spark, base_dir: str) -> DataFrame:
    return stage(spark, "census_population", base_dir, lambda: with_wkt(
        population(_cells(spark, base_dir), raw(spark, base_dir, "gazetteer"))))


def stored_housing(spark, base_dir: str) -> DataFrame:
    return stage(spark, "census_housing", base_dir, lambda: with_wkt(
        housing(_cells(spark, base_dir), raw(spark, base_dir, "gazetteer"))))


def run_census_population(spark, base_dir: str) -> DataFrame:
    return stored_population(spark, base_dir).drop("geometry")


def run_census_housing(spark, base_dir: str) -> DataFrame:
    return stored_housing(spark, base_dir).drop("geometry")


def run_census_by_territory(spark, base_dir: str) -> DataFrame:
    return by_territory(stored_housing(spark, base_dir), raw(spark, base_dir, "fire_stations"),
                        raw(spark, base_dir, "station_territories"))


def run_infer_census_types(spark, base_dir: str) -> DataFrame:
    return infer_types(_cells(spark, base_dir))


def run_geocode_census_places(spark, base_dir: str) -> DataFrame:
    return gazetteer_matches(places(_cells(spark, base_dir)), raw(spark, base_dir, "gazetteer"))


def run_census_quality_report(spark, base_dir: str) -> DataFrame:
    return quality_report({"census_population": stored_population(spark, base_dir),
                           "census_housing": stored_housing(spark, base_dir)})
