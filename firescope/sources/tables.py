"""Declared schemas and readers for the raw input tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reading with a
declared schema fixes the column types regardless of how a file was written
and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)            # rings; ring 0 is the shell
MULTIPOLYGON = T.ArrayType(POLYGON)    # polygons -> rings -> vertices


SCHEMAS: dict[str, T.StructType] = {
    "incident_exports": T.StructType([
        T.StructField("incident_nbr", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("creation_date_time", T.StringType()),
        T.StructField("incident_type_desc", T.StringType()),
        T.StructField("description_groupe", T.StringType()),
        T.StructField("caserne", T.IntegerType()),
        T.StructField("nom_ville", T.StringType()),
        T.StructField("nom_arrond", T.StringType()),
        T.StructField("division", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("nombre_unites", T.DoubleType()),
        T.StructField("mtm8_x", T.DoubleType()),
        T.StructField("mtm8_y", T.DoubleType()),
    ]),
    "crime_reports": T.StructType([
        T.StructField("categorie", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quart", T.StringType()),
        T.StructField("pdq", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]),
    "hydrant_records": T.StructType([
        T.StructField("id_bi", T.LongType()),
        T.StructField("id_point", T.LongType()),
        T.StructField("adresse", T.StringType()),
        T.StructField("coordonnee_spatiale_x", T.DoubleType()),
        T.StructField("coordonnee_spatiale_y", T.DoubleType()),
        T.StructField("elevation_terrain", T.DoubleType()),
        T.StructField("juridiction", T.StringType()),
        T.StructField("precision_date_install", T.StringType()),
        T.StructField("proprietaire", T.StringType()),
        T.StructField("provenance_donnee", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("statut_actif", T.StringType()),
        T.StructField("date_installation", T.StringType()),
        T.StructField("date_abandon", T.StringType()),
        T.StructField("abandonne_r", T.StringType()),
        T.StructField("coordonnee_spatiale_x_r_m", T.DoubleType()),
        T.StructField("coordonnee_spatiale_y_r_m", T.DoubleType()),
        T.StructField("elevation_terrain_r_m", T.DoubleType()),
    ]),
    "property_units": T.StructType([
        T.StructField("id_uev", T.StringType()),
        T.StructField("civique_de", T.StringType()),
        T.StructField("civique_fi", T.StringType()),
        T.StructField("nom_rue", T.StringType()),
        T.StructField("suite_debu", T.StringType()),
        T.StructField("etage_hors", T.IntegerType()),
        T.StructField("nombre_log", T.IntegerType()),
        T.StructField("annee_cons", T.IntegerType()),
        T.StructField("code_utili", T.StringType()),
        T.StructField("lettre_deb", T.StringType()),
        T.StructField("lettre_fin", T.StringType()),
        T.StructField("libelle_ut", T.StringType()),
        T.StructField("categorie_", T.StringType()),
        T.StructField("matricule8", T.StringType()),
        T.StructField("superficie", T.IntegerType()),
        T.StructField("superfic_1", T.FloatType()),
        T.StructField("no_arrond_", T.StringType()),
        T.StructField("municipali", T.StringType()),
        T.StructField("geometry", POLYGON),
    ]),
    "weather_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "station_territories": T.StructType([
        T.StructField("objectid", T.LongType()),
        T.StructField("no_cas_adm", T.IntegerType()),
        T.StructField("nom_cas_ad", T.StringType()),
        T.StructField("geometry", MULTIPOLYGON),
    ]),
    "fire_stations": T.StructType([
        T.StructField("caserne", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("date_debut", T.StringType()),
    ]),
    "grid_features": T.StructType([
        T.StructField("feature_pos", T.LongType()),
        T.StructField("feature", T.StringType()),
    ]),
    "use_codes": T.StructType([
        T.StructField("use_code", T.IntegerType()),
        T.StructField("use_description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]),
    "municipal_limits": T.StructType([
        T.StructField("nom", T.StringType()),
        T.StructField("codemamh", T.StringType()),
    ]),
    "census_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.BinaryType()),
    ]),
    "gazetteer": T.StructType([
        T.StructField("place_name", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("match_rank", T.IntegerType()),
    ]),
}


def table_location(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(base_dir, name))
