"""Incident exports to the clean fire-incident table.

The four dispatch exports overlap in time: the same incident (number and day)
appears in several files, later copies may differ, and an incident number can
recur on another day.  Consolidation keeps, per (incident number, day), the row
from the earliest export and then the lowest line number, decided by a
ranking window over one shuffle on the key.  Rows whose
timestamp does not parse are set aside in a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from firescope.functions.dates import iso_calendar_date
from firescope.sources.csv_files import read_csv
from firescope.sources.tables import SCHEMAS, table_location

# Export files from oldest to newest; earlier files win when copies disagree.
SOURCE_ORDER = [
    "interventions_2005_2014.csv",
    "interventions_2015_2022.csv",
    "interventions_2020_2023.csv",
    "interventions_courant.csv",
]
CUTOFF_YEAR = 2025

# Group codes of the two fire categories and their French labels.
FIRE_GROUP_LABELS = {
    "INCENDIE": "Incendies de bâtiments",
    "AUTREFEU": "Autres incendies",
}
# French fire labels to English.
FIRE_GROUP_ENGLISH = {
    "Incendies de bâtiments": "Building fire",
    "Autres incendies": "Other fires",
}
# Every group code to its French label (audit of all groups).
ALL_GROUP_LABELS = {
    "1-REPOND": "Premier répondant",
    "SANS FEU": "Sans incendie",
    "AUTREFEU": "Autres incendies",
    "INCENDIE": "Incendies de bâtiments",
    "FAU-ALER": "Fausses alertes/annulations",
    "Alarmes-incendies": "Alarmes incendies",
    "New": "Noveau",
}
# French group labels to English (audit of all groups).
ALL_GROUP_ENGLISH = {
    "Premier répondant": "First response",
    "Sans incendie": "No fire",
    "Autres incendies": "Other fires",
    "Incendies de bâtiments": "Building fire",
    "Fausses alertes/annulations": "False alarm/cancellation",
    "Alarmes incendies": "Fire Alarm",
    "Noveau": "New",
}
# Spelling variants of town names and their standard form.
TOWN_ALIASES = {
    "Côte aux Pins": "Côte-aux-Pins",
    "St-Ours-du-Lac": "Saint-Ours-du-Lac",
}
# Spelling variants of borough names and their standard form.
BOROUGH_ALIASES = {
    "St-Rémi": "Saint-Rémi",
    "Bois Franc / Lac Doré": "Bois-Franc / Lac-Doré",
    "Le Havre-Ouest": "Havre-Ouest",
}

CLEAN_COLUMNS = [
    "incident_nbr", "creation_date", "incident_type_desc", "description_groupe",
    "caserne", "nom_ville", "nom_arrond", "division", "latitude", "longitude",
    "nombre_unites", "desc_group_english",
]
AUDIT_COLUMNS = CLEAN_COLUMNS[:-1]
KEY = ["incident_nbr", "creation_date"]
HISTORY_COLUMNS = [*KEY, "source_file", *AUDIT_COLUMNS[2:]]


def replace_whole(col: Column, mapping: dict[str, str]) -> Column:
    """Whole-value replacement; values not listed stay as they are."""
    expr = map_values(col, mapping)
    return col if expr is None else expr.otherwise(col)


def map_values(col: Column, mapping: dict[str, str]) -> Column:
    """Lookup; values not listed become null."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == F.lit(old), F.lit(new)) if expr is None
                else expr.when(col == F.lit(old), F.lit(new)))
    return expr


def source_rank(col: Column, order: list[str]) -> Column:
    """Position of the export in ``order`` (unknown files rank last)."""
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in order]), col),
                      F.lit(len(order) + 1)).cast("int")


def with_creation_date(exports: DataFrame) -> DataFrame:
    return exports.withColumn("creation_date", iso_calendar_date(F.col("creation_date_time")))


def quarantine(exports: DataFrame) -> DataFrame:
    """Export rows whose timestamp is not a valid ISO 8601 date-time."""
    return with_creation_date(exports).where(F.col("creation_date").isNull()).drop("creation_date")


def consolidate(exports: DataFrame, order: list[str] = SOURCE_ORDER) -> DataFrame:
    """One row per (incident_nbr, creation_date): the copy of the earliest
    export, then the lowest line number.  Keeps every raw column plus
    ``source_rank``; no value filter is applied."""
    dated = (with_creation_date(exports)
             .where(F.col("creation_date").isNotNull())
             .withColumn("source_rank", source_rank(F.col("source_file"), order)))
    return keep_first(dated, KEY, ["source_rank", "line_no"])


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per key by ``order`` (which must break every tie).  One
    shuffle on the key, then a per-key ranking inside each partition."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def clean_from_consolidated(kept: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Relabel, drop incomplete rows, keep the fire groups, fix place names and
    keep complete years."""
    groupe = replace_whole(F.col("description_groupe"), FIRE_GROUP_LABELS)
    out = (kept
           .withColumn("description_groupe", groupe)
           .withColumn("desc_group_english", map_values(F.col("description_groupe"), FIRE_GROUP_ENGLISH))
           .select(*CLEAN_COLUMNS)
           .na.drop(how="any")
           .withColumn("nom_ville", replace_whole(F.col("nom_ville"), TOWN_ALIASES))
           .withColumn("nom_arrond", replace_whole(F.col("nom_arrond"), BOROUGH_ALIASES))
           .where(F.col("creation_date") < F.make_date(F.lit(cutoff_year), F.lit(1), F.lit(1))))
    return out.select(*CLEAN_COLUMNS)


def clean_incidents(exports: DataFrame, order: list[str] = SOURCE_ORDER,
                    cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """The clean fire-incident table (one row per incident number and day).  Every
    copy of an incident takes part in choosing the first, but only complete fires
    bring their values along, as no others can stay."""
    fire = replace_whole(F.col("description_groupe"), FIRE_GROUP_LABELS).isin(*FIRE_GROUP_ENGLISH)
    values = AUDIT_COLUMNS[len(KEY):]
    copies = with_creation_date(exports).select(
        *KEY, source_rank(F.col("source_file"), order).alias("source_rank"), "line_no",
        F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in values], fire), F.struct(*values)).alias("fire"))
    first = keep_first(copies, KEY, ["source_rank", "line_no"]).where(F.col("fire").isNotNull())
    return clean_from_consolidated(first.select(*KEY, "fire.*"), cutoff_year)


def group_counts(exports: DataFrame, order: list[str] = SOURCE_ORDER) -> DataFrame:
    """Frequencies of every relabelled incident group with its English label,
    after parsing and deduplication only."""
    return group_counts_of(consolidate(exports, order))


def group_counts_of(kept: DataFrame) -> DataFrame:
    labelled = kept.select(replace_whole(F.col("description_groupe"), ALL_GROUP_LABELS)
                           .alias("description_groupe"))
    return (labelled.groupBy("description_groupe").count()
            .select("description_groupe",
                    map_values(F.col("description_groupe"), ALL_GROUP_ENGLISH).alias("desc_group_english"),
                    F.col("count").alias("n")))


def null_audit(exports: DataFrame, order: list[str] = SOURCE_ORDER) -> DataFrame:
    """Nulls per column of the consolidated incidents, before any filter."""
    return null_audit_of(consolidate(exports, order))


def null_audit_of(consolidated: DataFrame) -> DataFrame:
    kept = consolidated.select(*AUDIT_COLUMNS)
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in AUDIT_COLUMNS])
    counts = kept.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in AUDIT_COLUMNS],
        F.count_if(any_null == 1).alias("__incomplete"),
        F.count(F.lit(1)).alias("__total"),
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in AUDIT_COLUMNS)
    return counts.selectExpr(
        f"stack({len(AUDIT_COLUMNS)}, {stack}) as (column_name, null_count)",
        "__incomplete as incomplete_rows", "__total as total_rows")


def repair_list(exports: DataFrame, order: list[str] = SOURCE_ORDER) -> DataFrame:
    """Consolidated incidents that cleaning loses to missing fields: the names of
    those fields and the first other copy of the incident that has them all.
    One aggregate per incident decides both, so copies combine before the shuffle."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in AUDIT_COLUMNS])
    copies = with_creation_date(exports).where(F.col("creation_date").isNotNull()).select(
        *KEY, source_rank(F.col("source_file"), order).alias("source_rank"), "line_no", "source_file",
        missing.alias("missing"))
    place = ["source_rank", "line_no", "source_file"]
    best = copies.groupBy(*KEY).agg(
        F.min(F.struct(*place, "missing")).alias("kept"),
        F.min(F.when(F.col("missing") == "", F.struct(*place))).alias("repair"))
    return best.where("kept.missing != ''").select(
        *KEY, "kept.source_file", "kept.line_no", "kept.missing",
        F.col("repair.source_file").alias("repair_file"), F.col("repair.line_no").alias("repair_line_no"))


def read_exports(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """The export files at ``files`` (export name to location) as one table.
    Older exports lack columns, which are null then."""
    schema = SCHEMAS["incident_exports"]
    own = StructType([f for f in schema if f.name != "source_file"])
    parts = [read_csv(spark, path, own).withColumn("source_file", F.lit(name)) for name, path in files.items()]
    return reduce(DataFrame.unionByName, parts).select(*schema.names)


def write_history(exports: DataFrame, out_dir: str, order: list[str] = SOURCE_ORDER,
                  mode: str = "errorifexists") -> DataFrame:
    """Write the history of all calls, one row per incident number and day, under
    ``out_dir`` and return it.  Values stay as the kept export has them.  Rows
    whose timestamp does not parse go to a quarantine table beside it."""
    spark, out = exports.sparkSession, out_dir.rstrip("/")
    quarantine(exports).write.mode(mode).parquet(f"{out}/quarantine")
    consolidate(exports, order).select(*HISTORY_COLUMNS).write.mode(mode).parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def _exports_with_quarantine(spark, base_dir: str) -> DataFrame:
    """The exports of ``base_dir``, with the quarantine of unparsable timestamps written."""
    from firescope.plans.stages import raw, stage
    exports = raw(spark, base_dir, "incident_exports")
    stage(spark, "incident_quarantine", base_dir, lambda: quarantine(exports))
    return exports


def stored_consolidated(spark, base_dir: str) -> DataFrame:
    """Deduplicated exports for ``base_dir`` (written once)."""
    from firescope.plans.stages import stage
    return stage(spark, "consolidated_incidents", base_dir, lambda: consolidate(_exports_with_quarantine(spark, base_dir)))


def stored_clean_incidents(spark, base_dir: str) -> DataFrame:
    """Clean incidents for ``base_dir``, written once and read back."""
    from firescope.plans.stages import stage
    return stage(spark, "clean_incidents", base_dir, lambda: clean_incidents(_exports_with_quarantine(spark, base_dir)))


def run_clean_incidents(spark, base_dir: str) -> DataFrame:
    return stored_clean_incidents(spark, base_dir)


def run_incident_group_counts(spark, base_dir: str) -> DataFrame:
    return group_counts_of(stored_consolidated(spark, base_dir))


def run_incident_null_audit(spark, base_dir: str) -> DataFrame:
    return null_audit_of(stored_consolidated(spark, base_dir))


def run_incident_repair_list(spark, base_dir: str) -> DataFrame:
    from firescope.plans.stages import raw
    return repair_list(raw(spark, base_dir, "incident_exports"))


def run_incident_stream_ingest(spark, base_dir: str) -> DataFrame:
    """Ingest the exports of ``base_dir`` as a file stream into the clean
    table (resuming from its checkpoint), then read the table."""
    from firescope.session import is_folder, table_path
    from firescope.streaming import incident_ingest

    root = table_path(spark, "incident_stream", base_dir)
    # Streams read folders: that of the part files, or the one that holds the single file.
    location = table_location(base_dir, "incident_exports")
    folder, _, name = location.rpartition("/")
    source = (location, "*.parquet") if is_folder(spark, location) else (folder, name)
    query = incident_ingest.start(spark, source[0], f"{root}/table", f"{root}/checkpoint", source[1])
    query.awaitTermination()
    return incident_ingest.clean_table(spark, f"{root}/table")


# Reference SQL (DuckDB dialect, tables as views named after the raw tables)
# stating the clean incident table, used to cross-check the job.
CLEAN_INCIDENTS_SQL = r"""
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(creation_date_time),
      '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?$')
      THEN CAST(try_strptime(substr(trim(creation_date_time), 1, 10), '%Y-%m-%d') AS DATE) END AS creation_date,
    CASE source_file WHEN 'interventions_2005_2014.csv' THEN 1 WHEN 'interventions_2015_2022.csv' THEN 2
      WHEN 'interventions_2020_2023.csv' THEN 3 WHEN 'interventions_courant.csv' THEN 4 ELSE 5 END AS source_rank
  FROM incident_exports
), kept AS (
  SELECT * FROM dated WHERE creation_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_nbr, creation_date ORDER BY source_rank, line_no) = 1
), relabelled AS (
  SELECT incident_nbr, creation_date, incident_type_desc,
    CASE description_groupe WHEN 'INCENDIE' THEN 'Incendies de bâtiments'
      WHEN 'AUTREFEU' THEN 'Autres incendies' ELSE description_groupe END AS description_groupe,
    caserne, nom_ville, nom_arrond, division, latitude, longitude, nombre_unites
  FROM kept
)
SELECT incident_nbr, creation_date, incident_type_desc, description_groupe, caserne,
  CASE nom_ville WHEN 'Côte aux Pins' THEN 'Côte-aux-Pins' WHEN 'St-Ours-du-Lac' THEN 'Saint-Ours-du-Lac'
    ELSE nom_ville END AS nom_ville,
  CASE nom_arrond WHEN 'St-Rémi' THEN 'Saint-Rémi' WHEN 'Bois Franc / Lac Doré' THEN 'Bois-Franc / Lac-Doré'
    WHEN 'Le Havre-Ouest' THEN 'Havre-Ouest' ELSE nom_arrond END AS nom_arrond,
  division, latitude, longitude, nombre_unites,
  CASE description_groupe WHEN 'Incendies de bâtiments' THEN 'Building fire'
    WHEN 'Autres incendies' THEN 'Other fires' END AS desc_group_english
FROM relabelled
WHERE incident_type_desc IS NOT NULL AND description_groupe IS NOT NULL AND caserne IS NOT NULL
  AND nom_ville IS NOT NULL AND nom_arrond IS NOT NULL AND division IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND nombre_unites IS NOT NULL
  AND description_groupe IN ('Incendies de bâtiments', 'Autres incendies')
  AND year(creation_date) < 2025
"""

# Reference SQL for the frequencies of units-dispatched bins of width 14.9.
UNITS_FIXED_BINS_SQL = (
    "WITH clean AS (" + CLEAN_INCIDENTS_SQL + ") "
    "SELECT desc_group_english, CAST(floor(nombre_unites / 14.9) AS INTEGER) AS bin_index, "
    "floor(nombre_unites / 14.9) * 14.9 AS bin_start, count(*) AS n FROM clean GROUP BY 1, 2, 3")

# Reference SQL for the mean number of fires per year by month and category.
FIRES_PER_YEAR_BY_MONTH_SQL = (
    "WITH clean AS (" + CLEAN_INCIDENTS_SQL + ") "
    "SELECT desc_group_english, CAST(month(creation_date) AS INTEGER) AS month, count(*) AS n, "
    "count(DISTINCT year(creation_date)) AS years, count(*) / count(DISTINCT year(creation_date)) AS mean_per_year "
    "FROM clean GROUP BY 1, 2")

# Reference SQL for the frequencies of every relabelled incident group after
# timestamp parsing and deduplication only.
INCIDENT_GROUP_COUNTS_SQL = r"""
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(creation_date_time),
      '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?$')
      THEN CAST(try_strptime(substr(trim(creation_date_time), 1, 10), '%Y-%m-%d') AS DATE) END AS creation_date,
    CASE source_file WHEN 'interventions_2005_2014.csv' THEN 1 WHEN 'interventions_2015_2022.csv' THEN 2
      WHEN 'interventions_2020_2023.csv' THEN 3 WHEN 'interventions_courant.csv' THEN 4 ELSE 5 END AS source_rank
  FROM incident_exports
), kept AS (
  SELECT * FROM dated WHERE creation_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_nbr, creation_date ORDER BY source_rank, line_no) = 1
), relabelled AS (
  SELECT CASE description_groupe
      WHEN '1-REPOND' THEN 'Premier répondant' WHEN 'SANS FEU' THEN 'Sans incendie'
      WHEN 'AUTREFEU' THEN 'Autres incendies' WHEN 'INCENDIE' THEN 'Incendies de bâtiments'
      WHEN 'FAU-ALER' THEN 'Fausses alertes/annulations' WHEN 'Alarmes-incendies' THEN 'Alarmes incendies'
      WHEN 'New' THEN 'Noveau' ELSE description_groupe END AS description_groupe
  FROM kept
)
SELECT description_groupe,
  CASE description_groupe
    WHEN 'Premier répondant' THEN 'First response' WHEN 'Sans incendie' THEN 'No fire'
    WHEN 'Autres incendies' THEN 'Other fires' WHEN 'Incendies de bâtiments' THEN 'Building fire'
    WHEN 'Fausses alertes/annulations' THEN 'False alarm/cancellation' WHEN 'Alarmes incendies' THEN 'Fire Alarm'
    WHEN 'Noveau' THEN 'New' END AS desc_group_english,
  count(*) AS n
FROM relabelled GROUP BY description_groupe
"""

# Reference SQL for the null audit of the deduplicated exports.
INCIDENT_NULL_AUDIT_SQL = r"""
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(creation_date_time),
      '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?$')
      THEN CAST(try_strptime(substr(trim(creation_date_time), 1, 10), '%Y-%m-%d') AS DATE) END AS creation_date,
    CASE source_file WHEN 'interventions_2005_2014.csv' THEN 1 WHEN 'interventions_2015_2022.csv' THEN 2
      WHEN 'interventions_2020_2023.csv' THEN 3 WHEN 'interventions_courant.csv' THEN 4 ELSE 5 END AS source_rank
  FROM incident_exports
), kept AS (
  SELECT * FROM dated WHERE creation_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_nbr, creation_date ORDER BY source_rank, line_no) = 1
), totals AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE incident_nbr IS NULL OR creation_date IS NULL OR incident_type_desc IS NULL
      OR description_groupe IS NULL OR caserne IS NULL OR nom_ville IS NULL OR nom_arrond IS NULL
      OR division IS NULL OR latitude IS NULL OR longitude IS NULL OR nombre_unites IS NULL) AS incomplete_rows
  FROM kept
), per_column AS (
  SELECT 'incident_nbr' AS column_name, count(*) FILTER (WHERE incident_nbr IS NULL) AS null_count FROM kept
  UNION ALL SELECT 'creation_date', count(*) FILTER (WHERE creation_date IS NULL) FROM kept
  UNION ALL SELECT 'incident_type_desc', count(*) FILTER (WHERE incident_type_desc IS NULL) FROM kept
  UNION ALL SELECT 'description_groupe', count(*) FILTER (WHERE description_groupe IS NULL) FROM kept
  UNION ALL SELECT 'caserne', count(*) FILTER (WHERE caserne IS NULL) FROM kept
  UNION ALL SELECT 'nom_ville', count(*) FILTER (WHERE nom_ville IS NULL) FROM kept
  UNION ALL SELECT 'nom_arrond', count(*) FILTER (WHERE nom_arrond IS NULL) FROM kept
  UNION ALL SELECT 'division', count(*) FILTER (WHERE division IS NULL) FROM kept
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM kept
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM kept
  UNION ALL SELECT 'nombre_unites', count(*) FILTER (WHERE nombre_unites IS NULL) FROM kept
)
SELECT column_name, null_count, incomplete_rows, total_rows FROM per_column, totals
"""
