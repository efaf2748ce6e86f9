"""Streaming ingest of incident export files into the clean incident table.

Export files arrive in any order and may repeat incidents already seen.  Three
tables are kept: the copy that counts of every incident, complete or not; the clean
table made from these; and rows whose timestamp does not parse.  Each micro-batch
merges its rows into the years it touches and leaves the others alone.  All three
change with one commit, so a batch that stops half-way is simply repeated, and
repeating a finished one changes nothing.  The streaming checkpoint records which
files were processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from firescope.plans.incidents import KEY, clean_from_consolidated, consolidate, keep_first, quarantine
from firescope.sources.tables import SCHEMAS
from firescope.streaming.versioned import VersionedTables

_EXPORTS = SCHEMAS["incident_exports"]
_KEPT = T.StructType([*_EXPORTS, T.StructField("creation_date", T.DateType()), T.StructField("source_rank", T.IntegerType())])
# Unreadable rows are few; they are divided by the file they came from.
_QUARANTINE_PARTS = 16


def _parts(rows: DataFrame) -> list[str]:
    """The parts that ``rows`` belong to: years, or a fixed number."""
    return [r.part for r in rows.select("part").distinct().collect()]


def _merge(tables: VersionedTables, name: str, rows: DataFrame, part: Column, keys: list[str],
           order: list[str]) -> tuple[list[str], dict[str, str]]:
    """Merge ``rows`` into the parts of table ``name`` that they touch, one row for
    each key; returns these parts and their new folders."""
    rows = rows.withColumn("part", part.cast("string"))
    touched = _parts(rows)
    held = tables.read(name, T.StructType([f for f in rows.schema if f.name != "part"]), touched).withColumn(
        "part", part.cast("string"))
    return touched, tables.write(name, keep_first(held.unionByName(rows), keys, order)) if touched else {}


def write_batch(batch: DataFrame, table_dir: str) -> None:
    """Merge one micro-batch of export rows into the tables under ``table_dir``."""
    tables = VersionedTables(batch.sparkSession, table_dir)
    batch = batch.persist()
    year = F.year("creation_date")
    touched, kept = _merge(tables, "kept", consolidate(batch).select(*_KEPT.names), year, KEY, ["source_rank", "line_no"])
    source = F.pmod(F.crc32(F.coalesce("source_file", F.lit("")).cast("binary")), F.lit(_QUARANTINE_PARTS))
    unread = _merge(tables, "quarantine", quarantine(batch).select(*_EXPORTS.names), source,
                    ["source_file", "line_no"], ["creation_date_time"])
    changes = {"kept": (touched, kept), "quarantine": unread}
    if kept:
        whole = batch.sparkSession.read.schema(_KEPT).parquet(*kept.values())
        clean = clean_from_consolidated(whole).withColumn("part", year.cast("string"))
        changes["clean"] = touched, tables.write("clean", clean)
    tables.commit(changes)
    batch.unpersist()


def start(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
          file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over the export files in the folder ``source_dir``
    whose names match ``file_glob``."""
    reader = spark.readStream.schema(_EXPORTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source_dir).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, _: write_batch(batch, table_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean incident table as of the last finished batch."""
    empty = spark.createDataFrame([], _KEPT)
    return VersionedTables(spark, table_dir).read("clean", clean_from_consolidated(empty).schema)


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export rows set aside for an unparsable timestamp, once each."""
    return VersionedTables(spark, table_dir).read("quarantine", _EXPORTS)
