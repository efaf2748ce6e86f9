"""Stored stages shared by several reports.

A stage (for example the clean incident table) is computed once per session and
input folder, written under the shared storage folder and read back.  Reports
built on it start from the stored files, so their plans stay short and a lost
executor only recomputes from the stage, not from the raw exports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firescope.session import folder_state, store, table_path
from firescope.sources.tables import read_table

_WRITTEN: dict[tuple[str, str], tuple[str, list[str]]] = {}


def stage(spark: SparkSession, name: str, base_dir: str,
          build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
    """Build, store and read back stage ``name`` for ``base_dir``, once per session
    and state of the input files; later calls read the stored table."""
    state = folder_state(spark, base_dir)
    key = _key(spark, name, base_dir, state)
    if key in _WRITTEN:
        return _read(spark, key)
    df = build()
    out = store(df, spark, name, base_dir, state, partition_by=partition_by)
    _WRITTEN[key] = (table_path(spark, name, base_dir, state), list(df.columns))
    return out


def written_stage(spark: SparkSession, name: str, base_dir: str) -> DataFrame | None:
    """Stage ``name`` if this session has stored it for the present input files."""
    key = _key(spark, name, base_dir, folder_state(spark, base_dir))
    return _read(spark, key) if key in _WRITTEN else None


def _key(spark: SparkSession, name: str, base_dir: str, state: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId + ":" + name, f"{base_dir} {state}"


def _read(spark: SparkSession, key: tuple[str, str]) -> DataFrame:
    path, columns = _WRITTEN[key]
    return spark.read.parquet(path).select(*columns)


def raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
