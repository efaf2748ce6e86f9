"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.session import shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared storage and read it back: the
    lineage ends there, so a lost executor never repeats the work before it."""
    path = f"{new_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name in the shared storage that nothing else uses."""
    return f"{shared_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path in shared storage, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def whole_components(vector: Column, scale: int) -> Column:
    """Components floor(scale * x) as doubles; null for a vector that is null or holds
    a null, NaN or infinite component."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fine = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    # floor() gives a long, which cannot hold every double; beyond 2^53 all are whole.
    return F.when(fine, F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, wherever the optimizer moves the
    expression; columns named in earlier selects would be copied into filters."""
    return F.transform(F.array(value), body)[0]


def crc_bucket(key: Column, buckets: int) -> Column:
    """Fixed split of rows into ``buckets`` parts, by CRC-32 of the key as text."""
    return F.crc32(key.cast("string").cast("binary")) % buckets
