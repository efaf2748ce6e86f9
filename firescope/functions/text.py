"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of every kind (tabs
    included), which ``trim`` leaves in place."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def standardize(col: Column) -> Column:
    """Stripped and upper-cased (full Unicode case mapping); null stays null."""
    return F.upper(strip_whitespace(col))


def strip_brackets(col: Column) -> Column:
    """Remove every '(...)' group, shortest match, without trimming."""
    return F.regexp_replace(col, r"\([^)]*?\)", "")


def lower_strings(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lower-case every string column except those in ``keep``."""
    return df.withColumns({f.name: F.lower(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, T.StringType) and f.name not in keep})
