"""What a delivery of raw data holds, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firescope.operators.quantiles import quantiles, value_counts
from firescope.operators.stats import QUARTERS
from firescope.plans.stages import raw
from firescope.session import durable

PROFILED_TABLES = ["incident_exports", "crime_reports", "hydrant_records", "property_units", "fire_stations"]
COLUMN = ["table_name", "column_name"]


def _columns(table: DataFrame, kinds: tuple[type, ...]) -> list[str]:
    return [f.name for f in table.schema if isinstance(f.dataType, kinds)]


def text_counts(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, value, n) for every text and date column; values
    compare exactly."""
    columns = _columns(table, (T.StringType, T.DateType))
    long = table.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    return value_counts(long.withColumn("table_name", F.lit(name)), COLUMN, "value")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each text, date and number column of the tables.

    Text and dates: distinct values, and the most frequent one with its rows, ties to
    the smallest by code point.  Numbers: mean, sample deviation, extremes and exact
    quartiles.  NaN counts as null, empty text as a value.  Other columns, such as
    geometries, are left out."""
    figures, texts, numbers = [], [], []
    for name, table in tables.items():
        written, counted = _columns(table, (T.StringType, T.DateType)), _columns(table, (T.NumericType,))
        values = table.select(*written, *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                                          for c in counted])

        def figure(c: str, measure) -> Column:
            return measure(c) if c in counted else F.lit(None).cast("double")

        figures.append(values.agg(F.count(F.lit(1)).alias("rows"), *[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(c in written).alias("is_text"),
            F.count(c).alias("count"), figure(c, F.avg).alias("mean"), figure(c, F.stddev_samp).alias("std"),
            figure(c, F.min).alias("min"), figure(c, F.max).alias("max")).alias(c) for c in written + counted]
        ).select("rows", F.inline(F.array(*[F.col(f"`{c}`") for c in written + counted]))))
        texts.append(text_counts(table, name))
        numbers.append(value_counts(values.select(*counted).unpivot([], counted, "column_name", "value")
                                    .withColumn("table_name", F.lit(name)), COLUMN, "value"))
    tops = reduce(DataFrame.unionByName, texts).groupBy(*COLUMN).agg(
        F.count(F.lit(1)).alias("n_distinct"), F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("top"))
    quarters = quantiles(reduce(DataFrame.unionByName, numbers), COLUMN, "value", QUARTERS)
    return reduce(DataFrame.unionByName, figures).join(tops, COLUMN, "left").join(quarters, COLUMN, "left").select(
        *COLUMN, "count", (F.col("rows") - F.col("count")).alias("null_count"),
        F.when(F.col("is_text"), F.coalesce("n_distinct", F.lit(0))).cast("long").alias("n_distinct"),
        F.col("top.value").alias("top"), (-F.col("top.n")).alias("freq"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        *[F.col("qs")[i].alias(c) for i, c in enumerate(("q25", "q50", "q75"))], "max")


def category_profile(table: DataFrame, name: str, max_distinct: int = 50) -> DataFrame:
    """Value counts of the text columns with fewer than ``max_distinct`` values."""
    counts = durable(text_counts(table, name))
    few = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct")).where(F.col("distinct") < max_distinct)
    return counts.join(F.broadcast(few), "column_name").select("column_name", "value", "n")  # one row for each column


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def run_column_profile(spark, base_dir: str) -> DataFrame:
    return column_profile({name: raw(spark, base_dir, name) for name in PROFILED_TABLES})


def run_parcel_category_profile(spark, base_dir: str) -> DataFrame:
    return category_profile(raw(spark, base_dir, "property_units"), "property_units")
