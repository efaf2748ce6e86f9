"""Exact quantiles of any number of values.

Equal values are counted first.  The counts are then range-partitioned by group
and value, so that each task holds one stretch of the order, and the sizes of the
stretches before it give every value its rank.  No task ever holds all values of a
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firescope.operators.scalars import broadcast_if_small
from firescope.session import durable


def value_counts(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """(by..., value, n) for non-null values."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))


def quantiles(counts: DataFrame, by: list[str], value: str, probs: list[float]) -> DataFrame:
    """(by..., qs) with the quantiles of each group of ``counts`` (by..., value, n),
    linear between the values at the two nearest ranks.  Groups may be null."""
    keys = [f"__k{i}" for i in range(len(by))]
    rows = counts.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], F.col(value).cast("double").alias("__v"), "n")
    # Stored, as a partition's number must not change when a task is repeated.
    rows = durable(rows.repartitionByRange(*keys, "__v").withColumn("__part", F.spark_partition_id()))
    stretches = rows.groupBy("__part", *keys).agg(F.sum("n").alias("__own"))
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))  # one row for each partition and group
    stretches = stretches.select(
        "__part", *keys, F.sum("__own").over(whole).alias("__total"),
        (F.sum("__own").over(whole.orderBy("__part")) - F.col("__own")).alias("__before"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("__part", *keys)]
    placed = rows.alias("a").join(broadcast_if_small(stretches).alias("b"), same).select("a.*", "__total", "__before")
    upto = F.sum("n").over(Window.partitionBy("__part", *keys).orderBy("__v"))
    placed = placed.withColumn("__to", F.col("__before") + upto)

    def at(rank):
        return F.max(F.when((rank >= F.col("__to") - F.col("n")) & (rank < F.col("__to")), F.col("__v")))

    picked = []
    for i, p in enumerate(probs):
        place = F.lit(p) * (F.col("__total") - 1)
        picked += [at(F.floor(place)).alias(f"__lo{i}"), at(F.ceil(place)).alias(f"__hi{i}"),
                   F.max(place - F.floor(place)).alias(f"__share{i}")]
    found = placed.groupBy(*keys).agg(*picked)
    between = [F.col(f"__lo{i}") + F.when(F.col(f"__share{i}") > 0, F.col(f"__share{i}") * (
        F.col(f"__hi{i}") - F.col(f"__lo{i}"))).otherwise(0.0) for i in range(len(probs))]
    return found.select(*[F.col(k).alias(b) for k, b in zip(keys, by)], F.array(*between).alias("qs"))
