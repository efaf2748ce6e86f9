"""Attaching table-wide statistics to every row.

A statistic such as a min, max, median or total is an aggregate without
grouping keys, so it is exactly one row.  It is broadcast and attached to every
row (Spark plans a broadcast nested-loop join against that single row): the
cost is one comparison per row and nothing is shuffled, unlike an
unpartitioned window, which would pull the whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.session import durable


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` (an aggregate without grouping
    keys, hence exactly one row) added to every row."""
    return df.crossJoin(F.broadcast(one_row))


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, to be broadcast in a join if it has few rows; these are counted first.
    Meant for tables of one short row for each group."""
    df = durable(df)
    return F.broadcast(df) if df.count() <= most_rows else df
