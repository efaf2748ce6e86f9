"""Daily weather exports stored as text lines.

Each export file starts with a preamble of varying length (metadata header and
values, comments, a blank line), then a header line starting with ``time,``
and one comma-separated line per day.  Files may add columns, so measures are
picked by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.operators.scalars import broadcast_if_small

HEADER_PREFIX = "time,"
# Daily measures as named in the header (each followed by its unit there).
DAILY_MEASURES = [
    "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "precipitation_sum", "wind_speed_10m_max", "wind_gusts_10m_max",
]


def daily_weather(lines: DataFrame, measures: list[str] = DAILY_MEASURES) -> DataFrame:
    """One row per data line: file_name, date and one double per measure.

    The header of each file is its first line (lowest line number) starting
    with ``time,``; only later lines are data.  Empty fields are null.  The
    headers, one row for each file, are sent to the lines unless there are very
    many files."""
    headers = (lines.where(F.col("line").startswith(HEADER_PREFIX))
               .groupBy("file_name")
               .agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no")))
    names = F.transform(F.split(F.col("header"), ","), lambda h: F.split(F.trim(h), " ")[0])
    positions = headers.select("file_name", "header_no",
                               *[F.array_position(names, F.lit(m)).alias(f"__pos_{m}") for m in measures])
    data = lines.join(broadcast_if_small(positions), "file_name").where(F.col("line_no") > F.col("header_no"))
    fields = F.split(F.col("line"), ",", -1)

    def field(pos):
        raw = F.trim(F.when(pos > 0, F.try_element_at(fields, pos.cast("int"))))
        return F.when(raw != "", raw.try_cast("double"))

    parsed = data.select(
        "file_name",
        F.try_to_timestamp(F.trim(F.get(fields, 0)), F.lit("yyyy-MM-dd")).cast("date").alias("date"),
        *[field(F.col(f"__pos_{m}")).alias(m) for m in measures])
    return parsed.where(F.col("date").isNotNull())
