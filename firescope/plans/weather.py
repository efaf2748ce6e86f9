"""Monthly weather and its profiles, outliers and relation to station risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from firescope.functions.dates import month_name
from firescope.operators.stats import (box_summary, correlation_matrix, histogram,
                                       median_abs_deviation_outliers)
from firescope.plans.stages import raw, stage
from firescope.sources.weather import daily_weather

CUTOFF_YEAR = 2025
MONTHLY_MEASURES = ["temperature_max", "temperature_min", "temperature_mean",
                    "precipitation_sum", "wind_speed_max", "wind_gusts_max"]
TAIL_MEASURES = ["precipitation_sum", "wind_speed_max", "wind_gusts_max"]
RISK_SCORES = ["severity_risk", "frequency_risk", "overall_risk"]


def monthly_weather(lines: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """One row per (file, year, month) with at least one day: extremes of the
    daily highs, lows, wind and gusts, mean temperature to one decimal and
    total precipitation (0 when all days are missing)."""
    daily = daily_weather(lines).where(F.year("date") < cutoff_year)
    return (daily.groupBy("file_name", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.max("temperature_2m_max").alias("temperature_max"),
                 F.min("temperature_2m_min").alias("temperature_min"),
                 # Averaged in decimal so a mean that is exactly a tie
                 # rounds to even regardless of summation order.
                 F.bround(F.avg(F.col("temperature_2m_mean").cast("decimal(20,6)")), 1)
                 .cast("double").alias("temperature_mean"),
                 F.coalesce(F.sum("precipitation_sum"), F.lit(0.0)).alias("precipitation_sum"),
                 F.max("wind_speed_10m_max").alias("wind_speed_max"),
                 F.max("wind_gusts_10m_max").alias("wind_gusts_max")))


def long_form(monthly: DataFrame, measures: list[str]) -> DataFrame:
    return monthly.unpivot(["file_name", "year", "month"], measures, "measure", "value")


def seasonal_profile(monthly: DataFrame) -> DataFrame:
    return (long_form(monthly, MONTHLY_MEASURES)
            .groupBy("file_name", "month", "measure")
            .agg(F.median("value").alias("median_value"))
            .select("file_name", "month", month_name(F.col("month")).alias("month_name"),
                    "measure", "median_value"))


def outliers(monthly: DataFrame, threshold: float = 3.5) -> DataFrame:
    flagged = median_abs_deviation_outliers(long_form(monthly, TAIL_MEASURES), "value",
                                            ["file_name", "measure"], threshold)
    return flagged.select("file_name", "measure", "year", "month", "value", "median", "mad", "z")


def box_per_measure(monthly: DataFrame) -> DataFrame:
    return box_summary(long_form(monthly, MONTHLY_MEASURES), "value", ["file_name", "measure"])


def winsorized(monthly: DataFrame, share: float = 0.01) -> DataFrame:
    """Clamp the tail measures at the (k+1)-th smallest and largest value per
    file, k = floor(share * n) over the non-null values.  A window per (file,
    measure) ranks the values; groups are one file's months."""
    lf = long_form(monthly, TAIL_MEASURES).where(F.col("value").isNotNull())
    part = Window.partitionBy("file_name", "measure")
    ranked = (lf.withColumn("n", F.count(F.lit(1)).over(part))
              .withColumn("asc", F.row_number().over(part.orderBy(F.asc("value"))))
              .withColumn("desc", F.row_number().over(part.orderBy(F.desc("value")))))
    k = F.floor(F.col("n") * share) + 1
    bounds = ranked.groupBy("file_name", "measure").agg(
        F.max(F.when(F.col("asc") == k, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("desc") == k, F.col("value"))).alias("hi"))
    wide = bounds.groupBy("file_name").pivot("measure", TAIL_MEASURES).agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    out = monthly.join(wide, "file_name", "left")
    cols = []
    for m in TAIL_MEASURES:
        clamped = F.least(F.greatest(F.col(m), F.col(f"{m}_lo")), F.col(f"{m}_hi"))
        cols.append(F.when(F.col(m).isNotNull(), clamped).alias(m))  # least and greatest skip nulls
    return out.select("file_name", "year", "month", *cols)


def daily_histogram(lines: DataFrame, bins: int = 30, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    daily = daily_weather(lines).where(F.year("date") < cutoff_year)
    lf = daily.select("file_name",
                      F.col("precipitation_sum"),
                      F.col("wind_gusts_10m_max").alias("wind_gusts_max")) \
        .unpivot(["file_name"], ["precipitation_sum", "wind_gusts_max"], "measure", "value")
    return histogram(lf, "value", ["file_name", "measure"], bins).select(
        "file_name", "measure", "bin", "bin_start", "n")


def risk_correlation(monthly: DataFrame, combined: DataFrame) -> DataFrame:
    """Pearson r of every pair among the six weather measures and three risk
    scores, over station-months joined to the first weather file."""
    first = monthly.agg(F.min("file_name").alias("file_name"))
    weather = monthly.join(F.broadcast(first), "file_name").drop("file_name")
    joined = combined.join(F.broadcast(weather), ["year", "month"], "left")
    return correlation_matrix(joined, MONTHLY_MEASURES + RISK_SCORES, with_n=True)


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def stored_monthly_weather(spark, base_dir: str) -> DataFrame:
    return stage(spark, "monthly_weather", base_dir,
                 lambda: monthly_weather(raw(spark, base_dir, "weather_lines")))


def run_monthly_weather(spark, base_dir: str) -> DataFrame:
    return stored_monthly_weather(spark, base_dir)


def run_weather_seasonal_profile(spark, base_dir: str) -> DataFrame:
    return seasonal_profile(stored_monthly_weather(spark, base_dir))


def run_weather_outliers(spark, base_dir: str) -> DataFrame:
    return outliers(stored_monthly_weather(spark, base_dir))


def run_weather_box_summary(spark, base_dir: str) -> DataFrame:
    return box_per_measure(stored_monthly_weather(spark, base_dir))


def run_weather_winsorized(spark, base_dir: str) -> DataFrame:
    return winsorized(stored_monthly_weather(spark, base_dir))


def run_weather_histogram(spark, base_dir: str) -> DataFrame:
    return daily_histogram(raw(spark, base_dir, "weather_lines"))


def run_weather_risk_correlation(spark, base_dir: str) -> DataFrame:
    from firescope.plans.risk import combined_risk, stored_station_risk
    return risk_correlation(stored_monthly_weather(spark, base_dir),
                            combined_risk(stored_station_risk(spark, base_dir)))


# Reference SQL (DuckDB dialect) stating the monthly weather table: header
# found per file, fields picked by header name, then the monthly roll-up.
MONTHLY_WEATHER_SQL = r"""
WITH headers AS (
  SELECT file_name, arg_min(line, line_no) AS header, min(line_no) AS header_no
  FROM weather_lines WHERE starts_with(line, 'time,') GROUP BY file_name
), pos AS (
  SELECT file_name, header_no,
    list_transform(string_split(header, ','), lambda h: string_split(trim(h), ' ')[1]) AS names
  FROM headers
), rows AS (
  SELECT w.file_name, string_split(w.line, ',') AS f, p.names
  FROM weather_lines w JOIN pos p USING (file_name) WHERE w.line_no > p.header_no
), daily AS (
  SELECT file_name,
    try_strptime(trim(f[1]), '%Y-%m-%d')::DATE AS d,
    TRY_CAST(nullif(trim(f[list_position(names, 'temperature_2m_max')]), '') AS DOUBLE) AS tmax,
    TRY_CAST(nullif(trim(f[list_position(names, 'temperature_2m_min')]), '') AS DOUBLE) AS tmin,
    TRY_CAST(nullif(trim(f[list_position(names, 'temperature_2m_mean')]), '') AS DECIMAL(20, 6)) AS tmean,
    TRY_CAST(nullif(trim(f[list_position(names, 'precipitation_sum')]), '') AS DOUBLE) AS prcp,
    TRY_CAST(nullif(trim(f[list_position(names, 'wind_speed_10m_max')]), '') AS DOUBLE) AS wind,
    TRY_CAST(nullif(trim(f[list_position(names, 'wind_gusts_10m_max')]), '') AS DOUBLE) AS gust
  FROM rows
)
SELECT file_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  max(tmax) AS temperature_max, min(tmin) AS temperature_min,
  CAST(round_even(avg(tmean), 1) AS DOUBLE) AS temperature_mean,
  coalesce(sum(prcp), 0.0) AS precipitation_sum, max(wind) AS wind_speed_max, max(gust) AS wind_gusts_max
FROM daily WHERE d IS NOT NULL AND year(d) < 2025
GROUP BY 1, 2, 3
"""

# Reference SQL: per file, calendar month and measure, the median over years of
# the monthly values.
WEATHER_SEASONAL_PROFILE_SQL = (
    "WITH monthly AS (" + MONTHLY_WEATHER_SQL + "), long AS ("
    " UNPIVOT monthly ON temperature_max, temperature_min, temperature_mean, precipitation_sum,"
    " wind_speed_max, wind_gusts_max INTO NAME measure VALUE value)"
    " SELECT file_name, month, strftime(make_date(2000, month, 1), '%B') AS month_name, measure,"
    " quantile_cont(value, 0.5) AS median_value FROM long GROUP BY file_name, month, measure")

# Reference SQL: box-plot figures of each monthly measure per file.
WEATHER_BOX_SUMMARY_SQL = (
    "WITH monthly AS (" + MONTHLY_WEATHER_SQL + "), long AS ("
    " UNPIVOT monthly ON temperature_max, temperature_min, temperature_mean, precipitation_sum,"
    " wind_speed_max, wind_gusts_max INTO NAME measure VALUE value), q AS ("
    " SELECT file_name, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1,"
    " quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM long"
    " WHERE value IS NOT NULL GROUP BY file_name, measure), w AS ("
    " SELECT q.file_name, q.measure, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,"
    " max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high"
    " FROM long JOIN q USING (file_name, measure) WHERE value IS NOT NULL GROUP BY q.file_name, q.measure)"
    " SELECT q.file_name, q.measure, q.n, q1, median, q3, whisker_low, whisker_high,"
    " (SELECT count(*) FROM long l WHERE l.file_name = q.file_name AND l.measure = q.measure"
    "  AND (l.value < w.whisker_low OR l.value > w.whisker_high)) AS n_outside"
    " FROM q JOIN w USING (file_name, measure)")
