"""Monthly station risk from clean incidents and territory areas.

Per (year, month, station) with at least one fire: the fire count, the exact
median of units dispatched, fires per km² of the station's territory, their
logs, and two 0-100 scores scaled by min and max over the whole table.  The
table-wide min and max come from a one-row aggregate joined back by broadcast,
never from an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from firescope.functions.numeric import round_half_even, safe_ln
from firescope.operators.scalars import with_scalars


def station_month_panel(clean: DataFrame) -> DataFrame:
    """(year, month, caserne) -> fire_count, median_nombre_unites."""
    return (clean
            .withColumn("year", F.year("creation_date"))
            .withColumn("month", F.month("creation_date"))
            .groupBy("year", "month", "caserne")
            .agg(F.median("nombre_unites").alias("median_nombre_unites"),
                 F.count(F.lit(1)).alias("fire_count")))


def min_max_scale(df: DataFrame, col: str, out: str, scale: float = 100.0,
                  as_int: bool = True) -> DataFrame:
    """(v - min) / (max - min) * scale over the whole table, 0 when max = min.
    With ``as_int`` the result is rounded half-to-even to an integer."""
    stats = df.agg(F.min(col).alias("__lo"), F.max(col).alias("__hi"))
    joined = with_scalars(df, stats)
    span = F.col("__hi") - F.col("__lo")
    raw = F.when(F.col(col).isNull(), F.lit(None)).when(span > 0, (F.col(col) - F.col("__lo")) / span * F.lit(scale)).otherwise(F.lit(0.0))
    value = round_half_even(raw).cast("int") if as_int else raw
    return joined.withColumn(out, value).drop("__lo", "__hi")


def station_risk(clean: DataFrame, station_areas: DataFrame) -> DataFrame:
    """The station risk table.  Stations without an area are dropped before
    scaling."""
    panel = station_month_panel(clean)
    areas = station_areas.select(F.col("no_cas_adm").alias("caserne"), "area_sq_km")
    scored = (panel.join(areas, "caserne")
              .withColumn("fire_count_sq_km",
                          round_half_even(F.try_divide(F.col("fire_count"), F.col("area_sq_km")), 2))
              .withColumn("log_median_nombre_unites", safe_ln(F.col("median_nombre_unites")))
              .withColumn("log_fire_count_sq_km", F.log(F.col("fire_count_sq_km") + 1.0)))
    scored = min_max_scale(scored, "log_median_nombre_unites", "severity_risk")
    scored = min_max_scale(scored, "log_fire_count_sq_km", "frequency_risk")
    return scored.select("year", "month", "caserne", "median_nombre_unites", "fire_count",
                         "area_sq_km", "fire_count_sq_km", "log_median_nombre_unites",
                         "log_fire_count_sq_km", "severity_risk", "frequency_risk")


def combined_risk(risk: DataFrame, method: str = "mean") -> DataFrame:
    """Overall risk per station-month.

    ``mean``: the mean of the two scores, rounded half-to-even.
    ``log_product``: ln(frequency x severity + 1) min-max scaled to 0-100.
    """
    base = risk.select("year", "month", "caserne", "severity_risk", "frequency_risk")
    if method == "mean":
        return base.withColumn("overall_risk", round_half_even(
            (F.col("severity_risk") + F.col("frequency_risk")) / 2.0).cast("int"))
    if method == "log_product":
        logged = base.withColumn("__lp", F.log(F.col("severity_risk") * F.col("frequency_risk") + 1.0))
        return min_max_scale(logged, "__lp", "overall_risk").drop("__lp")
    raise ValueError(f"unknown method {method!r}")


def top_risk_months(combined: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` station-months of highest overall risk, ranked."""
    ordered = combined.orderBy(F.desc("overall_risk"), F.desc("severity_risk"),
                               "year", "month", "caserne").limit(n)
    return ordered.select(
        F.row_number().over(Window.orderBy(
            F.desc("overall_risk"), F.desc("severity_risk"), "year", "month", "caserne")).alias("rank"),
        "year", "month", "caserne", "severity_risk", "frequency_risk", "overall_risk")


def stations_without_area(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Stations that dispatched fires but own no territory area."""
    per_station = clean.groupBy("caserne").agg(
        F.count(F.lit(1)).alias("fire_count"),
        F.min("creation_date").alias("first_date"),
        F.max("creation_date").alias("last_date"))
    known = areas.select(F.col("no_cas_adm").alias("caserne")).distinct()
    return per_station.join(known, "caserne", "left_anti")


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def stored_station_risk(spark, base_dir: str) -> DataFrame:
    from firescope.plans.incidents import stored_clean_incidents
    from firescope.plans.stages import stage
    from firescope.plans.territories import stored_station_areas
    return stage(spark, "station_risk", base_dir, lambda: station_risk(
        stored_clean_incidents(spark, base_dir), stored_station_areas(spark, base_dir)))


def run_station_risk(spark, base_dir: str) -> DataFrame:
    return stored_station_risk(spark, base_dir)


def run_combined_risk(spark, base_dir: str) -> DataFrame:
    return combined_risk(stored_station_risk(spark, base_dir))


def run_top_risk_station_months(spark, base_dir: str) -> DataFrame:
    return top_risk_months(combined_risk(stored_station_risk(spark, base_dir)))


def run_stations_without_area(spark, base_dir: str) -> DataFrame:
    from firescope.plans.incidents import stored_clean_incidents
    from firescope.plans.territories import stored_territory_areas
    return stations_without_area(stored_clean_incidents(spark, base_dir),
                                 stored_territory_areas(spark, base_dir))
