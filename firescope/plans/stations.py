"""Fire stations on the analysis grid: coverage, regression of fires on
stations, and the effect of station openings on fire severity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from firescope.functions.dates import iso_date
from firescope.functions.distributions import t_two_sided_p
from firescope.operators.stats import box_summary, pooled_t_test, simple_ols
from firescope.plans.crimes import points_in_cells, stored_grid
from firescope.plans.incidents import stored_clean_incidents
from firescope.plans.stages import raw, stage
from firescope.operators.scalars import with_scalars
from firescope.session import durable


def located_stations(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .withColumn("opening", iso_date(F.col("date_debut")))


def stations_in_cells(stations: DataFrame, cells: DataFrame) -> DataFrame:
    """Stations strictly inside a cell, with cell_id and opening date."""
    return points_in_cells(located_stations(stations), cells, boundary=False, how="inner")


def fires_in_cells(clean: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """Clean fires with the id of the cell strictly containing them."""
    return points_in_cells(clean.select("incident_nbr", "creation_date", "nombre_unites",
                                        "longitude", "latitude"), cells, boundary=False, how=how)


def cell_coverage(in_cells_st: DataFrame, in_cells_fire: DataFrame, cells: DataFrame) -> DataFrame:
    st = in_cells_st.groupBy("cell_id").agg(F.count(F.lit(1)).alias("caserne_count"))
    fi = in_cells_fire.groupBy("cell_id").agg(F.count(F.lit(1)).alias("fire_count"))
    out = cells.select("cell_id").join(st, "cell_id", "left").join(fi, "cell_id", "left")
    out = out.select("cell_id", F.coalesce("caserne_count", F.lit(0)).cast("long").alias("caserne_count"),
                     F.coalesce("fire_count", F.lit(0)).cast("long").alias("fire_count"))
    return out.withColumn("has_fire_station", (F.col("caserne_count") > 0).cast("int"))


def fire_regression(coverage: DataFrame) -> DataFrame:
    return simple_ols(coverage, "fire_count", "caserne_count", "const", "caserne_count")


def cell_comparison(coverage: DataFrame) -> DataFrame:
    box = box_summary(coverage, "fire_count", ["has_fire_station"])
    means = coverage.groupBy("has_fire_station").agg(F.avg("fire_count").alias("mean_fires"))
    return box.join(means, "has_fire_station").select(
        "has_fire_station", F.col("n").alias("n_cells"), "mean_fires", "q1", "median", "q3",
        "whisker_low", "whisker_high")


def treatment_groups(in_cells_st: DataFrame) -> DataFrame:
    """(cell_id, treated) for cells holding a station with a valid opening:
    treated when the cell's station count per opening year rises between
    consecutive years of the sorted distinct opening years (zeros where a
    cell has none), else control."""
    opened = in_cells_st.where(F.col("opening").isNotNull()).withColumn("year", F.year("opening"))
    years = opened.select("year").distinct()
    # The distinct opening years are few (bounded by the calendar).
    years = years.withColumn("prev_year", F.lag("year").over(Window.orderBy("year")))
    counts = opened.groupBy("cell_id", "year").agg(F.count(F.lit(1)).alias("cnt"))
    prev = counts.select("cell_id", F.col("year").alias("prev_year"), F.col("cnt").alias("prev_cnt"))
    rises = (counts.join(F.broadcast(years), "year")
             .join(prev, ["cell_id", "prev_year"], "left")
             .withColumn("rise", F.col("prev_year").isNotNull()
                         & (F.col("cnt") > F.coalesce("prev_cnt", F.lit(0)))))
    # A drop after the year of an opening is no rise, so only years with a
    # count can rise; years without one hold 0 and cannot.
    return rises.groupBy("cell_id").agg(F.bool_or("rise").cast("int").alias("treated"))


def fires_of_groups(groups: DataFrame, clean: DataFrame, cells: DataFrame) -> DataFrame:
    """Clean fires in the cells of ``treatment_groups``; fires elsewhere are not placed."""
    return fires_in_cells(clean, cells.join(groups, "cell_id", "left_semi"))


def opening_effect(groups: DataFrame, fires_cells: DataFrame) -> DataFrame:
    yearly = (fires_cells.join(groups, "cell_id")
              .groupBy("treated", F.year("creation_date").alias("year"))
              .agg(F.avg("nombre_unites").alias("m")))
    g = yearly.agg(
        F.count_if(F.col("treated") == 0).alias("n_control_years"),
        F.count_if(F.col("treated") == 1).alias("n_treated_years"),
        F.avg(F.when(F.col("treated") == 0, F.col("m"))).alias("mean_control"),
        F.avg(F.when(F.col("treated") == 1, F.col("m"))).alias("mean_treated"),
        F.var_samp(F.when(F.col("treated") == 0, F.col("m"))).alias("v0"),
        F.var_samp(F.when(F.col("treated") == 1, F.col("m"))).alias("v1"))
    t, dof, p = pooled_t_test(F.col("n_control_years"), F.col("mean_control"), F.col("v0"),
                              F.col("n_treated_years"), F.col("mean_treated"), F.col("v1"))
    return g.select("n_control_years", "n_treated_years", "mean_control", "mean_treated",
                    t.alias("t"), dof.cast("long").alias("df"), p.alias("p"))


def diff_in_diff(groups: DataFrame, fires_cells: DataFrame, clean: DataFrame) -> DataFrame:
    """Saturated OLS of units on treated, post and treated x post: the four
    cell means give the coefficients, the pooled within-cell variance the
    errors (n - 4 degrees)."""
    median_year = clean.agg(F.median(F.year("creation_date")).alias("my"))
    rows = (with_scalars(fires_cells.join(groups, "cell_id"), median_year)
            .withColumn("post", (F.year("creation_date") > F.col("my")).cast("int")))
    y = F.col("nombre_unites")

    def cell(t, p):
        sel = (F.col("treated") == t) & (F.col("post") == p)
        return [F.count_if(sel).alias(f"n{t}{p}"), F.avg(F.when(sel, y)).alias(f"m{t}{p}"),
                (F.var_pop(F.when(sel, y)) * F.count_if(sel)).alias(f"ss{t}{p}")]

    s = rows.agg(*cell(0, 0), *cell(0, 1), *cell(1, 0), *cell(1, 1))
    n = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    ss = sum((F.coalesce(F.col(f"ss{a}{b}"), F.lit(0.0)) for a in (0, 1) for b in (0, 1)), F.lit(0.0))
    dof = n - 4
    sigma2 = F.when(dof > 0, ss / dof)

    def inv(a, b):
        return F.try_divide(F.lit(1.0), F.col(f"n{a}{b}"))

    terms = {
        "intercept": (F.col("m00"), inv(0, 0), ["00"]),
        "treated": (F.col("m10") - F.col("m00"), inv(1, 0) + inv(0, 0), ["10", "00"]),
        "post": (F.col("m01") - F.col("m00"), inv(0, 1) + inv(0, 0), ["01", "00"]),
        "treated_post": (F.col("m11") - F.col("m10") - F.col("m01") + F.col("m00"),
                         inv(1, 1) + inv(1, 0) + inv(0, 1) + inv(0, 0), ["11", "10", "01", "00"]),
    }
    structs = []
    for name, (coef, w, needed) in terms.items():
        ok = None
        for k in needed:
            cond = F.col(f"n{k}") > 0
            ok = cond if ok is None else ok & cond
        se = F.sqrt(sigma2 * w)
        t = F.try_divide(coef, se)
        structs.append(F.struct(F.lit(name).alias("term"), F.when(ok, coef).alias("coef"),
                                F.when(ok, se).alias("std_err"), F.when(ok, t).alias("t"),
                                F.when(ok, t_two_sided_p(t, dof)).alias("p")))
    return s.select(F.inline(F.array(*structs)), n.cast("long").alias("n"))


def after_opening(in_cells_st: DataFrame, clean: DataFrame, cells: DataFrame) -> DataFrame:
    first_open = (in_cells_st.where(F.col("opening").isNotNull())
                  .groupBy("cell_id").agg(F.min("opening").alias("first_open")))
    fires = fires_in_cells(clean, cells, how="left")
    # Stored, as both the model and the means read it.
    flagged = durable(fires.join(first_open, "cell_id", "left").select("nombre_unites", F.coalesce(
        (F.col("creation_date") >= F.col("first_open")).cast("int"), F.lit(0)).alias("post")))
    model = simple_ols(flagged, "nombre_unites", "post", "const", "post").select(
        "term", "coef", "std_err", "t", "p")
    means = flagged.agg(F.count_if(F.col("post") == 0).alias("n0"), F.count_if(F.col("post") == 1).alias("n1"),
                        F.avg(F.when(F.col("post") == 0, F.col("nombre_unites"))).alias("mean_units_0"),
                        F.avg(F.when(F.col("post") == 1, F.col("nombre_unites"))).alias("mean_units_1"))
    return with_scalars(model, means)


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def _cells_and_stations(spark, base_dir):
    cells = stored_grid(spark, base_dir)
    return cells, stage(spark, "stations_in_cells", base_dir,
                        lambda: stations_in_cells(raw(spark, base_dir, "fire_stations"), cells))


def _inputs(spark, base_dir):
    cells, st = _cells_and_stations(spark, base_dir)
    fires = stage(spark, "fires_in_cells", base_dir,
                  lambda: fires_in_cells(stored_clean_incidents(spark, base_dir), cells))
    return cells, st, fires


def run_station_cell_coverage(spark, base_dir: str) -> DataFrame:
    cells, st, fires = _inputs(spark, base_dir)
    return cell_coverage(st, fires, cells)


def run_station_fire_regression(spark, base_dir: str) -> DataFrame:
    return fire_regression(run_station_cell_coverage(spark, base_dir))


def run_station_cell_comparison(spark, base_dir: str) -> DataFrame:
    return cell_comparison(run_station_cell_coverage(spark, base_dir))


def run_station_opening_effect(spark, base_dir: str) -> DataFrame:
    _, st, fires = _inputs(spark, base_dir)
    return opening_effect(treatment_groups(st), fires)


def run_station_diff_in_diff(spark, base_dir: str) -> DataFrame:
    cells, st = _cells_and_stations(spark, base_dir)
    groups, clean = treatment_groups(st), stored_clean_incidents(spark, base_dir)
    return diff_in_diff(groups, fires_of_groups(groups, clean, cells), clean)


def run_severity_after_opening(spark, base_dir: str) -> DataFrame:
    cells, st = _cells_and_stations(spark, base_dir)
    return after_opening(st, stored_clean_incidents(spark, base_dir), cells)
