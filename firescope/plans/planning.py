"""Planning of stations and crews: was the nearest station sent, where would
further stations help most, and how many fires will each station face?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firescope.functions.geo import METRES_PER_MILE, geodesic_miles, lonlat_to_mtm8
from firescope.operators.nearest import nearest_within
from firescope.plans.incidents import stored_clean_incidents
from firescope.plans.stages import raw
from firescope.plans.stations import located_stations, run_station_cell_coverage
from firescope.session import durable
from firescope.sources.grid import cell_bounds

FORECAST_YEAR = 2024
BASELINE_YEARS = 5
#: How many fires the common season counts for beside a station's own, and how fast years lose weight.
SEASON_FIRES = 2000.0
YEAR_WEIGHT = 0.9
#: Mean ways that differ by less, relative to their size, are equal.
TIE = 1e-9


def dispatch_distance(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Each fire with the nearest station open that day and the distance to the one
    sent.  A station without a valid opening date was always open; a number with
    several places counts with the nearest open one."""
    places = located_stations(stations)
    near = nearest_within(clean, places, ["latitude", "longitude", "creation_date"], "latitude", "longitude",
                          "latitude", "longitude", "caserne", [], on="creation_date", open_from="opening")
    # A station number has a few places at most.
    sent = places.where(F.col("caserne").try_cast("int").isNotNull()).groupBy(
        F.col("caserne").try_cast("int").alias("caserne")).agg(
        F.collect_list(F.struct("latitude", "longitude", "opening")).alias("places"))
    fires = clean.select("incident_nbr", "creation_date", "caserne", "latitude", "longitude").join(
        near, ["latitude", "longitude", "creation_date"], "left").join(sent, "caserne", "left")
    opened = F.filter("places", lambda p: F.coalesce(p["opening"] <= F.col("creation_date"), F.lit(True)))
    miles = F.array_min(F.transform(opened, lambda p: geodesic_miles(
        F.col("latitude"), F.col("longitude"), p["latitude"], p["longitude"])))
    return fires.select(
        "incident_nbr", "creation_date", "caserne", F.col("best.cand_id").alias("nearest_station"),
        (F.col("best.distance_m") / METRES_PER_MILE).alias("nearest_miles"), miles.alias("sent_miles")
    ).withColumn("sent_nearest", F.col("sent_miles") == F.col("nearest_miles"))


def _points(df: DataFrame) -> DataFrame:
    x, y = lonlat_to_mtm8(F.col("longitude"), F.col("latitude"))
    return df.withColumn("x", x).withColumn("y", y)


def _apart() -> Column:
    return F.sqrt((F.col("x") - F.col("sx")) ** 2 + (F.col("y") - F.col("sy")) ** 2)


def new_sites(coverage: DataFrame, cells: DataFrame, stations: DataFrame, steps: int = 5) -> DataFrame:
    """Cells that would shorten the mean way from fires to a station most, chosen one
    after another; ties go to the smaller id.

    Fires count as lying at the centre of their cell.  A site only matters to cells
    nearer to it than to their present station, so these pairs are found once; a
    step then sums what each site would save and updates the ways it shortens.
    Without fires or without stations there is no way to shorten, and no row."""
    centres = _points(cell_bounds(cells).select(
        "cell_id", ((F.col("min_lon") + F.col("max_lon")) / 2).alias("longitude"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("latitude")))
    # The grid's cells and the stations are few; each cell looks at every station once.
    now = _points(located_stations(stations).select("longitude", "latitude")).agg(
        F.collect_set(F.struct("x", "y")).alias("stations"))
    fires = centres.join(coverage.where("fire_count > 0").select("cell_id", "fire_count"), "cell_id").crossJoin(F.broadcast(now))
    fires = durable(fires.select("cell_id", "fire_count", "x", "y", F.array_min(F.transform("stations", lambda s: F.sqrt(
        (F.col("x") - s["x"]) ** 2 + (F.col("y") - s["y"]) ** 2))).alias("way")))
    total, before = fires.agg(F.sum("fire_count"), F.sum(F.col("way") * F.col("fire_count"))).first()
    if before is None:
        return fires.sparkSession.createDataFrame([], SITE_COLUMNS)
    # Sites within a cell's way: in the 3x3 block of tiles at least that wide.
    levels = F.explode(F.sequence(F.lit(0), F.lit(20))).alias("level")
    side = F.pow(F.lit(2.0), F.col("level")) * 500
    near = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    sites = centres.select(F.col("cell_id").alias("site"), F.col("x").alias("sx"), F.col("y").alias("sy"), levels)
    sites = sites.withColumn("i", F.floor(F.col("sx") / side)).withColumn("j", F.floor(F.col("sy") / side))
    level = F.greatest(F.ceil(F.log2(F.col("way") / 500)), F.lit(0)).cast("int")
    pairs = (fires.where("way > 0").withColumn("level", level).withColumn("di", near).withColumn("dj", near)
             .withColumn("i", F.floor(F.col("x") / side) + F.col("di"))
             .withColumn("j", F.floor(F.col("y") / side) + F.col("dj")).join(sites, ["level", "i", "j"])
             .withColumn("apart", _apart()).where("apart < way").select("cell_id", "fire_count", "way", "site", "apart"))
    pairs, rows = durable(pairs), []
    mean = before / total
    for step in range(1, steps + 1):
        saved = pairs.groupBy("site").agg(F.sum(F.greatest(F.col("way") - F.col("apart"), F.lit(0.0)) * F.col("fire_count")).alias("saved"))
        after = centres.join(saved, centres["cell_id"] == saved["site"], "left").select(
            "cell_id", "longitude", "latitude", (F.lit(mean) - F.coalesce("saved", F.lit(0.0)) / total).alias("mean"))
        after = durable(after)
        least = after.agg(F.min("mean")).first()[0]
        best = after.where(F.col("mean") <= least * (1 + TIE)).orderBy("cell_id").first()
        rows.append((step, best["cell_id"], best["longitude"], best["latitude"], mean, best["mean"]))
        chosen = pairs.where(F.col("site") == best["cell_id"]).select("cell_id", F.col("apart").alias("new_way"))
        pairs = durable(pairs.join(chosen, "cell_id", "left").withColumn("way", F.least("way", "new_way")).where(
            "apart < way").drop("new_way"))
        mean = best["mean"]
    return fires.sparkSession.createDataFrame(rows, SITE_COLUMNS)


SITE_COLUMNS = "step int, cell_id long, longitude double, latitude double, mean_m_before double, mean_m_after double"


def fire_forecast(clean: DataFrame, year: int = FORECAST_YEAR, season_fires: float = SEASON_FIRES,
                  year_weight: float = YEAR_WEIGHT) -> DataFrame:
    """Monthly fires of each station in ``year``, foreseen from earlier years.

    A station's yearly number is its mean over the years before, recent ones
    weighing more.  Its season is that of all stations, shifted towards its own
    months the more fires it has had.  ``baseline`` is the plain mean of the same
    month over five years; ``actual`` are the fires that came."""
    monthly = clean.groupBy("caserne", F.year("creation_date").alias("year"), F.month("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("fires"))
    past = monthly.where(F.col("year") < year)
    weight = F.pow(F.lit(year_weight), F.lit(year - 1) - F.col("year"))
    # All years since the first count for every station, those without fires too.
    first = past.agg(F.min("year").alias("first")).select(F.aggregate(
        F.sequence(F.col("first"), F.lit(year - 1)), F.lit(0.0),
        lambda total, y: total + F.pow(F.lit(year_weight), F.lit(year - 1) - y)).alias("weights"))
    levels = past.groupBy("caserne").agg(F.sum(weight * F.col("fires")).alias("level"), F.sum("fires").alias("held"))
    season = past.groupBy("month").agg(F.sum("fires").alias("all_fires"))
    season = season.withColumn("share", F.col("all_fires") / F.sum("all_fires").over(Window.partitionBy(F.lit(1))))  # 12 rows
    recent = F.when(F.col("year").between(year - BASELINE_YEARS, year - 1), F.col("fires"))
    own = monthly.where(F.col("year") <= year).groupBy("caserne", "month").agg(
        F.sum(F.when(F.col("year") < year, F.col("fires"))).alias("own"), F.sum(recent).alias("recent"),
        F.sum(F.when(F.col("year") == year, F.col("fires"))).alias("actual"))
    frame = levels.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).crossJoin(F.broadcast(first))
    known = frame.join(season, "month", "left").join(own, ["caserne", "month"], "left")
    zero = F.lit(0)
    share = ((F.coalesce("own", zero) + season_fires * F.coalesce("share", zero)) / (F.col("held") + season_fires))
    return known.select(
        "caserne", "month", F.coalesce("actual", zero).cast("long").alias("actual"),
        (F.coalesce("recent", zero) / BASELINE_YEARS).alias("baseline"),
        (F.col("level") / F.col("weights") * share).alias("predicted"))


# ---------------------------------------------------------------------------
# Runs over a folder of raw tables.

def run_dispatch_distance(spark, base_dir: str) -> DataFrame:
    return dispatch_distance(stored_clean_incidents(spark, base_dir), raw(spark, base_dir, "fire_stations"))


def run_new_sites(spark, base_dir: str) -> DataFrame:
    from firescope.plans.crimes import stored_grid
    return new_sites(run_station_cell_coverage(spark, base_dir), stored_grid(spark, base_dir), raw(spark, base_dir, "fire_stations"))


def run_fire_forecast(spark, base_dir: str) -> DataFrame:
    return fire_forecast(stored_clean_incidents(spark, base_dir))
