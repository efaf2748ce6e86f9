"""Inputs at the edge of what the jobs accept; all rows here are made up."""

import os
import shutil
from functools import reduce

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firescope.functions.dates import iso_calendar_date
from firescope.operators.components import connected_components
from firescope.operators.stats import simple_ols
from firescope.plans import incidents, weather
from firescope.plans.parcels import centroids, clean_parcels, station_distance
from firescope.sources.tables import read_table


def test_date_times_with_odd_offsets_and_without_seconds(spark):
    given = {"2010-05-01T10:00Z": True, "2010-05-01 10:00:00.000": True, "2010-05-01T10:00:00-05:00": True,
             "2010-05-01T10:00:00+99:99": False, "2010-05-01T25:00:00": False, "2010-02-30T10:00:00": False}
    rows = spark.createDataFrame([(x,) for x in given], "t string")
    got = {r.t: r.d is not None for r in rows.select("t", iso_calendar_date(F.col("t")).alias("d")).collect()}
    assert got == given


def test_winsorizing_keeps_nulls(spark):
    rows = [("a", 2020, m, float(m), None if m == 3 else 20.0 + m, 30.0 + m) for m in range(1, 13)]
    names = weather.TAIL_MEASURES
    monthly = spark.createDataFrame(rows, "file_name string, year int, month int, " + ", ".join(f"{x} double" for x in names))
    got = {r.month: r[names[1]] for r in weather.winsorized(monthly).collect()}
    assert got[3] is None and got[1] == 21.0


def test_regression_without_spread_or_error(spark):
    constant = simple_ols(spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 2.0)], "y double, x double"), "y", "x")
    assert all(r.coef is None and r.r_squared is None for r in constant.collect())
    exact = simple_ols(spark.createDataFrame([(2.0 * x, float(x)) for x in range(5)], "y double, x double"), "y", "x")
    assert [round(r.coef, 9) for r in exact.where("term = 'x'").collect()] == [2.0]
    empty = simple_ols(spark.createDataFrame([], "y double, x double"), "y", "x").collect()
    assert all(r.coef is None for r in empty)


def test_equal_parcel_ids_are_settled_by_column_order(spark, small_dir):
    """Rows that share the smallest id and address: the first by all columns wins, nulls first."""
    units = read_table(spark, small_dir, "property_units").where(
        "nom_rue is not null and civique_de is not null and civique_fi is not null and annee_cons between 1900 and 2000").limit(1)
    same = units.withColumns({"id_uev": F.lit("0007"), "nombre_log": F.lit(3)})
    given = [same, same, same.withColumn("nombre_log", F.lit(2)), same.withColumns({"id_uev": F.lit("7"), "nombre_log": F.lit(1)}),
             same.withColumn("etage_hors", F.lit(None).cast("int")), same.withColumn("id_uev", F.lit("12"))]
    codes = read_table(spark, small_dir, "use_codes")
    got = clean_parcels(reduce(DataFrame.unionByName, given), codes).collect()
    assert [(r.uev_id, r.flrs_agnd, r.nbr_units) for r in got] == [("0007", None, 3)]


def test_every_polygon_of_an_id_has_a_centroid(spark):
    square = lambda x: [[{"x": x + a, "y": b} for a, b in ((0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0))]]
    rows = spark.createDataFrame([("a", square(0.0)), ("a", square(10.0)), ("a", square(0.0)), ("b", square(0.0))],
                                 "id_uev string, geometry array<array<struct<x:double,y:double>>>")
    got = sorted((r.id_uev, r.area_m2, r.centroid_x, r.centroid_y) for r in centroids(rows).collect())
    assert got == [("a", 4.0, 1.0, 1.0), ("a", 4.0, 11.0, 1.0), ("b", 4.0, 1.0, 1.0)]


def test_parcels_that_share_an_id_keep_their_rows(spark):
    square = lambda x: [[{"x": x + a, "y": 5e6 + b} for a, b in ((0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 0.0))]]
    full = spark.createDataFrame([("a", square(3e5)), ("a", square(3.1e5)), ("a", square(3e5))],
                                 "uev_id string, geometry_mtm8 array<array<struct<x:double,y:double>>>")
    stations = spark.createDataFrame([(45.15, -73.6)], "latitude double, longitude double")
    got = sorted(r.distance_m for r in station_distance(full, stations).collect())
    assert len(got) == 3 and len(set(got)) == 2
    alone = station_distance(full, stations.limit(0)).collect()
    assert [r.distance_m for r in alone] == [None] * 3


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    got = connected_components(spark.range(302), edges).groupBy("component").count().collect()
    assert sorted((r.component, r["count"]) for r in got) == [(0, 301), (301, 1)]


def test_jobs_see_changed_and_partitioned_tables(spark, small_dir, scratch):
    folder = os.path.join(scratch, "tables")
    shutil.copytree(small_dir, folder, copy_function=shutil.copyfile)
    before = incidents.run_clean_incidents(spark, folder).count()
    rows = spark.read.parquet(f"{small_dir}/incident_exports.parquet")
    other = os.path.join(scratch, "parts")
    os.makedirs(other)
    rows.repartition(3).write.parquet(f"{other}/incident_exports.parquet")
    assert incidents.run_incident_stream_ingest(spark, other).count() == before
    held = pq.read_table(f"{small_dir}/incident_exports.parquet")
    pq.write_table(held.slice(0, len(held) // 2), f"{folder}/incident_exports.parquet")
    assert 0 < incidents.run_clean_incidents(spark, folder).count() < before
