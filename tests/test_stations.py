import datetime as dt

from firescope.plans.stations import fires_of_groups, run_severity_after_opening, treatment_groups


def test_treatment_groups_follow_consecutive_opening_years(spark):
    # Made-up stations already placed in cells: (cell_id, opening date).
    rows = [
        (1, dt.date(1980, 5, 1)),                           # earliest year only -> control
        (2, dt.date(1990, 1, 1)),                           # rises from 0 in 1980 -> treated
        (3, dt.date(1980, 1, 1)), (3, dt.date(1980, 6, 1)),  # 2 in 1980, then 1 in 2000: 1990 is 0,
        (3, dt.date(2000, 1, 1)),                           # 0 -> 1 in 2000 rises -> treated
        (4, dt.date(1980, 1, 1)), (4, dt.date(1990, 1, 1)),  # 1 -> 1: no rise; 1990 -> 2000: 1 -> 0
        (5, None),                                          # no valid opening -> neither group
    ]
    df = spark.createDataFrame(rows, "cell_id long, opening date")
    got = {r.cell_id: r.treated for r in treatment_groups(df).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0}


def test_fires_are_placed_once_for_the_severity_model(spark, small_dir):
    plan = run_severity_after_opening(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "creation_date" not in plan  # model and means read the stored flags


def test_only_fires_in_cells_of_a_group_are_placed(spark):
    # Made-up cells side by side, of which only the first has a station, and a fire in each.
    def square(west):
        ring = [(west, 45.0), (west + 0.01, 45.0), (west + 0.01, 45.01), (west, 45.01), (west, 45.0)]
        return [[ring]]

    cells = spark.createDataFrame([(1, square(-73.5)), (2, square(-73.49))],
                                  "cell_id long, geometry array<array<array<struct<x: double, y: double>>>>")
    fires = spark.createDataFrame([(i, dt.date(2020, 1, i), 3.0, lon, 45.005) for i, lon in ((1, -73.495), (2, -73.485))],
                                  "incident_nbr long, creation_date date, nombre_unites double, longitude double, latitude double")
    groups = spark.createDataFrame([(1, 0)], "cell_id long, treated int")
    assert [(r.incident_nbr, r.cell_id) for r in fires_of_groups(groups, fires, cells).collect()] == [(1, 1)]
