import os
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firescope.operators.stats import chi2_phi_2x2, contingency_test
from firescope.plans import incident_reports, incidents


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_contingency_matches_numpy(spark):
    # Made-up counts of three rows and two columns; one cell is empty.
    table = np.array([[12, 5], [7, 9], [4, 0]])
    rows = [(i, j) for i, j in product(range(3), range(2)) for _ in range(table[i, j])] + [(None, 1), (1, None)]
    got = contingency_test(spark.createDataFrame(rows, "a int, b int"), "a", "b").toPandas()
    expected = table.sum(1)[:, None] * table.sum(0)[None, :] / table.sum()
    chi2 = ((table - expected) ** 2 / expected).sum()
    assert len(got) == 6 and set(got.dof) == {2}
    for r in got.itertuples():
        assert r.observed == table[r.a, r.b] and r.expected == pytest.approx(expected[r.a, r.b])
        assert r.chi2 == pytest.approx(chi2) and r.p == pytest.approx(np.exp(-chi2 / 2))


def test_contingency_small_tables(spark):
    df = spark.createDataFrame([(0, 0)] * 9 + [(0, 1)] * 4 + [(1, 0)] * 3 + [(1, 1)] * 8, "a int, b int")
    want = chi2_phi_2x2(df, F.col("a") == 1, F.col("b") == 1).first()
    got = contingency_test(df, "a", "b").first()
    assert got.dof == 1 and got.chi2 == pytest.approx(want.chi2) and got.p == pytest.approx(want.p)
    single = contingency_test(df.where("a = 0"), "a", "b").collect()
    assert len(single) == 2 and all((r.chi2, r.dof, r.p) == (0.0, 0, 1.0) for r in single)
    assert contingency_test(df.limit(0), "a", "b").count() == 0


def test_slices_match_pandas(spark, folder):
    clean = incidents.run_clean_incidents(spark, folder).toPandas()
    where = incident_reports.run_incidents_in_territories(spark, folder).toPandas()
    key = ["incident_nbr", "creation_date"]
    inside = where.dropna(subset=["no_cas_adm"])[key + ["no_cas_adm"]].drop_duplicates().merge(clean, on=key)
    fires = pd.concat([clean.assign(no_cas_adm=-1), inside], ignore_index=True)
    fires["year"] = [d.year for d in fires.creation_date]
    fires["month"] = [d.month for d in fires.creation_date]
    want = {}
    for mask in product((0, 1), repeat=3):
        by = [fires[c] if m else pd.Series(-1, fires.index) for c, m in zip(("year", "month", "desc_group_english"), mask)]
        for place, g in fires.groupby([*by, fires.no_cas_adm]):
            want[place] = len(g), g.year.nunique(), g.nombre_unites.median()
    got = incident_reports.run_fire_report_slices(spark, folder).collect()
    found = {tuple(-1 if x is None else x for x in r[:4]): (r.n, r.years, r.median_units) for r in got}
    assert len(found) == len(got) and found == want
    order = [tuple(-1 if x is None else x for x in (r.no_cas_adm, r.year, r.month, r.category_order)) for r in got]
    assert order == sorted(order)


def test_repair_list_matches_pandas(spark, folder):
    got = incidents.run_incident_repair_list(spark, folder).collect()
    assert len(got) == incidents.run_incident_null_audit(spark, folder).first().incomplete_rows
    rows = incidents.with_creation_date(spark.read.parquet(f"{folder}/incident_exports.parquet")).where(
        "creation_date is not null").collect()
    rank = {name: i for i, name in enumerate(incidents.SOURCE_ORDER)}
    copies = {}
    for r in sorted(rows, key=lambda r: (rank[r.source_file], r.line_no)):
        copies.setdefault((r.incident_nbr, r.creation_date), []).append(r)
    lacks = lambda r: ",".join(c for c in incidents.AUDIT_COLUMNS if r[c] is None)
    want = set()
    for key, found in copies.items():
        if lacks(found[0]):
            whole = next(((r.source_file, r.line_no) for r in found if not lacks(r)), (None, None))
            want.add((*key, found[0].source_file, found[0].line_no, lacks(found[0]), *whole))
    assert {tuple(r) for r in got} == want


def test_map_choices_are_summed_one_by_one(spark, small_dir):
    from firescope.plans.incident_reports import run_fire_map_slices
    plan = run_fire_map_slices(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # it would copy every row for each choice before they are summed up
