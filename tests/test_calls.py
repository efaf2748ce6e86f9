import os
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product

import pandas as pd
import pytest

from firescope.plans import calls, incident_reports, incidents
from firescope.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_overlapping_calls_at_midnight(spark):
    """Made-up calls of one station around midnight, and a quiet one."""
    times = ["2020-01-01T23:00:00", "2020-01-01 23:59:59.5", "2020-01-02 00:00", "2020-01-02T00:59:58-05:00", "2020-01-02T00:59:59", "2020-01-02T00:59:59"]
    rows = [(i, t[:10], t, 5) for i, t in enumerate(times)] + [(9, "2020-01-02", "2020-01-02 10:00:00", 6), (10, "2020-01-02", "2020-01-02 10:00:00", None)]
    got = calls.overlapping_calls(spark.createDataFrame(rows, "incident_nbr long, d string, creation_date_time string, caserne int").selectExpr(
        "*", "cast(d as date) as creation_date"))
    assert {tuple(r) for r in got.collect()} == {(5, 6, 5, 5 / 6, 4, "2020-01-02 00:59:59"), (6, 1, 0, 0.0, 1, "2020-01-02 10:00:00")}


def test_overlapping_calls_match_plain_loops(spark, folder):
    kept = incidents.consolidate(read_table(spark, folder, "incident_exports"))
    starts = {}
    for r in kept.where("caserne is not null").select("caserne", "creation_date_time").collect():
        text = r.creation_date_time.strip().replace("T", " ")
        starts.setdefault(r.caserne, []).append(datetime.fromisoformat(text[:19] if text[16:17] == ":" else text[:16]))
    got = {r.caserne: r for r in calls.overlapping_calls(kept).collect()}
    assert set(got) == set(starts)
    for station, own in starts.items():
        at_once = [sum(t - timedelta(hours=1) < other <= t for other in own) for t in own]
        peak = max(at_once)
        row = got[station]
        assert (row.calls, row.overlapping, row.peak) == (len(own), sum(x > 1 for x in at_once), peak)
        assert row.peak_time == str(min(t for t, x in zip(own, at_once) if x == peak))


def test_export_changes_match_pandas(spark, folder):
    exports = incidents.with_creation_date(read_table(spark, folder, "incident_exports")).where("creation_date is not null").toPandas()
    exports = exports.astype(object).where(exports.notna(), None)
    copies = {(r.source_file, r.incident_nbr, r.creation_date): r for r in exports.sort_values("line_no", ascending=False).itertuples()}
    keys = {name: {k[1:] for k in copies if k[0] == name} for name in incidents.SOURCE_ORDER}
    got = {(r.older_file, r.newer_file, r.column_name): tuple(r)[3:] for r in calls.run_export_changes(spark, folder).collect()}
    assert len(got) == 54
    for (a, b), column in product(combinations(incidents.SOURCE_ORDER, 2), calls.COMPARED):
        met = Counter()
        for key in keys[a] & keys[b]:
            x, y = getattr(copies[a, *key], column), getattr(copies[b, *key], column)
            met["same" if x == y else "filled" if x is None else "lost" if y is None else "changed"] += 1
        assert got[a, b, column] == (sum(met.values()), met["same"], met["changed"], met["filled"], met["lost"])


def test_map_slices_match_pandas(spark, folder):
    clean = incidents.run_clean_incidents(spark, folder).toPandas()
    where = incident_reports.run_incidents_in_territories(spark, folder).toPandas()
    key = ["incident_nbr", "creation_date"]
    inside = where.dropna(subset=["no_cas_adm"])[key + ["no_cas_adm"]].drop_duplicates().merge(clean, on=key)
    want = {}
    for r in pd.concat([clean.assign(no_cas_adm=None), inside]).itertuples():
        territory = None if pd.isna(r.no_cas_adm) else int(r.no_cas_adm)
        for year, month, category in product((None, r.creation_date.year), (None, r.creation_date.month), (None, r.desc_group_english)):
            want.setdefault((year, month, category, territory, r.latitude, r.longitude), []).append(r)
    rows = incident_reports.run_fire_map_slices(spark, folder).collect()
    got = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    want = {k: v for k, v in want.items() if min(r.nombre_unites for r in v) >= 1}
    assert len(rows) == len(got) and set(got) == set(want)
    for k, fires in want.items():
        units = [r.nombre_unites for r in fires]
        sole = [{str(getattr(r, c)) for r in fires} for c in ("caserne", "division", "nom_ville", "nom_arrond", "desc_group_english")]
        assert got[k] == (len(fires), min(units), max(units), *[min(x) if len(x) == 1 else "*" for x in sole])
