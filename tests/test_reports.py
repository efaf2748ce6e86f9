import csv
import io
import os

import numpy as np
import pandas as pd
import pytest

from firescope.plans import census, crimes, incidents, risk, territories, weather
from firescope.sources.census import report_cells
from firescope.sources.tables import read_table


def test_station_risk_matches_pandas(spark, small_dir):
    clean = incidents.clean_incidents(read_table(spark, small_dir, "incident_exports"))
    areas = territories.station_areas(territories.territory_areas(read_table(spark, small_dir, "station_territories")))
    got = risk.station_risk(clean, areas).toPandas()
    c = clean.toPandas()
    c["year"] = c.creation_date.map(lambda d: d.year)
    c["month"] = c.creation_date.map(lambda d: d.month)
    p = c.groupby(["year", "month", "caserne"]).agg(median_nombre_unites=("nombre_unites", "median"),
                                                   fire_count=("nombre_unites", "size")).reset_index()
    a = areas.toPandas().rename(columns={"no_cas_adm": "caserne"})
    p = p.merge(a, on="caserne")
    p["fire_count_sq_km"] = np.round(p.fire_count / p.area_sq_km, 2)
    sev = np.log(p.median_nombre_unites)
    fre = np.log(p.fire_count_sq_km + 1)
    p["severity_risk"] = np.round(100 * (sev - sev.min()) / (sev.max() - sev.min()))
    p["frequency_risk"] = np.round(100 * (fre - fre.min()) / (fre.max() - fre.min()))
    key = ["year", "month", "caserne"]
    got = got.sort_values(key).reset_index(drop=True)
    p = p.sort_values(key).reset_index(drop=True)
    assert len(got) == len(p)
    for col in ["median_nombre_unites", "fire_count", "area_sq_km", "fire_count_sq_km"]:
        assert np.allclose(got[col].astype(float), p[col].astype(float)), col
    assert np.max(np.abs(got.severity_risk - p.severity_risk)) <= 1
    assert np.max(np.abs(got.frequency_risk - p.frequency_risk)) <= 1


def test_monthly_weather_matches_pandas(spark, small_dir):
    lines = read_table(spark, small_dir, "weather_lines")
    got = weather.monthly_weather(lines).toPandas()
    raw = pd.read_parquet(os.path.join(small_dir, "weather_lines.parquet")).sort_values(["file_name", "line_no"])
    frames = []
    for name, g in raw.groupby("file_name"):
        lines_ = list(g.line)
        start = next(i for i, l in enumerate(lines_) if l.startswith("time,"))
        df = pd.read_csv(io.StringIO("\n".join(lines_[start:])))
        df.columns = [c.split(" ")[0] for c in df.columns]
        df["time"] = pd.to_datetime(df["time"], errors="coerce")
        df = df[df.time.notna() & (df.time.dt.year < 2025)]
        m = df.groupby([df.time.dt.year.rename("year"), df.time.dt.month.rename("month")]).agg(
            temperature_max=("temperature_2m_max", "max"), temperature_min=("temperature_2m_min", "min"),
            temperature_mean=("temperature_2m_mean", "mean"), precipitation_sum=("precipitation_sum", "sum"),
            wind_speed_max=("wind_speed_10m_max", "max"), wind_gusts_max=("wind_gusts_10m_max", "max")).reset_index()
        m["temperature_mean"] = np.round(m.temperature_mean, 1)
        m["file_name"] = name
        frames.append(m)
    want = pd.concat(frames)
    key = ["file_name", "year", "month"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for col in weather.MONTHLY_MEASURES:
        assert np.allclose(got[col].astype(float), want[col].astype(float), equal_nan=True, atol=1e-9), col


def test_crime_grid_counts_match_brute_force(spark, small_dir):
    cells = crimes.grid_cells(read_table(spark, small_dir, "grid_features"))
    raw_crimes = read_table(spark, small_dir, "crime_reports")
    fires = incidents.clean_incidents(read_table(spark, small_dir, "incident_exports"))
    got = crimes.dense_cell_counts(crimes.cell_variables(raw_crimes, fires, cells)).toPandas()
    b = crimes.cell_bounds(cells).toPandas()
    c = pd.read_parquet(os.path.join(small_dir, "crime_reports.parquet")).dropna(subset=["longitude", "latitude"])
    lon, lat = c.longitude.to_numpy(), c.latitude.to_numpy()
    inside = ((lon[:, None] >= b.min_lon.to_numpy()) & (lon[:, None] <= b.max_lon.to_numpy())
              & (lat[:, None] >= b.min_lat.to_numpy()) & (lat[:, None] <= b.max_lat.to_numpy()))
    want = {}
    for i, j in zip(*np.nonzero(inside)):
        k = (int(b.cell_id.iloc[j]), c.categorie.iloc[i])
        want[k] = want.get(k, 0) + 1
    assert len(got) == len(b) * 6
    for r in got.itertuples():
        assert r.n == want.get((r.cell_id, r.categorie), 0)


def test_census_population_matches_csv_reader(spark, small_dir):
    cells = report_cells(read_table(spark, small_dir, "census_lines"))
    got = census.population(cells, read_table(spark, small_dir, "gazetteer")).toPandas()
    raw = pd.read_parquet(os.path.join(small_dir, "census_lines.parquet")).sort_values(["file_name", "line_no"])

    def parse(name):
        text = [b.decode("latin-1") for b in raw[raw.file_name == name].raw]
        start = next(i for i, t in enumerate(text) if t.startswith("Geography"))
        rows = []
        for t in text[start + 1:]:
            if t.strip() == "" or "Symbols" in t:
                break
            rows.append(next(csv.reader([t])))
        return rows

    pop = {r[0]: r[1:] for r in parse("recensement_population.csv")}
    inc = {r[0]: r[1:] for r in parse("recensement_menages_revenu.csv")}
    named = {k: v for k, v in pop.items() if k.endswith(")") and "(" in k}
    assert len(got) == len(named)
    for r in got.itertuples():
        key = f"{r.geography} ({r.type})"
        vals = named[key] + inc.get(key, [None] * 6)
        exp = [None if v in (None, "x", "..") else float(v) for v in vals]
        row = [r.population_2021, r.population_2016, r.population_change_pct, r.households_2021,
               r.households_2016, r.households_change_pct, r.income_2020, r.income_2015, r.income_change_pct]
        for a, e in zip(row, exp):
            assert (e is None and pd.isna(a)) or a == pytest.approx(e)


def test_census_housing_matches_csv_reader(spark, small_dir):
    cells = report_cells(read_table(spark, small_dir, "census_lines"))
    got = census.housing(cells, read_table(spark, small_dir, "gazetteer")).toPandas()
    raw = pd.read_parquet(os.path.join(small_dir, "census_lines.parquet")).sort_values(["file_name", "line_no"])

    def parse(name):
        text = [b.decode("latin-1") for b in raw[raw.file_name == name].raw]
        start = next(i for i, t in enumerate(text) if t.startswith("Geography"))
        header = next(csv.reader([text[start]]))
        pos = next(i for i, h in enumerate(header) if h.endswith("(%)"))
        out = {}
        for t in text[start + 1:]:
            if t.strip() == "" or "Symbols" in t:
                break
            row = next(csv.reader([t]))
            v = row[pos]
            out[row[0]] = None if v in ("x", "..") else float(v)
        return out

    files = [parse(f) for f, _ in census.HOUSING_FILES]
    want = {}
    for key, first in files[0].items():
        if not (key.endswith(")") and "(" in key):
            continue
        vals = [first] + [f.get(key) for f in files[1:]]
        if all(v is not None for v in vals):
            want[key] = vals
    assert len(got) == len(want)
    for r in got.itertuples():
        vals = [getattr(r, out) for _, out in census.HOUSING_FILES]
        assert vals == pytest.approx(want[f"{r.geography} ({r.type})"])


def test_weather_histogram_matches_numpy(spark, small_dir):
    lines = read_table(spark, small_dir, "weather_lines")
    got = weather.daily_histogram(lines).toPandas()
    from firescope.sources.weather import daily_weather
    daily = daily_weather(lines).toPandas()
    daily = daily[pd.to_datetime(daily.date).dt.year < 2025]
    for (f, m), g in got.groupby(["file_name", "measure"]):
        col = "precipitation_sum" if m == "precipitation_sum" else "wind_gusts_10m_max"
        v = daily[daily.file_name == f][col].dropna().to_numpy()
        counts, _ = np.histogram(v, bins=30)
        assert list(g.sort_values("bin").n) == list(counts)


def test_weather_risk_correlation_matches_pandas(spark, small_dir):
    monthly = weather.monthly_weather(read_table(spark, small_dir, "weather_lines"))
    clean = incidents.clean_incidents(read_table(spark, small_dir, "incident_exports"))
    areas = territories.station_areas(territories.territory_areas(read_table(spark, small_dir, "station_territories")))
    combined = risk.combined_risk(risk.station_risk(clean, areas))
    got = {(r.var_a, r.var_b): r for r in weather.risk_correlation(monthly, combined).collect()}
    m = monthly.toPandas()
    first = m[m.file_name == m.file_name.min()].drop(columns="file_name")
    joined = combined.toPandas().merge(first, on=["year", "month"], how="left")
    cols = weather.MONTHLY_MEASURES + weather.RISK_SCORES
    assert len(got) == len(cols) ** 2
    for a in cols:
        for b in cols:
            pair = pd.DataFrame({"a": joined[a], "b": joined[b]}).dropna().astype(float)
            r = got[(a, b)]
            assert r.n == len(pair)
            if len(pair) < 2 or pair.a.std() == 0 or pair.b.std() == 0:
                assert r.r is None
            else:
                assert r.r == pytest.approx(np.corrcoef(pair.a, pair.b)[0, 1], abs=1e-9)


def test_yearly_trend_and_describe_match_pandas(spark, small_dir):
    from firescope.plans import incident_reports
    clean = incidents.clean_incidents(read_table(spark, small_dir, "incident_exports"))
    c = clean.toPandas()
    c["year"] = c.creation_date.map(lambda d: d.year)
    counts = c.groupby(["desc_group_english", "year"]).size().reset_index(name="n")
    got = incident_reports.yearly_fire_trend(clean).toPandas()
    for cat, g in counts.groupby("desc_group_english"):
        slope, intercept = np.polyfit(g.year, g.n, 1)
        gg = got[got.desc_group_english == cat]
        assert gg.slope.iloc[0] == pytest.approx(slope) and gg.intercept.iloc[0] == pytest.approx(intercept)
    d = {r.measure: r for r in incident_reports.station_month_describe(clean).collect()}
    c["month"] = c.creation_date.map(lambda x: x.month)
    panel = c.groupby(["year", "month", "caserne"]).agg(fc=("nombre_unites", "size"), med=("nombre_unites", "median"))
    assert d["fire_count"].mean == pytest.approx(panel.fc.mean())
    assert d["median_nombre_unites"].p75 == pytest.approx(np.percentile(panel.med, 75))
    assert d["median_nombre_unites"].std == pytest.approx(panel.med.std(ddof=1))
