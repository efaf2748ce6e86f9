import os
import re

import numpy as np
import pandas as pd
import pytest

from firescope.plans import parcels
from firescope.sources.tables import read_table


def pandas_clean(units: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
    df = units.copy()
    df["geometry"] = df["geometry"].map(lambda g: repr(g))
    df = df.drop_duplicates()
    df = df.dropna(subset=["nom_rue", "civique_de", "civique_fi"])
    df["str_name"] = df["nom_rue"].map(lambda s: re.sub(r"\(.*?\)", "", s))
    df["num"] = df["id_uev"].astype("int64")
    df = df.sort_values("num").drop_duplicates(["civique_fi", "str_name", "municipali"], keep="first")
    df = df[df.annee_cons.notna() & df.annee_cons.between(1678, 2262)]
    df["bld_age"] = 2025 - df.annee_cons
    bands = [(0, "<20"), (20, "20-50"), (50, "50-100"), (100, "100-150"), (150, "150-200"),
             (200, "200-250"), (250, "250-300"), (300, ">300")]

    def band(a):
        for i, (lo, label) in enumerate(bands):
            hi = bands[i + 1][0] if i + 1 < len(bands) else np.inf
            if lo <= a < hi:
                return label
        return None

    df["age_gr"] = df.bld_age.map(band)
    df["use_code"] = pd.to_numeric(df.code_utili, errors="coerce")
    first = codes.sort_values("use_description").drop_duplicates("use_code")
    df = df.merge(first, on="use_code", how="left")
    df["muni_name"] = pd.to_numeric(df.municipali, errors="coerce").map(parcels.MUNICIPALITIES)
    return df


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_parcels_matches_pandas(spark, folder):
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    units = pd.read_parquet(os.path.join(small_dir, "property_units.parquet"))
    codes = pd.read_parquet(os.path.join(small_dir, "use_codes.parquet"))
    want = pandas_clean(units, codes)
    got = parcels.clean_parcels(read_table(spark, small_dir, "property_units"),
                                read_table(spark, small_dir, "use_codes")).toPandas()
    assert sorted(got.uev_id) == sorted(want.id_uev.str.lower())

    def norm(v):
        return None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v).lower()

    # Groups where the smallest id is shared by two different rows keep either;
    # compare the others only.
    raw = units.dropna(subset=["nom_rue", "civique_de", "civique_fi"]).copy()
    raw["str_name"] = raw["nom_rue"].map(lambda v: re.sub(r"\(.*?\)", "", v))
    raw["num"] = raw["id_uev"].astype("int64")
    raw["geometry"] = raw["geometry"].map(repr)
    raw = raw.drop_duplicates(subset=[c for c in units.columns])
    lowest = raw.groupby(["civique_fi", "str_name", "municipali"], dropna=False)["num"].transform("min")
    tied = raw[raw.num == lowest].groupby(["civique_fi", "str_name", "municipali"], dropna=False).filter(
        lambda g: len(g) > 1)
    ambiguous = set(tied.id_uev.str.lower())
    got = got[~got.uev_id.isin(ambiguous)]
    want = want[~want.id_uev.str.lower().isin(ambiguous)]
    got_rows = sorted((r.uev_id, int(r.bld_age), r.age_gr, r.str_name, norm(r.muni_name), norm(r.use_des))
                      for r in got.itertuples())
    want_rows = sorted((r.id_uev.lower(), int(r.bld_age), r.age_gr, r.str_name.lower(), norm(r.muni_name),
                        norm(r.use_description)) for r in want.itertuples())
    assert got_rows == want_rows
    # Every vertex lies in degrees near the city.
    lons = [p["x"] for g_ in got.geometry for ring in g_ for p in ring]
    assert min(lons) > -75 and max(lons) < -72


def _centroid(rings):
    a_tot = mx = my = 0.0
    for k, ring in enumerate(rings):
        pts = [(p["x"], p["y"]) for p in ring]
        a = cx = cy = 0.0
        for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
            c = x1 * y2 - x2 * y1
            a += c
            cx += (x1 + x2) * c
            cy += (y1 + y2) * c
        sign = np.sign(a) * (1 if k == 0 else -1)
        a_tot += a * sign
        mx += cx * sign
        my += cy * sign
    return (mx / (3 * a_tot), my / (3 * a_tot)) if a_tot != 0 else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_territory_buildings_matches_pandas(spark, folder):
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    from tests.reference_impl import even_odd_contains
    full = parcels.clean_parcels_full(read_table(spark, small_dir, "property_units"),
                                      read_table(spark, small_dir, "use_codes")).toPandas()
    terr = read_table(spark, small_dir, "station_territories").collect()
    limits = pd.read_parquet(os.path.join(small_dir, "municipal_limits.parquet"))
    got = parcels.territory_buildings(
        parcels.clean_parcels_full(read_table(spark, small_dir, "property_units"),
                                   read_table(spark, small_dir, "use_codes")),
        read_table(spark, small_dir, "station_territories"),
        read_table(spark, small_dir, "municipal_limits")).toPandas().set_index("objectid")
    rows = []
    for r in full.itertuples():
        c = _centroid(r.geometry_mtm8)
        if c is None:
            continue
        for t in terr:
            if any(even_odd_contains(c[0], c[1], [[(p.x, p.y) for p in ring[:-1]] for ring in poly], tol=1e-4)
                   for poly in t.geometry):
                rows.append({"objectid": t.objectid, "name": t.nom_cas_ad, "num": float(r.uev_num),
                             "flrs": r.flrs_agnd, "age": r.bld_age, "dist": r.dist_id, "muni": r.muni_name})
    df = pd.DataFrame(rows)
    assert set(got.index) == set(df.objectid)
    for oid, g in df.groupby("objectid"):
        row = got.loc[oid]
        g = g.sort_values("num")
        assert row.n_parcels == len(g)
        assert row.bld_age_mean == pytest.approx(g.age.mean())
        assert (pd.isna(row.flrs_agnd_mean) and g.flrs.isna().all()) or row.flrs_agnd_mean == pytest.approx(g.flrs.mean())
        muni = g.muni.dropna().iloc[0] if g.muni.notna().any() else None
        assert row.muni_name_first == muni
        dist = g.dist.dropna().iloc[0] if g.dist.notna().any() else None
        if dist == "rem99":
            codes = limits[limits.nom.notna() & (limits.nom.str.lower() == muni)].codemamh
            dist = codes.max() if len(codes) else None
        assert row.dist_id_first == dist
