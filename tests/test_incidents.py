import glob
import os

import pandas as pd
import pytest

from firescope.plans import incidents
from firescope.session import folder_state, input_key, shared_root
from firescope.sources.tables import SCHEMAS, read_table
from tests.reference_impl import iso_day


def pandas_clean(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.copy()
    df["creation_date"] = df["creation_date_time"].map(iso_day)
    df = df[df["creation_date"].notna()].copy()
    df["rank"] = df["source_file"].map({s: i for i, s in enumerate(incidents.SOURCE_ORDER)})
    df = df.sort_values(["rank", "line_no"]).drop_duplicates(["incident_nbr", "creation_date"], keep="first")
    df["description_groupe"] = df["description_groupe"].replace(incidents.FIRE_GROUP_LABELS)
    df["desc_group_english"] = df["description_groupe"].map(incidents.FIRE_GROUP_ENGLISH)
    df = df[incidents.CLEAN_COLUMNS].dropna()
    df["nom_ville"] = df["nom_ville"].replace(incidents.TOWN_ALIASES)
    df["nom_arrond"] = df["nom_arrond"].replace(incidents.BOROUGH_ALIASES)
    df = df[df["creation_date"].map(lambda d: d.year) < 2025]
    return df


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_incidents_matches_pandas(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = read_table(spark, base, "incident_exports")
    got = incidents.clean_incidents(raw).toPandas()
    want = pandas_clean(pd.read_parquet(os.path.join(base, "incident_exports.parquet")))
    key = ["incident_nbr", "creation_date"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in incidents.CLEAN_COLUMNS:
        if pd.api.types.is_numeric_dtype(want[c]):
            assert list(got[c].astype(float)) == list(want[c].astype(float)), c
        else:
            assert list(got[c].astype(str)) == list(want[c].astype(str)), c


def test_first_copy_with_null_vanishes(spark):
    # Made-up rows: the oldest export has a null station, a later one is complete.
    rows = [
        (1, "interventions_2015_2022.csv", 5, "2010-05-01T10:00:00", "Feu de poubelle", "AUTREFEU",
         7, "Côte aux Pins", "B", 1, 45.5, -73.6, 2.0, None, None),
        (1, "interventions_2005_2014.csv", 9, "2010-05-01 10:00:00", "Feu de poubelle", "AUTREFEU",
         None, "Côte aux Pins", "B", 1, 45.5, -73.6, 2.0, None, None),
        (2, "interventions_2005_2014.csv", 3, "2011-02-30T10:00:00", "Feu", "INCENDIE",
         7, "X", "B", 1, 45.5, -73.6, 2.0, None, None),
        (3, "interventions_courant.csv", 1, "2012-01-01T01:02:03.000-05:00", "Feu", "INCENDIE",
         7, "St-Ours-du-Lac", "St-Rémi", 1, 45.5, -73.6, 2.0, None, None),
        (4, "interventions_courant.csv", 2, "2025-01-01T01:02:03", "Feu", "INCENDIE",
         7, "X", "B", 1, 45.5, -73.6, 2.0, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["incident_exports"])
    out = {r.incident_nbr: r for r in incidents.clean_incidents(df).collect()}
    assert set(out) == {3}
    assert out[3].nom_ville == "Saint-Ours-du-Lac" and out[3].nom_arrond == "Saint-Rémi"
    assert out[3].desc_group_english == "Building fire"
    assert [r.incident_nbr for r in incidents.quarantine(df).collect()] == [2]


def test_group_counts_and_null_audit_match_pandas(spark, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "incident_exports.parquet"))
    df = raw.copy()
    df["creation_date"] = df["creation_date_time"].map(iso_day)
    df = df[df["creation_date"].notna()].copy()
    df["rank"] = df["source_file"].map({s: i for i, s in enumerate(incidents.SOURCE_ORDER)})
    kept = df.sort_values(["rank", "line_no"]).drop_duplicates(["incident_nbr", "creation_date"], keep="first")
    spark_raw = read_table(spark, small_dir, "incident_exports")
    audit = {r.column_name: r for r in incidents.null_audit(spark_raw).collect()}
    assert set(audit) == set(incidents.AUDIT_COLUMNS)
    for c in incidents.AUDIT_COLUMNS:
        assert audit[c].null_count == kept[c].isna().sum()
        assert audit[c].incomplete_rows == kept[incidents.AUDIT_COLUMNS].isna().any(axis=1).sum()
        assert audit[c].total_rows == len(kept)
    labels = kept["description_groupe"].replace(incidents.ALL_GROUP_LABELS)
    want = labels.value_counts().to_dict()
    got = {r.description_groupe: (r.desc_group_english, r.n) for r in incidents.group_counts(spark_raw).collect()}
    assert {k: v[1] for k, v in got.items()} == want
    for k, (eng, _) in got.items():
        assert eng == incidents.ALL_GROUP_ENGLISH.get(k)


def test_clean_incidents_store_no_table_of_all_calls(spark, tmp_path):
    # A folder of its own: made-up rows, one fire and one other call.
    rows = [(n, "interventions_courant.csv", n, "2012-01-01T01:02:03", "Appel", group, 7, "X", "B", 1, 45.5, -73.6, 2.0, None, None)
            for n, group in enumerate(("INCENDIE", "SANS FEU"))]
    spark.createDataFrame(rows, SCHEMAS["incident_exports"]).write.parquet(f"{tmp_path}/incident_exports.parquet")
    assert [r.incident_nbr for r in incidents.run_clean_incidents(spark, str(tmp_path)).collect()] == [0]
    key = input_key(str(tmp_path), folder_state(spark, str(tmp_path)))
    stored = {path.split("/")[-2] for path in glob.glob(f"{shared_root(spark)}/tables/*/*/{key}")}
    assert stored == {"clean_incidents", "incident_quarantine"}
