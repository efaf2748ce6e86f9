import os

import numpy as np
import pandas as pd
import pytest

from firescope.operators.quantiles import quantiles, value_counts
from firescope.plans import profile


def test_quantiles_by_rank(spark):
    pick = np.random.default_rng(1)
    groups = {"a": pick.integers(0, 30, 500).astype(float), "b": pick.normal(size=400), None: np.array([3.0]), "c": np.array([2.0, 5.0])}
    rows = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    got = {r.k: r.qs for r in quantiles(value_counts(rows, ["k"], "v"), ["k"], "v", probs).collect()}
    assert got == {k: pytest.approx(list(np.quantile(values, probs))) for k, values in groups.items()}
    alone = quantiles(value_counts(rows.where("k = 'c'"), [], "v"), [], "v", [0.5]).collect()
    assert [r.qs for r in alone] == [[3.5]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_column_profile_matches_pandas(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.table_name, r.column_name): r for r in profile.run_column_profile(spark, base).collect()}
    seen = set()
    for name in profile.PROFILED_TABLES:
        table = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
        for column in table.columns.drop("geometry", errors="ignore"):
            row, values = got[name, column], table[column].dropna()
            seen.add((name, column))
            assert (row["count"], row.null_count) == (len(values), len(table) - len(values))
            if row.n_distinct is None:
                quarters = [row.min, row.q25, row.q50, row.q75, row.max]
                if len(values):
                    assert quarters == pytest.approx(list(np.quantile(values.astype(float), [0, 0.25, 0.5, 0.75, 1])))
                    assert row["mean"] == pytest.approx(values.astype(float).mean())
                else:
                    assert quarters == [None] * 5
                assert row.top is None and row.freq is None
            else:
                counts = values.astype(str).value_counts()
                assert (row.n_distinct, row["mean"], row.q50) == (len(counts), None, None)
                if len(counts):
                    assert (row.freq, row.top) == (counts.max(), min(counts[counts == counts.max()].index))
    assert seen == set(got)


def test_category_profile(spark):
    rows = spark.createDataFrame([("x", str(i), None, i) for i in range(5)] + [("", "0", None, 1)],
                                 "few string, many string, none string, number int")
    got = {(r.column_name, r.value, r.n) for r in profile.category_profile(rows, "made", max_distinct=5).collect()}
    assert got == {("few", "x", 5), ("few", "", 1)}
