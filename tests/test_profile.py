"""Profile statistics on built rows with a constant column and gaps."""

from __future__ import annotations

import numpy as np
import pandas as pd

from depsight.operators import profile


def test_correlations_tolerate_constant_columns(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    rows = [(float(a), float(b), 7.0, None if i % 17 == 0 else float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double, flat double, gappy double")
    got = {(r.col_a, r.col_b): r.r for r in profile.pearson_matrix(df, ["x", "y", "flat", "gappy"]).collect()}
    keep = [i for i in range(200) if i % 17 != 0]
    assert abs(got[("x", "y")] - np.corrcoef(x[keep], y[keep])[0, 1]) < 1e-12
    assert got[("x", "flat")] is None and got[("flat", "flat")] is None
    sp = {(r.col_a, r.col_b): r.rho for r in profile.spearman_matrix(df, ["x", "y", "flat"]).collect()}
    assert sp[("flat", "x")] is None
    rx, ry = np.argsort(np.argsort(x)), np.argsort(np.argsort(y))
    assert abs(sp[("y", "x")] - np.corrcoef(rx, ry)[0, 1]) < 1e-12


def test_rank_correlations_match_pandas_with_ties_gaps_and_repeated_rows(spark):
    rng = np.random.default_rng(9)
    table = pd.DataFrame({"a": rng.integers(0, 5, 300).astype(float), "b": rng.normal(size=300), "flat": 2.0,
                          "c": rng.integers(0, 40, 300).astype(float)})
    table["gappy"] = table["a"] + rng.normal(size=300)
    table.loc[::7, "gappy"] = None
    table["none"] = np.nan
    table = pd.concat([table, table.head(50)], ignore_index=True)
    df = spark.createDataFrame(table.astype(object).where(table.notna(), None).values.tolist(),
                               ", ".join(f"{c} double" for c in table))
    got = {(r.col_a, r.col_b): r for r in profile.spearman_matrix(df, list(table)).collect()}
    assert len(got) == 15
    for (a, b), r in got.items():
        both = table[[a, b]].dropna()
        assert r.n == len(both)
        if "flat" in (a, b) or "none" in (a, b):
            assert r.rho is None
        else:
            assert abs(r.rho - both[a].rank().corr(both[b].rank())) < 1e-12
    assert all(r.n == 0 and r.rho is None for r in profile.spearman_matrix(df.limit(0), list(table)).collect())
