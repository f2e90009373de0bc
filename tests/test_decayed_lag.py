"""Exponentially weighted lag means against a direct Python version."""

from __future__ import annotations

import datetime as dt
import math

from depsight.operators import lag


def test_decayed_means_weight_by_half_life(spark):
    d0, d1 = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
    intervals = spark.createDataFrame(
        [("a", d0, d1), ("b", d0, d1), ("c", d0, d1), ("empty", d0, d1)],
        "package_name string, snapshot_start timestamp, snapshot_end timestamp")
    per_dep = [("a", d0, 0.0, 10.0), ("a", d0, 360.0, 0.0), ("a", d0, 90.0, None),
               ("b", d0, 5.0, 5.0),
               ("c", d0, 1.0e6, 2.0e6)]  # lags far beyond any real date: every weight underflows
    df = spark.createDataFrame(per_dep, "package_name string, snapshot_start timestamp, ttu double, ttr double")
    got = {r.package_name: (r.avg_ttu, r.avg_ttr) for r in lag.decayed_lag_metrics(intervals, df).collect()}

    def mean(vals):
        w = [0.5 ** (v / 180.0) for v in vals]
        return sum(a * b for a, b in zip(w, vals)) / sum(w) if sum(w) > 0 else None

    assert set(got) == {"a", "b", "c"}
    assert math.isclose(got["a"][0], mean([0.0, 360.0, 90.0]), rel_tol=1e-12)
    assert math.isclose(got["a"][1], mean([10.0, 0.0]), rel_tol=1e-12)
    assert got["b"] == (5.0, 5.0)
    assert got["c"] == (None, None)
