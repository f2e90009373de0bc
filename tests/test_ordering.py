"""Global-order helpers, the balanced sample and the bootstrap against direct Python versions.

The rows are built here: one hot group holding most rows, ties between
groups, a null group and more ranges than some groups have rows, so range
cuts fall inside and between groups.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from depsight.functions.ordering import group_quantiles, group_row_index, neighbours, row_index, running, running_total
from depsight.operators import causal


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        out.append((g, rng.randint(0, 400), f"k{i:05d}"))
    return out


def test_row_index_is_the_sorted_position(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, k string")
    got = {r.k: r.pos for r in row_index(df, ["v", "k"], "pos", partitions=7).collect()}
    want = {k: i for i, (_, _, k) in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == want


def test_group_row_index_counts_within_each_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, k string")
    got = {r.k: r.i for r in group_row_index(df, ["g"], ["v", "k"], "i").collect()}
    groups = defaultdict(list)
    for g, v, k in rows:
        groups[g].append((v, k))
    want = {k: i for members in groups.values() for i, (_, k) in enumerate(sorted(members))}
    assert got == want


def test_running_total_matches_cumulative_sum(spark):
    rng = random.Random(3)
    rows = [(float(v), rng.randint(1, 9)) for v in rng.sample(range(-500, 500), 600)]
    df = spark.createDataFrame(rows, "value double, c int")
    got = {r.value: r.cum for r in running_total(df, "value", "c", "cum", partitions=5).collect()}
    acc, want = 0, {}
    for v, c in sorted(rows):
        acc += c
        want[v] = acc
    assert got == want


def test_running_values_carry_over_ranges_within_a_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, k string").withColumn("one", F.lit(1))
    sums = {r.k: r.upto for r in running(df, ["g"], ["v", "k"], F.sum, "one", "upto").collect()}
    most = {r.k: r.upto for r in running(df, ["g"], ["k"], F.max, "v", "upto").collect()}
    groups = defaultdict(list)
    for g, v, k in rows:
        groups[g].append((v, k))
    for members in groups.values():
        assert [sums[k] for _, k in sorted(members)] == list(range(1, len(members) + 1))
        top = -1
        for v, k in sorted(members, key=lambda m: m[1]):
            top = max(top, v)
            assert most[k] == top


def test_group_quantiles_match_numpy(spark):
    import numpy as np

    rows = _rows() + [("single", 7, "x"), ("empty", None, "y")]
    shares = [0.0, 0.25, 1 / 3, 0.5, 0.99, 1.0]
    found = {r.g: (r.n, r.q) for r in group_quantiles(
        spark.createDataFrame(rows, "g string, v int, k string"), "g", "v", shares).collect()}
    groups = defaultdict(list)
    for g, v, _ in rows:
        if v is not None:
            groups[g].append(v)
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g][0] == len(values)
        assert np.allclose(found[g][1], np.quantile(values, shares))


def test_neighbours_finds_previous_and_next_candidate(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        g = "hot" if i % 3 else rng.choice(["x", "y"])
        kind = 0 if rng.random() < 0.4 else 1
        rows.append((g, rng.randint(0, 300) / 10.0, kind, f"p{i:05d}" if kind == 0 else None))
    df = spark.createDataFrame(rows, "g string, o double, kind int, payload string")
    out = neighbours(df, ["g"], "o", "kind", "payload", partitions=6).filter("kind = 1").collect()
    cands = defaultdict(list)
    where = {}
    for g, o, kind, p in rows:
        if kind == 0:
            cands[g].append(o)
            where[p] = o
    assert len(out) == sum(1 for r in rows if r[2] == 1)
    for r in out:
        before = [o for o in cands[r.g] if o <= r.o]
        after = [o for o in cands[r.g] if o > r.o]
        # equal order values may carry any of their payloads, so compare positions
        assert where.get(r.prev) == (max(before) if before else None)
        assert where.get(r.next) == (min(after) if after else None)


def test_balanced_sample_keeps_smaller_class_and_equal_share_of_larger(spark):
    rng = random.Random(5)
    rows = []
    for i in range(2000):
        t = "hot" if i % 4 else rng.choice(["p", "q"])
        treated = 1 if rng.random() < (0.2 if t == "hot" else 0.7) else 0
        rows.append((f"pkg{i:05d}", f"org/repo{i:05d}", t, treated))
    df = spark.createDataFrame(rows, "package_name string, github_repo string, treatment string, treated int")
    cols = ["package_name", "github_repo", "treatment", "treated"]
    first = sorted(tuple(r) for r in causal.balanced_sample(df).select(*cols).collect())
    again = sorted(tuple(r) for r in causal.balanced_sample(df.repartition(13)).select(*cols).collect())
    assert first == again
    size = defaultdict(lambda: [0, 0])
    for _, _, t, tr in rows:
        size[t][tr] += 1
    got = defaultdict(lambda: [0, 0])
    for _, _, t, tr in first:
        got[t][tr] += 1
    for t, (c0, c1) in size.items():
        m = min(c0, c1)
        assert got[t] == [m, m]
        smaller = 0 if c0 <= c1 else 1
        kept = {r[0] for r in first if r[2] == t and r[3] == smaller}
        assert kept == {r[0] for r in rows if r[2] == t and r[3] == smaller}


@pytest.mark.parametrize("exact_rows", [causal.EXACT_ROWS, 100, 0])
def test_bootstrap_interval_matches_exact_resampling(spark, exact_rows):
    import numpy as np

    rng = np.random.default_rng(1)
    rows = []
    for cell, n, shift in [("big", 400, 1.5), ("small", 40, 0.0)]:
        for i in range(n):
            treated = int(rng.random() < 0.5)
            rows.append((cell, f"pkg{cell}{i:04d}", "org/r", treated, float(rng.normal(shift * treated, 2.0))))
    rows.append(("one_class", "solo", "org/r", 1, 3.0))  # a cell with a single class has no interval
    df = spark.createDataFrame(rows, "cell string, package_name string, github_repo string, treated int, y double")
    ci, _ = causal.bootstrap(df, ["cell"], 2000, 42, exact_rows)
    got = {r.cell: r for r in ci.collect()}
    assert "one_class" not in got
    for cell in ["big", "small"]:
        y = np.array([r[4] for r in rows if r[0] == cell])
        t = np.array([r[3] for r in rows if r[0] == cell])
        effects = []
        for _ in range(20000):
            pick = rng.integers(0, len(y), len(y))
            tt, yy = t[pick], y[pick]
            if tt.min() == tt.max():
                continue
            effects.append(yy[tt == 1].mean() - yy[tt == 0].mean())
        lo, hi = np.percentile(effects, [2.5, 97.5])
        margin = 0.1 * (hi - lo)
        assert abs(got[cell].ci_low - lo) <= margin and abs(got[cell].ci_high - hi) <= margin
        assert got[cell].replicates == 2000

