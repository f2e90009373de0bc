"""The lag chain against a direct Python implementation over the same tables.

The reference implementation below loops over intervals and releases with
``packaging`` objects, the slow but obvious way; the Spark jobs must agree
with it row for row.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pandas as pd
import pytest
from packaging.requirements import InvalidRequirement, Requirement
from packaging.specifiers import InvalidSpecifier, SpecifierSet
from packaging.version import InvalidVersion, Version

from depsight.functions.versions import MARKER_ENVIRONMENT
from depsight.plans import cohort_jobs, lag_jobs
from depsight.plans.study import Study


def _ts(text):
    try:
        t = pd.Timestamp(text)
    except (ValueError, TypeError):
        return None
    if t is pd.NaT:
        return None
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return t.to_pydatetime()


def _version(text):
    try:
        return Version(text)
    except (InvalidVersion, TypeError):
        return None


def brute_catalog(root):
    reg = pd.read_parquet(os.path.join(root, "registry_payloads.parquet"))
    rows = set()
    for rec in reg.itertuples(index=False):
        if rec.version is not None:
            continue
        try:
            doc = json.loads(rec.body)
        except ValueError:
            continue
        releases = doc.get("releases") if isinstance(doc, dict) else None
        if not isinstance(releases, dict):
            continue
        for ver, files in releases.items():
            if not files or _version(ver) is None:
                continue
            t = _ts(files[0].get("upload_time"))
            if t is not None:
                rows.add((rec.package_name, ver, t))
    by_pkg = defaultdict(list)
    for pkg, ver, t in rows:
        by_pkg[pkg].append((ver, t))
    return by_pkg


def brute_requirements(root):
    reg = pd.read_parquet(os.path.join(root, "registry_payloads.parquet"))
    out = defaultdict(list)
    for rec in reg.itertuples(index=False):
        if rec.version is None:
            continue
        try:
            doc = json.loads(rec.body)
        except ValueError:
            continue
        info = doc.get("info") if isinstance(doc, dict) else None
        reqs = info.get("requires_dist") if isinstance(info, dict) else None
        for pos, text in enumerate(reqs or []):
            try:
                req = Requirement(text)
            except InvalidRequirement:
                continue
            if req.marker is not None and not req.marker.evaluate(dict(MARKER_ENVIRONMENT)):
                continue
            spec = ",".join(sorted(str(s) for s in req.specifier))
            out[(rec.package_name, rec.version)].append((pos, req.name, spec))
    return out


def _matches(spec, ver):
    if spec in ("", "*"):
        return True
    try:
        return SpecifierSet(spec, prereleases=True).contains(Version(ver), prereleases=True)
    except (InvalidSpecifier, InvalidVersion):
        return False


def _highest(cands):
    """Highest version; among equal versions the greatest text, as the jobs break ties."""
    best = None
    for ver, t in cands:
        key = (Version(ver), ver)
        if best is None or key > best[0]:
            best = (key, ver, t)
    return best


@pytest.fixture(scope="module")
def lag_results(spark, medium):
    Study.reset()
    history = cohort_jobs.cohort_dependency_history(spark, medium).toPandas()
    resolved = lag_jobs.resolved_dependencies(spark, medium).toPandas()
    ttu = lag_jobs.update_lag(spark, medium).toPandas()
    ttr = lag_jobs.remediation_lag(spark, medium).toPandas()
    metrics = lag_jobs.interval_lag_metrics(spark, medium).toPandas()
    fixes = lag_jobs.advisory_fixes(spark, medium).toPandas()
    return history, resolved, ttu, ttr, metrics, fixes


def brute_lags(root, history):
    catalog = brute_catalog(root)
    reqs = brute_requirements(root)
    times = defaultdict(set)
    for rec in history.itertuples(index=False):
        if rec.package_published_at is not None and not pd.isna(rec.package_published_at):
            times[rec.package_name].add(pd.Timestamp(rec.package_published_at).to_pydatetime())
    adv = pd.read_parquet(os.path.join(root, "advisory_payloads.parquet"))
    fix_at = defaultdict(list)
    for rec in adv.itertuples(index=False):
        doc = json.loads(rec.body)
        for vuln in (doc.get("vulns") or []):
            for aff in (vuln.get("affected") or []):
                if (aff.get("package") or {}).get("name") != rec.package_name:
                    continue
                for rng in (aff.get("ranges") or []):
                    for ev in (rng.get("events") or []):
                        if "fixed" in ev:
                            fv = _version(ev["fixed"])
                            hits = [(v, t) for v, t in catalog.get(rec.package_name, [])
                                    if fv is not None and Version(v) == fv]
                            best = _highest(hits)
                            if best is not None:
                                fix_at[(rec.package_name, rec.version)].append(best[2])
    out = {}
    for pkg, ts in times.items():
        ordered = sorted(ts)
        for start, end in zip(ordered, ordered[1:]):
            parent = _highest([(v, t) for v, t in catalog.get(pkg, []) if t <= start])
            if parent is None:
                continue
            for pos, dep, spec in reqs.get((pkg, parent[1]), []):
                cands = [(v, t) for v, t in catalog.get(dep, []) if t <= start and _matches(spec, v)]
                best = _highest(cands)
                if best is None:
                    continue
                dv = Version(best[1])
                higher = [t for v, t in catalog.get(dep, []) if Version(v) > dv and t < end]
                ttu = (end - max(start, min(higher))).total_seconds() / 86400 if higher else 0.0
                fx = [f for f in fix_at.get((dep, best[1]), []) if f <= end and max(start, f) < end]
                ttr = (end - max(start, min(fx))).total_seconds() / 86400 if fx else 0.0
                out[(pkg, start, pos)] = (parent[1], dep, best[1], ttu, ttr)
    return out


def test_resolution_and_lags_match_bruteforce(lag_results, medium):
    history, resolved, ttu, ttr, _, _ = lag_results
    expected = brute_lags(medium, history)
    got = {}
    merged = resolved.merge(ttu, on=["package_name", "snapshot_start", "position"]).merge(
        ttr, on=["package_name", "snapshot_start", "position"])
    for rec in merged.itertuples(index=False):
        got[(rec.package_name, pd.Timestamp(rec.snapshot_start).to_pydatetime(), rec.position)] = (
            rec.parent_version, rec.dep_name_x, rec.dep_version_x, rec.ttu, rec.ttr)
    assert set(got) == set(expected)
    for key, exp in expected.items():
        g = got[key]
        assert g[:3] == exp[:3], key
        assert g[3] == pytest.approx(exp[3], abs=1e-6), key
        assert g[4] == pytest.approx(exp[4], abs=1e-6), key
    assert len(expected) > 0


def test_interval_metrics_cover_every_interval(lag_results):
    history, _, ttu, ttr, metrics, _ = lag_results
    lengths = (pd.to_datetime(metrics.snapshot_end) - pd.to_datetime(metrics.snapshot_start)
               ).dt.total_seconds() / 86400
    assert (metrics.avg_ttu >= 0).all() and (metrics.avg_ttu <= lengths + 1e-9).all()
    assert (metrics.avg_ttr >= 0).all() and (metrics.avg_ttr <= lengths + 1e-9).all()
    n_times = history.dropna(subset=["package_published_at"]).groupby("package_name")[
        "package_published_at"].nunique()
    assert len(metrics) == int((n_times - 1).clip(lower=0).sum())


def test_hand_worked_lag_case(spark):
    """Interval 10 to 30 Jan: x at 1.0 (1.1 on 15 Jan, fix 1.2 on 25 Jan) and a current y."""
    from depsight.operators import lag
    f = spark.createDataFrame
    d = dt.datetime
    catalog = f([("x", "1.0", d(2024, 1, 1)), ("x", "1.1", d(2024, 1, 15)), ("x", "1.2", d(2024, 1, 25)),
                 ("y", "2.0", d(2024, 1, 1)), ("p", "1.0", d(2024, 1, 10))],
                "package_name string, version string, released_at timestamp_ntz")
    from depsight.functions.versions import version_key
    from pyspark.sql import functions as F
    catalog = catalog.withColumn("vkey", version_key(F.col("version")))
    intervals = f([("p", d(2024, 1, 10), d(2024, 1, 30))],
                  "package_name string, snapshot_start timestamp_ntz, snapshot_end timestamp_ntz")
    reqs = f([("p", "1.0", 0, "x", "<1.1"), ("p", "1.0", 1, "y", "")],
             "package_name string, version string, position int, dep_name string, specifier string")
    fixes = f([("x", "1.0", "A-1", "1.2", d(2024, 1, 25))],
              "package_name string, version string, advisory_id string, fixed_version string, "
              "fix_released_at timestamp_ntz")
    resolved = lag.resolved_dependencies(intervals, catalog, reqs)
    per_dep = lag.dependency_lags(resolved, catalog, fixes)
    rows = {r.dep_name: (r.ttu, r.ttr) for r in per_dep.collect()}
    assert rows == {"x": (15.0, 5.0), "y": (0.0, 0.0)}
    m = lag.interval_lag_metrics(intervals, per_dep).collect()[0]
    assert (m.avg_ttu, m.avg_ttr) == (7.5, 2.5)
