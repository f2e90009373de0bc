"""Graph, upgrade, adoption, practice, score and name jobs against direct versions, on small rows made up for the tests."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from depsight.functions.versions import version_sort_key
from depsight.operators import lag, names, network, panel, shifts, upgrades
from depsight.session import checkpoint_root, ship_package

LINKS = "source string, target string"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)
    checkpoint_root(spark)


def random_links(seed: int, nodes: int, count: int) -> set[tuple[str, str]]:
    rng = random.Random(seed)
    found = {(f"p{rng.randrange(nodes)}", f"p{rng.randrange(nodes)}") for _ in range(count)}
    return {(a, b) for a, b in found if a != b}


GRAPHS = [random_links(1, 30, 40), random_links(2, 25, 70), {("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "d")}, {("a", "b")}]


@pytest.mark.parametrize("links", GRAPHS)
def test_importance_is_where_a_random_walk_settles(spark, links):
    nodes = sorted({n for link in links for n in link})
    at, move = {n: i for i, n in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        move[at[a], at[b]] = 1
    out = move.sum(axis=1, keepdims=True)
    walk = np.where(out > 0, 0.85 * move / np.maximum(out, 1) + 0.15 / len(nodes), 1 / len(nodes))
    want = np.full(len(nodes), 1 / len(nodes))
    for _ in range(400):
        want = want @ walk
    found = {r.package_name: r.importance for r in network.importance(spark.createDataFrame(sorted(links), LINKS)).collect()}
    assert found == pytest.approx(dict(zip(nodes, want)), rel=1e-8) and sum(found.values()) == pytest.approx(1)


@pytest.mark.parametrize("links", GRAPHS)
def test_cycles_are_the_groups_that_reach_each_other(spark, links):
    after = defaultdict(set)
    for a, b in links:
        after[a].add(b)

    def reach(node):
        seen, left = set(), [node]
        while left:
            for n in after[left.pop()] - seen:
                seen.add(n)
                left.append(n)
        return seen
    reached = {n: reach(n) for link in links for n in link}
    groups = {n: sorted(m for m in reached[n] if n in reached[m]) for n in reached}
    want = {(n, g[0], len(g)) for n, g in groups.items() if len(g) > 1}
    assert {tuple(r) for r in network.dependency_cycles(spark.createDataFrame(sorted(links), LINKS)).collect()} == want


@pytest.mark.parametrize("links", GRAPHS)
def test_cores_match_peeling(spark, links):
    around = defaultdict(set)
    for a, b in links:
        around[a].add(b)
        around[b].add(a)
    want, left, k = {}, {n: set(ns) for n, ns in around.items()}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        want[node] = (len(around[node]), k)
        for n in left.pop(node):
            left[n].discard(node)
    found = network.dependency_core(spark.createDataFrame(sorted(links), LINKS)).collect()
    assert {r.package_name: (r.neighbours, r.core) for r in found} == want


def test_graph_jobs_accept_an_empty_graph(spark):
    none = spark.createDataFrame([], LINKS)
    for job in (network.importance, network.dependency_cycles, network.dependency_core):
        assert job(none).count() == 0


DEPENDENCIES = ("SnapshotAt timestamp_ntz, System string, Name string, Version string, "
                "Dependency struct<System: string, Name: string, Version: string>, MinimumDepth long")


def row(day: int, name: str, dep: str | None, version: str | None, depth: int = 1, own: str = "1", system: str = "PYPI"):
    return datetime(2023, 1, 1) + timedelta(days=day), system, name, own, ("PYPI", dep, version), depth


def test_direct_links_come_from_the_newest_snapshot_with_direct_rows(spark):
    rows = [row(0, "old", "x", "1"), row(1, "a", "b", None), row(1, "a", "b", "1"), row(1, "a", "a", "1"), row(1, "a", None, "1"),
            row(1, "a", "c", "1", depth=2), row(2, "a", "c", "1", depth=2), row(2, "m", "c", "1", system="NPM")]
    assert network.direct_links(spark.createDataFrame(rows, DEPENDENCIES)).collect() == [("a", "b")]


def test_maintainers_keep_missing_and_empty_lists_apart(spark):
    projects = spark.createDataFrame([("PYPI", "a", "1", "GITHUB", "o/a"), ("PYPI", "a", "2", "GITHUB", "o/b"), ("PYPI", "b", "1", "GITHUB", "o/c"),
                                      ("PYPI", "c", "1", "GITHUB", "o/d"), ("PYPI", "d", "1", "GITLAB", "o/a")],
                                     "System string, Name string, Version string, ProjectType string, ProjectName string")
    stats = spark.createDataFrame([("o/a", datetime(2020, 1, 1), ["x", None, "y"]), ("o/b", datetime(2021, 1, 1), ["x"]), ("o/c", None, []),
                                   ("o/d", None, None)], "github_repo string, pushed_at timestamp_ntz, contributors array<string>")
    found = {r[0]: r[1:] for r in network.maintainers(projects, stats).collect()}
    assert found == {"a": (2, datetime(2021, 1, 1)), "b": (0, None), "c": (None, None)}


def advisory(package: str, version: str, *ids: str | None):
    body = {"vulns": [{"id": i, "affected": [{"package": {"name": package}}]} for i in ids]}
    return package, version, json.dumps(body)


ADVISORIES = "package_name string, version string, body string"


def test_safe_upgrades_take_the_nearest_release_known_to_be_safe(spark):
    versions = ["1.0", "1.1", "1.2rc1", "1.2", "1.2.0", "1.9", "1.10.dev1", "1.10", "2.0+abc", "3.0"]
    catalog = spark.createDataFrame([("lib", v, datetime(2020, 1, i + 1)) for i, v in enumerate(versions)],
                                    "package_name string, version string, released_at timestamp_ntz")
    catalog = catalog.withColumn("vkey", upgrades.version_key(F.col("version")))
    known = [advisory("lib", "1.0", "A", "A", None), advisory("lib", "1.1", "A", "B"), advisory("lib", "1.2rc1"), advisory("lib", "1.2.0"),
             ("lib", "1.9", "[]"), ("lib", "1.10", None), advisory("lib", "1.10.dev1"), advisory("lib", "2.0+abc"), advisory("lib", "1.9", "C"),
             advisory("lib", "3.0", "D"), advisory("lib", "latest", "E")]
    uses = [row(0, f"app{i}", "lib", v) for i, v in enumerate(["1.0", "1.1", "1.2", "1.9", "3.0", "latest"])]
    found = upgrades.safe_upgrades(spark.createDataFrame(uses, DEPENDENCIES), catalog, spark.createDataFrame(known, ADVISORIES)).collect()
    assert {r.dep_version: (r.advisories, r.safe_version, r.safe_released_at and r.safe_released_at.day) for r in found} == {
        "1.0": (1, "1.2.0", 5), "1.1": (2, "1.2.0", 5), "1.9": (1, "2.0+abc", 9), "3.0": (1, None, None), "latest": (1, None, None)}


def test_stable_versions_are_told_from_pre_releases(spark):
    from packaging.version import Version
    texts = ["1.0", "v1.0", "1.0a1", "1.0-beta.2", "1.0c3", "1.0.post2", "1.0-r4", "1.0.rev4", "1.0.post1.dev2", "1!2.0", "1.0+abc.dev", "2.0preview1", "3.0RC1"]
    assert all(version_sort_key(t) for t in texts)
    found = spark.createDataFrame([(t,) for t in texts], "v string").select("v", upgrades.is_stable(F.col("v"))).collect()
    assert {r[0]: r[1] for r in found} == {t: not Version(t).is_prerelease for t in texts}


def test_advisories_spread_over_all_depths_and_count_downloads_once(spark):
    rows = [row(0, "a", "lib", "1"), row(0, "a", "lib", "1", depth=3), row(0, "b", "lib", "2", depth=2), row(0, "c", "lib", "9"), row(1, "b", "lib", "1")]
    loads = spark.createDataFrame([("a", "1", 5), ("a", "2", 6), ("c", "1", 9)], "package_name string, package_version string, total_downloads long")
    known = spark.createDataFrame([advisory("lib", "1", "A", "B", None), advisory("lib", "2", "A"), advisory("lib", "1", "A")], ADVISORIES)
    found = upgrades.advisory_spread(spark.createDataFrame(rows, DEPENDENCIES), known, loads).collect()
    assert {(r.SnapshotAt.day, r.advisory_id): tuple(r[3:]) for r in found} == {
        (1, "A"): (2, 1, 11), (1, "B"): (1, 1, 11), (2, "A"): (1, 1, 0), (2, "B"): (1, 1, 0)}


def test_cases_end_with_adoption_or_the_last_snapshot(spark):
    rows = [row(0, "a", "lib", "1"), row(10, "a", "lib", "1"), row(30, "a", "lib", "2"), row(40, "a", "lib", "1"),   # adopted after 25 days
            row(0, "b", "lib", "1"), row(30, "b", "lib", "1"),                                                      # never adopted
            row(0, "c", "lib", "1"), row(3, "c", "lib", "2"),                                                       # over before the fix
            row(10, "d", "lib", "2"), row(20, "d", "lib", "1"), row(20, "d", "lib", "2")]                            # both releases at once
    fixes = spark.createDataFrame([("lib", "1", "A", "2", datetime(2023, 1, 6)), ("lib", "1", "A", "3", datetime(2023, 2, 6)), ("lib", "1", "B", "3", None)],
                                  "package_name string, version string, advisory_id string, fixed_version string, fix_released_at timestamp_ntz")
    cases = upgrades.fix_cases(spark.createDataFrame(rows, DEPENDENCIES), spark.createDataFrame([advisory("lib", "1", "A", "B")], ADVISORIES), fixes)
    assert sorted(map(tuple, cases.collect())) == [("a", 25, True), ("b", 25, False), ("d", 0, False)]


def test_waiting_curves_count_the_censored(spark):
    cases = spark.createDataFrame([("a", 1, True), ("a", 1, False), ("b", 2, True), ("b", 5, True), ("c", 5, True), ("c", 3, False)],
                                  "package_name string, days long, adopted boolean")
    found = upgrades.waiting_curves(cases, spark.createDataFrame([("a", "treated"), ("b", "control")], "package_name string, arm string")).collect()
    curve = {(r.arm, r.days): (r.at_risk, r.adopted, r.censored, round(r.waiting_share, 9)) for r in found}
    assert curve == {("all", 1): (6, 1, 1, round(5 / 6, 9)), ("all", 2): (4, 1, 0, round(5 / 6 * 3 / 4, 9)), ("all", 3): (3, 0, 1, round(5 / 8, 9)),
                     ("all", 5): (2, 2, 0, 0.0), ("treated", 1): (2, 1, 1, 0.5), ("control", 2): (2, 1, 0, 0.5), ("control", 5): (1, 1, 0, 0.0)}


def scan(rng: random.Random, repo: str, day: int, flags: dict[str, int], reason: str | None):
    checks = [(check, 10 * flags[name] or rng.choice([-1, 4]), None) for name, check in panel.PRACTICES.items()]
    return date(2023, 1, 1) + timedelta(days=day), (repo, None), [("SAST", 0, None), *checks, ("Vulnerabilities", 5, reason)]


SCANS = "date date, repo struct<name: string, commit: string>, checks array<struct<name: string, score: long, reason: string>>"


def test_practice_effects_match_a_regression_with_all_constants(spark):
    rng = random.Random(3)
    rows = []
    for repo in range(25):
        for day in rng.sample(range(8), rng.randrange(1, 8)):
            flags = {name: int(rng.random() < 0.5) for name in panel.PRACTICES}
            flags["license"] = int(repo % 2)                     # never switches within a repository
            flags["maintained"] = flags["ci_tests"]              # always moves together with another practice
            rows.append(scan(rng, f"github.com/O/r{repo}".upper() if day % 2 else f"github.com/o/r{repo}", day, flags,
                             f"{3 + day + repo + 2 * flags['contributors'] + rng.randrange(3)} known"))
    rows += rows[:3] + [scan(rng, None, 1, flags, "1"), (date(2023, 1, 1), ("x", None), None)]
    seen = panel.practice_observations(spark.createDataFrame(rows, SCANS))
    found = {r.practice: r for r in panel.practice_change_effects(spark, seen).collect()}
    data = [(r.repo, r.date, r.y, [r[n] for n in panel.PRACTICES]) for r in seen.collect()]
    repos, days = sorted({d[0] for d in data}), sorted({d[1] for d in data})
    x = np.array([d[3] + [float(d[0] == r) for r in repos] + [float(d[1] == t) for t in days] for d in data])
    y = np.array([d[2] for d in data])
    inverse = np.linalg.pinv(x.T @ x)
    beta = inverse @ x.T @ y
    scores = np.array([sum(x[i] * (y[i] - x[i] @ beta) for i, d in enumerate(data) if d[0] == r) for r in repos])
    spread = inverse @ scores.T @ scores @ inverse
    for i, name in enumerate(panel.PRACTICES):
        r = found[name]
        assert r.observations == len(data)
        assert r.switching_repos == sum(len({d[3][i] for d in data if d[0] == repo}) > 1 for repo in repos)
        if name in ("license", "maintained", "ci_tests"):
            assert r.effect is None and r.std_error is None
        else:
            assert (r.effect, r.std_error) == pytest.approx((beta[i], spread[i, i] ** 0.5), rel=1e-6)


def test_practice_effects_without_scans_are_unknown(spark):
    found = panel.practice_change_effects(spark, panel.practice_observations(spark.createDataFrame([], SCANS))).collect()
    assert len(found) == 11 and all(r[1:] == (None, None, 0, 0) for r in found)


def test_cuts_match_a_search_of_all_ways():
    rng = random.Random(5)

    def total(scores, cuts):
        edges = [0, *cuts, len(scores)]
        return sum(float(((p := np.array(scores[a:b])) - p.mean()) @ (p - p.mean())) for a, b in zip(edges, edges[1:])) + 3 * len(cuts)
    for _ in range(150):
        scores = [rng.choice([1.0, 4.0, 4.5, 8.0]) for _ in range(rng.randrange(1, 9))]
        ways = [list(c) for n in range(len(scores)) for c in combinations(range(1, len(scores)), n)]
        least = min(total(scores, c) for c in ways)
        want = min((len(c), c) for c in ways if total(scores, c) < least + 1e-9)[1]
        assert shifts.best_cuts(np.array(scores), 3.0) == want


def test_score_shifts_use_one_score_a_day(spark):
    rows = [(date(2023, 1, d), (name, None), score) for d, name, score in [
        (1, "github.com/O/r", 4.0), (2, "o/r", 4.0), (2, "o/r", 9.0), (9, "o/r", 8.0), (10, "o/r", 8.0), (11, "o/r", float("nan")), (12, "o/r", None),
        (1, "o/still", 5.0), (2, None, 5.0)]]
    found = shifts.score_shifts(spark.createDataFrame(rows, "date date, repo struct<name: string, commit: string>, score double")).collect()
    assert [tuple(r) for r in found] == [("o/r", date(2023, 1, 9), 4.0, 8.0)]


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        apart = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_lookalikes_are_one_slip_apart(spark):
    rng = random.Random(7)
    pool = sorted({"".join(rng.choice("abc𝒳é-") for _ in range(rng.randrange(0, 6))) for _ in range(150)})
    found = names.lookalikes(spark.createDataFrame([(n,) for n in pool], "name string")).collect()
    assert len(found) == len(set(found))
    assert {frozenset(r) for r in found} == {frozenset(p) for p in combinations(pool, 2) if one_slip(*p)}


def test_the_more_downloaded_lookalike_is_the_original(spark):
    versions = spark.createDataFrame([("PYPI", n) for n in ("Re_quests", "re.-quest", "re-quests", "flask", "flaks", "other")] + [("NPM", "flas")],
                                     "System string, Name string")
    loads = spark.createDataFrame([("re-quest", "1", 2), ("RE-QUESTS", "1", 4), ("re_quests", "1", 5)], "package_name string, package_version string, total_downloads long")
    assert [tuple(r) for r in names.lookalike_names(versions, loads).collect()] == [("re-quests", "re-quest", 9, 2), ("flaks", "flask", 0, 0)]


def test_affected_releases_need_their_own_name(spark):
    other = ("lib", "2", json.dumps({"vulns": [{"id": "A", "affected": [{"package": {"name": "LIB"}}]}]}))
    found = upgrades.affected_releases(spark.createDataFrame([advisory("lib", "1", "A"), advisory("lib", "1", "A"), other, ("lib", "3", None)], ADVISORIES))
    assert Counter(map(tuple, found.collect())) == {("lib", "1", "A"): 1}
    assert lag.ADVISORY_SCHEMA  # the same reading of advisories as the lag jobs


def test_laid_out_links_stay_in_place_when_joined_by_their_key(spark):
    links = network.laid_out(spark.createDataFrame(sorted(GRAPHS[1]), LINKS), "source")
    assert links.count() == len(GRAPHS[1])
    step = links.groupBy("target").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("target", "source").checkpoint()
    plan = links.hint("merge").join(step, "source")._jdf.queryExecution().executedPlan().toString()
    links.unpersist()
    assert plan.count("ENSURE_REQUIREMENTS") == 1  # only the step is shuffled
