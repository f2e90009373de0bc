"""Periods of dependencies, reach of accounts and the fetch list of scanned repos, on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from depsight.operators import network, periods, repos
from depsight.plans import repo_jobs
from depsight.plans.study import Study
from depsight.sources.tables import SCHEMAS, read_table

DAYS = [datetime(2023, 1, 1) + timedelta(days=30 * i) for i in range(5)]


def dependency(day, name, dep, depth=1, system="PYPI"):
    return day, system, name, "1", dep and (system, dep, None), depth


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture
def history(spark):
    rng = random.Random(3)
    rows = [dependency(day, f"p{i}", rng.choice(["x", "y"]), rng.choice([1, None])) for day in DAYS for i in range(6) if rng.random() < 0.7]
    return table(spark, "dependencies", rows + rows[:5] + [dependency(None, "p0", "x")])


def direct_periods(rows):
    """Walks each fact through all snapshots."""
    held = {(r.System, r.Name, r.Version, *r.Dependency, r.MinimumDepth, r.SnapshotAt) for r in rows if r.SnapshotAt}
    days, out = sorted({h[-1] for h in held}), set()
    for fact in {h[:-1] for h in held}:
        start = None
        for day in [*days, None]:
            now = (*fact, day) in held
            if now and start is None:
                start = day
            elif not now and start is not None:
                out.add((*fact, start, day))
                start = None
    return out


def test_periods_cover_each_unbroken_run(spark, history, tmp_path):
    found = periods.periods(periods.take_in(history, str(tmp_path / "log"))).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == direct_periods(history.collect())


def test_snapshots_one_by_one_give_the_same_periods(spark, history, tmp_path):
    path = str(tmp_path / "log")
    for day in DAYS:
        log = periods.take_in(history.filter(history.SnapshotAt <= day), path)
        so_far = [r for r in history.collect() if r.SnapshotAt and r.SnapshotAt <= day]
        assert set(map(tuple, periods.periods(log).collect())) == direct_periods(so_far)
    size = log.count()
    assert periods.take_in(history, path).count() == size


def test_a_late_snapshot_is_refused(spark, tmp_path):
    later, first = ([dependency(d, "a", "b")] for d in (DAYS[1], DAYS[0]))
    periods.take_in(table(spark, "dependencies", later), str(tmp_path / "log"))
    with pytest.raises(ValueError, match="older"):
        periods.take_in(table(spark, "dependencies", first), str(tmp_path / "log"))


def test_no_dependencies_have_no_periods(spark, tmp_path):
    assert periods.periods(periods.take_in(table(spark, "dependencies", []), str(tmp_path / "log"))).count() == 0


def test_an_account_reaches_what_depends_on_any_of_its_packages(spark):
    stats = table(spark, "repo_stats", [("o/r", 1, None, None, 1, ["ann", "bob", "ann", None], None), ("o/s", 2, None, None, 1, ["ann"], None),
                                        ("o/none", 3, None, None, 1, ["eve"], None), ("o/null", 4, None, None, 1, None, None)])
    projects = table(spark, "version_projects", [("PYPI", "x", v, "GITHUB", "o/r") for v in "12"] + [
        ("PYPI", "y", "1", "GITHUB", "o/s"), ("NPM", "z", "1", "GITHUB", "o/none"), ("PYPI", "z", "1", "GITLAB", "o/none")])
    links = table(spark, "dependencies", [
        dependency(DAYS[1], "y", "x"), dependency(DAYS[1], "u", "x", 2), dependency(DAYS[1], "u", "y"), dependency(DAYS[1], "v", "x", 3),
        dependency(DAYS[0], "old", "x"), dependency(DAYS[2], "w", "x", system="NPM")])
    found = {tuple(r) for r in network.account_reach(stats, projects, links).collect()}
    # ann owns x and y, so y is no dependent; bob owns x alone, which u only reaches indirectly
    assert found == {("ann", 2, 1, 2), ("bob", 1, 1, 3)}


def test_tables_are_read_by_file_folder_and_pattern(spark, tmp_path):
    for i in range(3):
        spark.createDataFrame([(i, "a")], "n long, t string").write.parquet(str(tmp_path / f"part={i}x"))
    assert {r.n for r in read_table(spark, str(tmp_path / "part=[01]*"), ["n"]).collect()} == {0, 1}
    assert read_table(spark, [str(tmp_path / "part=2x"), str(tmp_path / "none")], ["t"]).columns == ["t"]
    assert read_table(spark, str(tmp_path / "part=*"), limit=2).count() == 2
    (tmp_path / "empty").mkdir()
    for missing in ("none", "none*", "empty"):
        with pytest.raises(FileNotFoundError):
            read_table(spark, str(tmp_path / missing))


def test_scanned_repos_are_listed_once_until_fetched(spark, small, tmp_path):
    fetched = repo_jobs.repo_metadata_fetch_append(spark, small).filter("full_name IS NOT NULL").first().full_name
    names = [f"github.com/{fetched.upper()}", "github.com/new/one", "github.com/new/one", "plain/two", "github.com/broken", None]
    for i, part in enumerate((names[:3], names[2:])):
        spark.createDataFrame([(n, 1) for n in part], "repo_name string, check_score long").write.parquet(str(tmp_path / f"scores-{i}"))
    found = repo_jobs.scorecard_fetch_list(spark, small, str(tmp_path / "scores-*"))
    assert sorted(map(tuple, found.collect())) == [("github.com/new/one", "new", "one"), ("plain/two", "plain", "two")]
    rejected = spark.read.parquet(Study.of(spark, small).folder("malformed_scanned_repos"))
    assert [r.repo_name for r in rejected.collect()] == ["github.com/broken"]
    with pytest.raises(FileNotFoundError):
        repo_jobs.scorecard_fetch_list(spark, small, str(tmp_path / "other-*"))


def test_distinct_repos_leave_out_nulls(spark):
    rows = spark.createDataFrame([("a/b",), ("a/b",), ("A/b",), (None,)], "repo string")
    assert sorted(r.repo for r in repos.distinct_repos(rows, "repo").collect()) == ["A/b", "a/b"]
