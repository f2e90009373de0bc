"""Stage builders: how each shared table of the pipeline is derived from the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from depsight.operators import cohort, graph
from depsight.plans.study import Study


def history(st: Study) -> DataFrame:
    """The cohort dependency history, published as a table."""
    return st.stage("history", lambda: cohort.dependency_history(
        st.table("dependencies"), st.table("version_projects"),
        st.table("dependents"), st.table("package_versions")), publish=True)


def edges(st: Study) -> DataFrame:
    return st.stage("edges", lambda: graph.dependency_edges(history(st)), publish=True)


def weighted(st: Study) -> DataFrame:
    return st.stage("weighted_edges", lambda: graph.weighted_edges(edges(st)))


def dependency_counts(st: Study) -> DataFrame:
    return st.stage("dependency_count", lambda: graph.dependency_count(edges(st)), publish=True)


def pairs(st: Study) -> DataFrame:
    from depsight.operators import repos
    return st.stage("pairs", lambda: repos.package_repo_pairs(history(st)))


def spans(st: Study) -> DataFrame:
    from depsight.operators import repos
    return st.stage("repo_list", lambda: repos.package_repo_spans(history(st)), publish=True)


def scorecard_long(st: Study) -> DataFrame:
    from depsight.operators import scorecard
    return st.stage("scorecard_long", lambda: scorecard.scorecard_long(
        st.table("scorecard_runs"), spans(st)), publish=True)


def scan_entries(st: Study) -> DataFrame:
    from depsight.operators import scorecard
    return st.stage("scan_entries", lambda: scorecard.scan_entries(st.table("scan_log")))


def scorecard_merged(st: Study) -> DataFrame:
    """Warehouse scans of the study date merged with the latest scanner results."""
    from depsight.operators import scorecard as sc

    def build():
        existing = sc.scorecard_wide(scorecard_long(st))
        scanned = sc.canonical_scorecard(sc.flatten_scans(sc.latest_successful_scans(scan_entries(st))))
        return sc.merge_scorecards(existing, scanned)
    return st.stage("scorecard_features", build, publish=True)


def repo_age(st: Study, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    from depsight.operators import repos
    return st.stage("repo_age_" + "".join(c if c.isalnum() else "-" for c in as_of), lambda: repos.repo_age_staleness(
        pairs(st), st.table("repo_stats"), as_of), publish=True)


def repo_contributors(st: Study, start: int = 0) -> DataFrame:
    from depsight.operators import repos
    from depsight.sources import sinks

    def build():
        df = repos.repo_contributors_size(pairs(st), st.table("repo_stats"))
        return sinks.write_chunks(df, ["package_name", "github_repo"],
                                  st.state("repo_contributors_chunks"), start=start)
    return st.stage(f"repo_contributors_{start}", build)


def catalog(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("release_catalog", lambda: lag.release_catalog(st.table("registry_payloads")))


def requirements(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("requirements", lambda: lag.requirement_table(st.table("registry_payloads")))


def intervals(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("release_intervals", lambda: lag.release_intervals(history(st)))


def resolved(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("resolved", lambda: lag.resolved_dependencies(
        intervals(st), catalog(st), requirements(st)))


def fixes(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("advisory_fixes", lambda: lag.advisory_fixes(
        st.table("advisory_payloads"), catalog(st)))


def dependency_lags(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("dependency_lags", lambda: lag.dependency_lags(resolved(st), catalog(st), fixes(st)))


def interval_metrics(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("interval_lag_metrics", lambda: lag.interval_lag_metrics(
        intervals(st), dependency_lags(st)), publish=True)


def latest_lag(st: Study) -> DataFrame:
    from depsight.operators import lag
    return st.stage("latest_lag_metrics", lambda: lag.latest_lag_metrics(interval_metrics(st)))


def downloads(st: Study, as_of: str = "2024-01-01") -> DataFrame:
    from depsight.operators import cohort
    return st.stage(f"downloads_{as_of}", lambda: cohort.downloads_by_version(
        st.table("file_downloads"), as_of), publish=True)


def final(st: Study) -> DataFrame:
    """The 29-column study table, published, with its two subsets published beside it."""
    from depsight.operators import assembly
    from depsight.sources import sinks

    def build():
        table = assembly.final_dataset(pairs(st), repo_age(st), dependency_counts(st), downloads(st),
                                       repo_contributors(st), scorecard_merged(st), latest_lag(st))
        out = sinks.write_table(table, st.folder("final"))
        sinks.write_table(assembly.aggregate_study_dataset(out), st.folder("rq1"))
        sinks.write_table(assembly.practice_study_dataset(out), st.folder("rq2"))
        return out
    return st.stage("final", build)


def rq1(st: Study) -> DataFrame:
    final(st)
    return st.stage("rq1_table", lambda: st.spark.read.parquet(st.folder("rq1")))


def rq2(st: Study) -> DataFrame:
    final(st)
    return st.stage("rq2_table", lambda: st.spark.read.parquet(st.folder("rq2")))


def complete(st: Study) -> DataFrame:
    from depsight.operators import profile
    return st.stage("rq1_complete", lambda: profile.complete_cases(rq1(st)))


LOG_COLUMNS = ["package_dependency_count", "package_total_downloads", "github_repo_age_in_years",
               "github_repo_commit_staleness_in_days", "github_repo_contributions_count",
               "github_repo_size_in_kb", "mttu", "mttr"]


def logged(st: Study) -> DataFrame:
    from depsight.operators import profile
    return st.stage("rq1_logged", lambda: profile.log_features(complete(st), LOG_COLUMNS))


def maintenance_rows(st: Study) -> DataFrame:
    from depsight.operators import maintenance
    return st.stage("maintenance_rows", lambda: maintenance.maintenance_rows(
        interval_metrics(st), repo_age(st)))
