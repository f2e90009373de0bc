"""Jobs with a plain relational meaning against their reference SQL run by DuckDB.

Each job is run on the smallest tables and on the odd tables (nulls, repeated
rows, repeated keys) and must return the same multiset of rows as the SQL
kept beside its code.
"""

from __future__ import annotations

import os

import pytest

from depsight.operators import cohort, graph, lag, network, periods, repos, scorecard
from depsight.plans import cohort_jobs, lag_jobs, network_jobs, repo_jobs
from depsight.testing.compare import run_duckdb, same_rows

CASES = {
    "funnel_counts": (cohort_jobs.cohort_funnel_counts, cohort.FUNNEL_COUNTS_SQL),
    "dependency_history": (cohort_jobs.cohort_dependency_history, cohort.DEPENDENCY_HISTORY_SQL),
    "dependencies_over_time": (cohort_jobs.dependencies_over_time, cohort.DEPENDENCIES_OVER_TIME_SQL),
    "snapshot_range": (cohort_jobs.snapshot_range, cohort.SNAPSHOT_RANGE_SQL),
    "source_links": (cohort_jobs.source_links, cohort.SOURCE_LINKS_SQL),
    "repos_with_language": (cohort_jobs.repos_with_language, cohort.REPOS_WITH_LANGUAGE_SQL),
    "table_cardinality": (cohort_jobs.table_cardinality, cohort.TABLE_CARDINALITY_SQL),
    "dependency_counts": (cohort_jobs.dependency_count_features, graph.DEPENDENCY_COUNT_FEATURES_SQL),
    "graph_export": (cohort_jobs.dependency_graph_export, graph.GRAPH_EXPORT_FULL_SQL),
    "edge_threshold_curve": (cohort_jobs.edge_threshold_curve, graph.EDGE_THRESHOLD_CURVE_FULL_SQL),
    "node_roles": (cohort_jobs.node_roles, graph.NODE_ROLES_FULL_SQL),
    "snapshot_churn": (cohort_jobs.dependency_snapshot_churn, graph.SNAPSHOT_CHURN_SQL),
    "dependents_per_dependency": (cohort_jobs.approx_dependents_per_dependency,
                                  graph.DEPENDENTS_PER_DEPENDENCY_SQL),
    "downloads_by_version": (cohort_jobs.downloads_feature_publish, cohort.DOWNLOADS_BY_VERSION_SQL),
    "repo_list": (repo_jobs.repo_list_extract, repos.REPO_LIST_SQL),
    "repo_age": (repo_jobs.repo_age_staleness_features, repos.REPO_AGE_SQL),
    "repo_contributors": (repo_jobs.repo_contributors_size_chunked, repos.REPO_CONTRIBUTORS_SQL),
    "scorecard_long": (repo_jobs.scorecard_long, scorecard.SCORECARD_LONG_SQL),
    "repos_per_scan_date": (repo_jobs.repos_per_scan_date, scorecard.REPOS_PER_SCAN_DATE_SQL),
    "check_names": (repo_jobs.check_names, scorecard.CHECK_NAMES_SQL),
    "scan_cadence": (repo_jobs.scan_cadence, scorecard.SCAN_CADENCE_SQL),
    "score_per_scan": (repo_jobs.score_per_scan, scorecard.SCORE_PER_SCAN_SQL),
    "check_score_trend": (repo_jobs.check_score_trend, scorecard.CHECK_SCORE_TREND_SQL),
    "repos_without_scorecard": (repo_jobs.repos_without_scorecard, scorecard.REPOS_WITHOUT_SCORECARD_SQL),
    "release_intervals": (lag_jobs.release_intervals, lag.RELEASE_INTERVALS_SQL),
    "vulnerable_exposure": (lag_jobs.vulnerable_dependency_exposure, lag.VULNERABLE_DEPENDENCY_EXPOSURE_SQL),
    "account_reach": (network_jobs.account_reach, network.ACCOUNT_REACH_SQL),
    "dependency_periods": (network_jobs.dependency_periods, periods.DEPENDENCY_PERIODS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, case):
    job, sql = CASES[case]
    got = job(spark, tables).toPandas()
    ok, msg = same_rows(got, run_duckdb(sql, tables))
    assert ok, msg
