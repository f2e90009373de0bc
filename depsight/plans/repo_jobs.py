"""Jobs for repo lists, code-host features, repository metadata and security scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.operators import assembly, repos, scorecard
from depsight.plans import stages
from depsight.plans.study import Study
from depsight.sources import jsonlog, sinks
from depsight.sources.tables import read_table


def repo_list_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort package and repo with first and last snapshot, repo prefixed, published."""
    return stages.spans(Study.of(spark, root))


def repo_age_staleness_features(spark: SparkSession, root: str,
                                as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Repo age in years and days since the last push as of ``as_of``, published."""
    return stages.repo_age(Study.of(spark, root), as_of)


def repo_contributors_size_chunked(spark: SparkSession, root: str, start: int = 0) -> DataFrame:
    """Contributor count and repo size per cohort package and repo, in numbered chunks.

    A run that stopped is taken up with ``start``: only chunks from that number on are written again.
    """
    return stages.repo_contributors(Study.of(spark, root), start).drop("chunk")


def repo_metadata_fetch_append(spark: SparkSession, root: str) -> DataFrame:
    """Metadata table built from landed responses: validated, deduplicated against the table, appended.

    Rejected repo keys are written to a side table. A rerun appends only repos
    the table does not hold yet.
    """
    st = Study.of(spark, root)

    def build():
        path = st.state("repo_metadata")
        existing = sinks.read_existing(spark, path, repos.METADATA_SCHEMA)
        rows, rejected = repos.pending_metadata(st.table("repo_payloads"), existing)
        sinks.write_table(rejected, st.folder("repo_metadata_rejected"))
        return sinks.append_relaxed(rows, path, repos.METADATA_SCHEMA)
    return st.stage("repo_metadata", build)


def metadata_feature_publish(spark: SparkSession, root: str) -> DataFrame:
    """Repo name, contributor count and size from the metadata table, published."""
    st = Study.of(spark, root)
    meta = repo_metadata_fetch_append(spark, root)
    return sinks.write_table(repos.repo_metadata_features(meta), st.folder("repo_metadata_features"))


def scorecard_long(spark: SparkSession, root: str) -> DataFrame:
    """Scans of cohort repos since 2023-04-09, one row per check, published."""
    return stages.scorecard_long(Study.of(spark, root))


def repos_per_scan_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scanned cohort repos per scan date, newest first."""
    return scorecard.repos_per_scan_date(stages.scorecard_long(Study.of(spark, root)))


def check_names(spark: SparkSession, root: str) -> DataFrame:
    """Sorted set of check names in the nested scans."""
    return scorecard.check_names(Study.of(spark, root).table("scorecard_runs"))


def scan_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Per repo: scan dates, rows, and rows per date."""
    return scorecard.scan_cadence(stages.scorecard_long(Study.of(spark, root)))


def score_per_scan(spark: SparkSession, root: str, after: str | None = None) -> DataFrame:
    """One aggregate score per scan date and repo."""
    return scorecard.score_per_scan(stages.scorecard_long(Study.of(spark, root)), after)


def check_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean score per check with its not-applicable count."""
    return scorecard.check_score_trend(Study.of(spark, root).table("scorecard_runs"))


def repos_without_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Cohort repos without any scan (case-sensitive set difference)."""
    st = Study.of(spark, root)
    return scorecard.repos_without_scorecard(stages.history(st), stages.scorecard_long(st))


def scan_log_parse_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per scanner log file: lines, blank, parsed and malformed."""
    return jsonlog.parse_stats(Study.of(spark, root).table("scan_log"))


def scorecard_scan_log_merge(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per repo: study-date warehouse scans merged with scanner results."""
    return stages.scorecard_merged(Study.of(spark, root))


def scorecard_wide(spark: SparkSession, root: str, on_date: str = "2024-01-01") -> DataFrame:
    """Scans of cohort repos on one date, a column per check, published."""
    st = Study.of(spark, root)
    wide = scorecard.scorecard_wide(stages.scorecard_long(st), on_date)
    return sinks.write_table(wide.withColumnsRenamed({c: assembly.snake_case(c) for c in scorecard.EXPECTED_CHECKS}),
                             st.folder(f"scorecard_wide_{on_date}"))


def vulnerability_counts(spark: SparkSession, root: str) -> DataFrame:
    """Known vulnerabilities in the latest successful scanner run of each repo."""
    entries = stages.scan_entries(Study.of(spark, root)).filter(F.col("timestamp").isNotNull())
    return scorecard.latest_successful_scans(entries).select(
        "repo", scorecard.vulnerability_count(F.col("scorecard.checks")).alias("vulnerabilities_detected"))


def _not_fetched(spark: SparkSession, root: str, names: DataFrame, column: str, rejected: str) -> DataFrame:
    """(column, owner, repo) of distinct repo names without metadata; malformed ones are published as ``rejected``."""
    slugs = repos.parse_repo_slugs(names, column)
    sinks.write_table(slugs.filter("NOT valid").select(column), Study.of(spark, root).folder(rejected))
    fetched = repo_metadata_fetch_append(spark, root).select(F.lower("full_name").alias("key")).dropna().distinct()
    named = slugs.filter("valid").withColumn("key", F.lower(F.concat_ws("/", "owner", "name")))
    return named.join(fetched, "key", "left_anti").select(column, "owner", F.col("name").alias("repo"))


def pending_repos(spark: SparkSession, root: str) -> DataFrame:
    """Cohort repos whose metadata is still to be fetched; malformed repo keys are published beside."""
    names = stages.spans(Study.of(spark, root)).select("github_repo").distinct()
    return _not_fetched(spark, root, names, "github_repo", "malformed_repos")


def scorecard_fetch_list(spark: SparkSession, root: str, scorecards: str | list[str] | None = None) -> DataFrame:
    """Scanned repos whose metadata is still to be fetched; malformed repo names are published beside.

    ``scorecards`` names the files of a published scorecard table: a file, a
    folder, a pattern or a list of them. Without it the table of this study is
    used. It is an error if no file matches.
    """
    if scorecards is None:
        st = Study.of(spark, root)
        stages.scorecard_long(st)
        scorecards = st.folder("scorecard_long")
    names = repos.distinct_repos(read_table(spark, scorecards, ["repo_name"]), "repo_name")
    return _not_fetched(spark, root, names, "repo_name", "malformed_scanned_repos")
