"""Security scorecards: long and wide scan tables, scanner-log merge and scan profiles.

Two sources feed one table per repo: weekly warehouse scans (``scorecard_runs``)
and raw scanner output (``scan_log``). Latest-per-repo choices are grouped
aggregations over an ordering struct (``min_by``), which combine partially on
the map side, so a repo scanned very often cannot overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from depsight.sources.jsonlog import concatenated_entries

# The 18 scorecard checks, in the fixed column order of the published table.
EXPECTED_CHECKS = (
    "Binary-Artifacts", "Branch-Protection", "CI-Tests", "CII-Best-Practices", "Code-Review",
    "Contributors", "Dangerous-Workflow", "Dependency-Update-Tool", "Fuzzing", "License",
    "Maintained", "Packaging", "Pinned-Dependencies", "SAST", "Security-Policy",
    "Signed-Releases", "Token-Permissions", "Vulnerabilities",
)

GITHUB_PREFIX = "github.com/"


def normalize_repo(col: Column) -> Column:
    """Join key of a repo: lower case with every literal ``github.com/`` removed."""
    return F.replace(F.lower(col), F.lit(GITHUB_PREFIX), F.lit(""))


def scorecard_long(runs: DataFrame, repos: DataFrame, repo_col: str = "github_repo",
                   since: str = "2023-04-09") -> DataFrame:
    """Scans of listed repos on or after ``since``, one row per check.

    Repos match ignoring case; the list is reduced to distinct lowercased
    names first, so a repo listed twice does not repeat scans.
    """
    wanted = repos.select(F.lower(F.col(repo_col)).alias("repo_key")).distinct()
    kept = (runs.filter(F.col("date") >= F.to_date(F.lit(since)))
            .withColumn("repo_key", F.lower(F.col("repo.name")))
            .join(wanted, "repo_key", "left_semi"))
    return kept.select(
        F.col("date").alias("scorecard_date"),
        F.col("repo_key").alias("repo_name"),
        F.col("repo.commit").alias("repo_commit"),
        F.col("scorecard.version").alias("scorecard_version"),
        F.col("score").alias("aggregate_score"),
        F.explode("checks").alias("c"),
    ).select("scorecard_date", "repo_name", "repo_commit", "scorecard_version", "aggregate_score",
             F.col("c.name").alias("check_name"), F.col("c.score").alias("check_score"))


def _pivot_checks(df: DataFrame, keys: list[str]) -> DataFrame:
    """One column per expected check (max score on duplicate cells); other checks only keep their scan's row."""
    return df.groupBy(*keys).agg(*[
        F.max(F.when(F.col("check_name") == c, F.col("check_score"))).cast("bigint").alias(c) for c in EXPECTED_CHECKS])


def scorecard_wide(long: DataFrame, on_date: str = "2024-01-01") -> DataFrame:
    """Scans of exactly ``on_date``, one column per check, keyed by date, repo and score."""
    day = long.filter(F.col("scorecard_date") == F.to_date(F.lit(on_date))).withColumn(
        "repo_name", normalize_repo(F.col("repo_name")))
    rows = day.select("scorecard_date", "repo_name", "aggregate_score", "check_name", "check_score")
    return _pivot_checks(rows, ["scorecard_date", "repo_name", "aggregate_score"])


def scan_entries(log: DataFrame) -> DataFrame:
    """All scanner entries with a parsed instant and their order of appearance."""
    return scan_entries_from(concatenated_entries(log))


def scan_entries_from(e: DataFrame) -> DataFrame:
    """Entry fields of already split log objects."""
    return e.select(
        "source_file", "line_no", "pos",
        F.col("entry.status").alias("status"),
        F.col("entry.repo").alias("repo"),
        F.col("entry.timestamp").alias("timestamp"),
        F.try_to_timestamp(F.col("entry.timestamp")).cast("timestamp_ntz").alias("scanned_at"),
        F.col("entry.scorecard").alias("scorecard"))


def latest_successful_scans(entries: DataFrame) -> DataFrame:
    """Per raw repo, the successful entry with the latest instant; the first seen wins a tie.

    Entries without a scorecard or without checks are dropped only after the
    choice, so a newer empty success hides an older complete one.
    """
    ok = entries.filter((F.col("status") == "success") & F.col("repo").isNotNull())
    order = F.struct(
        F.coalesce(-F.unix_micros(F.col("scanned_at").cast("timestamp")), F.lit(2 ** 62)).alias("t"),
        F.col("source_file"), F.col("line_no"), F.col("pos"))
    payload = F.struct("scanned_at", "scorecard", "source_file", "line_no", "pos")
    best = ok.groupBy("repo").agg(F.min_by(payload, order).alias("b"))
    latest = best.select("repo", "b.*")
    return latest.filter(F.col("scorecard").isNotNull()
                         & (F.coalesce(F.size("scorecard.checks"), F.lit(0)) > 0))


def vulnerability_count(checks: Column) -> Column:
    """Leading integer of the last ``Vulnerabilities`` reason; 0 without one; null without the check."""
    vuln = F.filter(checks, lambda c: c["name"] == F.lit("Vulnerabilities"))
    last = F.try_element_at(vuln, F.lit(-1))
    digits = F.regexp_extract(F.coalesce(last["reason"], F.lit("")), r"^(\d+)", 1)
    count = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(
        digits.try_cast("bigint"))
    return F.when(F.size(vuln) > 0, count)


def flatten_scans(latest: DataFrame) -> DataFrame:
    """One row per check of each chosen scan, with date, repo, score and vulnerability count."""
    base = latest.select(
        F.to_date(F.substring(F.col("scorecard.date"), 1, 10)).alias("scorecard_date"),
        F.col("scorecard.repo.name").alias("repo_name"),
        F.col("scorecard.score").alias("aggregate_score"),
        vulnerability_count(F.col("scorecard.checks")).alias("vulnerabilities_detected"),
        F.explode("scorecard.checks").alias("c"))
    return base.select("scorecard_date", "repo_name", "aggregate_score",
                       F.col("c.name").alias("check_name"), F.col("c.score").alias("check_score"),
                       "vulnerabilities_detected")


def canonical_scorecard(flat: DataFrame) -> DataFrame:
    """Pivot scanned checks to 4 key columns and the 18 checks in fixed order."""
    rows = flat.withColumn("repo_name", normalize_repo(F.col("repo_name")))
    return _pivot_checks(rows, ["scorecard_date", "repo_name", "aggregate_score",
                                "vulnerabilities_detected"])


def merge_scorecards(existing: DataFrame | None, scanned: DataFrame) -> DataFrame:
    """One row per repo from warehouse scans and scanner output.

    Existing rows take the scanned vulnerability count of their repo; the two
    sets are unioned by name and the newest date per repo is kept, a scanned
    row winning a tie. A missing count becomes 0.
    """
    cols = ["scorecard_date", "repo_name", "aggregate_score", "vulnerabilities_detected",
            *EXPECTED_CHECKS]
    scanned = scanned.select(*[F.col(f"`{c}`") for c in cols]).withColumn("source_rank", F.lit(0))
    if existing is not None:
        pick = F.struct(F.col("scorecard_date"), F.col("aggregate_score"),
                        F.col("vulnerabilities_detected"))
        vuln = (scanned.groupBy("repo_name")
                .agg(F.max_by("vulnerabilities_detected", pick).alias("vulnerabilities_detected")))
        old = existing.drop("vulnerabilities_detected").join(vuln, "repo_name", "left")
        old = old.select(*[F.col(f"`{c}`") for c in cols]).withColumn("source_rank", F.lit(1))
        combined = old.unionByName(scanned, allowMissingColumns=True)
    else:
        combined = scanned
    order = F.struct(
        -F.unix_date(F.col("scorecard_date")).alias("d"), F.col("source_rank"),
        F.coalesce(-F.col("aggregate_score"), F.lit(float("inf"))).alias("s"),
        F.coalesce(-F.col("vulnerabilities_detected"), F.lit(2 ** 62)).alias("v"))
    payload = F.struct(*[F.col(f"`{c}`") for c in cols if c != "repo_name"])
    best = combined.groupBy("repo_name").agg(F.min_by(payload, order).alias("b"))
    out = best.select("repo_name", "b.*")
    out = out.withColumn("vulnerabilities_detected",
                         F.coalesce(F.col("vulnerabilities_detected"), F.lit(0).cast("bigint")))
    return out.select(*[F.col(f"`{c}`") for c in cols])


def repos_per_scan_date(long: DataFrame) -> DataFrame:
    """Distinct scanned repos per scan date, newest first."""
    return (long.groupBy("scorecard_date").agg(F.count_distinct("repo_name").alias("repos"))
            .orderBy(F.col("scorecard_date").desc()))


def check_names(runs: DataFrame) -> DataFrame:
    """Sorted distinct non-null check names of nested scans."""
    names = runs.select(F.explode(F.transform("checks", lambda c: c["name"])).alias("check_name"))
    return names.filter(F.col("check_name").isNotNull()).distinct().orderBy("check_name")


def scan_cadence(long: DataFrame) -> DataFrame:
    """Per repo: distinct scan dates, rows, and mean/min/max rows per date."""
    per_date = long.groupBy("repo_name", "scorecard_date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("num_unique_dates"),
        F.sum("n").cast("bigint").alias("num_rows"),
        F.avg("n").alias("avg_rows_per_date"),
        F.min("n").alias("min_rows_per_date"),
        F.max("n").alias("max_rows_per_date"))


def score_per_scan(long: DataFrame, after: str | None = None) -> DataFrame:
    """One aggregate score per scan date and repo (the smallest), optionally after a date."""
    rows = long if after is None else long.filter(F.col("scorecard_date") > F.to_date(F.lit(after)))
    return rows.groupBy("scorecard_date", "repo_name").agg(
        F.min("aggregate_score").alias("aggregate_score"))


def check_score_trend(runs: DataFrame) -> DataFrame:
    """Monthly mean score per check, with the count of not-applicable (-1) results."""
    checks = runs.select(F.trunc("date", "month").alias("month"), F.explode("checks").alias("c"))
    checks = checks.filter(F.col("c.name").isNotNull())
    score = F.col("c.score")
    return checks.groupBy("month", F.col("c.name").alias("check_name")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(score == -1).alias("not_applicable"),
        F.avg(F.when(score != -1, score)).alias("mean_score"))


def repos_without_scorecard(history: DataFrame, long: DataFrame) -> DataFrame:
    """Cohort repos with no scan, as an exact, case-sensitive set difference."""
    cohort = history.select("github_repo").filter(F.col("github_repo").isNotNull()).distinct()
    scanned = long.select(F.replace(F.col("repo_name"), F.lit(GITHUB_PREFIX), F.lit(""))
                          .alias("github_repo")).distinct()
    return cohort.join(scanned, "github_repo", "left_anti")


def _with_long(sql: str) -> str:
    from depsight.operators.cohort import DEPENDENCY_HISTORY_SQL
    return sql.replace("{history}", DEPENDENCY_HISTORY_SQL)


SCORECARD_LONG_SQL = _with_long("""
WITH h AS ({history}),
repos AS (SELECT DISTINCT lower('github.com/' || github_repo) AS k FROM h)
SELECT r.date AS scorecard_date, lower(r.repo.name) AS repo_name, r.repo.commit AS repo_commit,
       r.scorecard.version AS scorecard_version, r.score AS aggregate_score,
       c.name AS check_name, c.score AS check_score
FROM (SELECT *, unnest(checks) AS c FROM scorecard_runs) r
WHERE r.date >= DATE '2023-04-09' AND lower(r.repo.name) IN (SELECT k FROM repos)
""")

REPOS_PER_SCAN_DATE_SQL = ("SELECT scorecard_date, count(DISTINCT repo_name)::BIGINT AS repos FROM ("
                           + SCORECARD_LONG_SQL + ") GROUP BY 1 ORDER BY 1 DESC")

CHECK_NAMES_SQL = """
SELECT DISTINCT c.name AS check_name FROM (SELECT unnest(checks) AS c FROM scorecard_runs)
WHERE c.name IS NOT NULL ORDER BY 1
"""

SCAN_CADENCE_SQL = ("WITH l AS (" + SCORECARD_LONG_SQL + """),
p AS (SELECT repo_name, scorecard_date, count(*) AS n FROM l GROUP BY 1, 2)
SELECT repo_name, count(*)::BIGINT AS num_unique_dates, sum(n)::BIGINT AS num_rows,
       avg(n) AS avg_rows_per_date, min(n)::BIGINT AS min_rows_per_date,
       max(n)::BIGINT AS max_rows_per_date
FROM p GROUP BY 1""")

SCORE_PER_SCAN_SQL = ("SELECT scorecard_date, repo_name, min(aggregate_score) AS aggregate_score FROM ("
                      + SCORECARD_LONG_SQL + ") GROUP BY 1, 2")

CHECK_SCORE_TREND_SQL = """
SELECT date_trunc('month', date)::DATE AS month, c.name AS check_name, count(*)::BIGINT AS results,
       count(*) FILTER (WHERE c.score = -1)::BIGINT AS not_applicable,
       avg(c.score) FILTER (WHERE c.score <> -1) AS mean_score
FROM (SELECT date, unnest(checks) AS c FROM scorecard_runs)
WHERE c.name IS NOT NULL GROUP BY 1, 2
"""

REPOS_WITHOUT_SCORECARD_SQL = _with_long("""
WITH h AS ({history})
SELECT DISTINCT github_repo FROM h WHERE github_repo IS NOT NULL AND github_repo NOT IN (
  SELECT replace(repo_name, 'github.com/', '') FROM (""" + SCORECARD_LONG_SQL + "))")
