"""Feature assembly: the 29-column per-package study table and its two subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from depsight.operators.scorecard import EXPECTED_CHECKS

CONTROLS = ["package_dependency_count", "package_total_downloads", "github_repo_age_in_years",
            "github_repo_commit_staleness_in_days", "github_repo_contributions_count",
            "github_repo_size_in_kb"]


def snake_case(check: str) -> str:
    """Column name of a check: lower snake case, with SAST spelled out."""
    if check == "SAST":
        return "static_analysis_tools"
    return check.lower().replace("-", "_")


PRACTICE_CHECKS = [c for c in EXPECTED_CHECKS if c != "Vulnerabilities"]
PRACTICES = [snake_case(c) for c in PRACTICE_CHECKS]
RQ2_PRACTICES = ["binary_artifacts", "branch_protection", "ci_tests", "code_review", "contributors",
                 "dependency_update_tool", "license", "maintained", "pinned_dependencies",
                 "static_analysis_tools", "security_policy"]
OUTCOMES = ["vul_count", "mttu", "mttr"]
FINAL_COLUMNS = ["package_name", "github_repo", *CONTROLS, "aggregated_score", *PRACTICES,
                 "vul_count", "mttu", "mttr"]
RQ1_COLUMNS = ["package_name", "github_repo", *CONTROLS, "aggregated_score", "vul_count", "mttr", "mttu"]
RQ2_COLUMNS = ["package_name", "github_repo", *CONTROLS, *RQ2_PRACTICES, "vul_count", "mttr", "mttu"]


def downloads_by_package(downloads: DataFrame) -> DataFrame:
    """Downloads summed over versions per package."""
    return downloads.groupBy("package_name").agg(
        F.sum("total_downloads").cast("bigint").alias("package_total_downloads"))


def final_dataset(pairs: DataFrame, age: DataFrame, counts: DataFrame, downloads: DataFrame,
                  contributors: DataFrame, scorecard: DataFrame, lag: DataFrame) -> DataFrame:
    """One row per (package, repo) with controls, scorecard practices and outcomes.

    Every lookup holds one row per join key before it is joined, so no join
    can multiply the spine; unmatched lookups leave nulls (the dependency
    count becomes 0, as a package absent from the edge table has none).
    """
    age = age.select("package_name", "github_repo",
                     F.col("repo_age_years").alias("github_repo_age_in_years"),
                     F.col("commit_staleness_days").alias("github_repo_commit_staleness_in_days"))
    counts = counts.select("package_name", F.col("dependency_count").alias("package_dependency_count"))
    contrib = contributors.groupBy("github_repo").agg(
        F.max("contributions_count").alias("github_repo_contributions_count"),
        F.max("size_in_kb").alias("github_repo_size_in_kb"))
    cards = scorecard.select(
        F.col("repo_name").alias("github_repo"),
        F.col("aggregate_score").alias("aggregated_score"),
        *[F.col(f"`{c}`").alias(snake_case(c)) for c in PRACTICE_CHECKS],
        F.col("vulnerabilities_detected").alias("vul_count"))
    out = (pairs.join(age, ["package_name", "github_repo"], "left")
           .join(counts, "package_name", "left")
           .join(downloads_by_package(downloads), "package_name", "left")
           .join(lag, "package_name", "left")
           .join(contrib, "github_repo", "left")
           .join(cards, "github_repo", "left"))
    out = out.withColumn("package_dependency_count",
                         F.coalesce("package_dependency_count", F.lit(0)).cast("bigint"))
    return out.select(*FINAL_COLUMNS)


def aggregate_study_dataset(final: DataFrame) -> DataFrame:
    """First study's table: ids, six controls, aggregate score and the three outcomes."""
    return final.select(*RQ1_COLUMNS)


def practice_study_dataset(final: DataFrame) -> DataFrame:
    """Second study's table: ids, six controls, eleven practices and the three outcomes."""
    return final.select(*RQ2_COLUMNS)
