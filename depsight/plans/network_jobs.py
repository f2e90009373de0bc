"""Jobs over the dependency graph and its risks: weak links, cycles, upgrades, spread of advisories, look-alike names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.operators import cohort, names, network, panel, periods, shifts, upgrades
from depsight.operators.scorecard import normalize_repo
from depsight.plans import analysis_jobs, repo_jobs, stages
from depsight.plans.study import Study
from depsight.session import checkpoint_root
from depsight.sources import sinks


def _links(st: Study) -> DataFrame:
    return st.stage("direct_links", lambda: network.direct_links(st.table("dependencies")))


def weak_links(spark: SparkSession, root: str) -> DataFrame:
    """Packages by their importance in the dependency graph, beside how many people maintain them."""
    st = Study.of(spark, root)
    return network.weak_links(_links(st), st.table("version_projects"), st.table("repo_stats"))


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Packages that depend on each other in a circle."""
    return network.dependency_cycles(_links(Study.of(spark, root)))


def dependency_core(spark: SparkSession, root: str) -> DataFrame:
    """Core number of every package of the dependency graph."""
    return network.dependency_core(_links(Study.of(spark, root)))


def account_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many packages an account works on, and how many depend on them."""
    st = Study.of(spark, root)
    return network.account_reach(st.table("repo_stats"), st.table("version_projects"), st.table("dependencies"))


def dependency_periods(spark: SparkSession, root: str) -> DataFrame:
    """The dependency history as periods of validity, published; a later run takes in only new snapshots."""
    st = Study.of(spark, root)
    checkpoint_root(spark)
    log = periods.take_in(st.table("dependencies"), st.state("dependency_changes"))
    return sinks.write_table(periods.periods(log), st.folder("dependency_periods"))


def practice_change_effects(spark: SparkSession, root: str) -> DataFrame:
    """How a repository's vulnerability count moves when it takes up or drops a practice."""
    st = Study.of(spark, root)
    return st.stage("practice_changes", lambda: panel.practice_change_effects(
        spark, panel.practice_observations(st.table("scorecard_runs")).checkpoint()))


def safe_upgrade_plan(spark: SparkSession, root: str) -> DataFrame:
    """The nearest higher safe release for every direct dependency with a known advisory."""
    st = Study.of(spark, root)
    return upgrades.safe_upgrades(st.table("dependencies"), stages.catalog(st), st.table("advisory_payloads"))


def advisory_spread(spark: SparkSession, root: str) -> DataFrame:
    """Packages that pull in an affected release, per snapshot and advisory."""
    st = Study.of(spark, root)
    return upgrades.advisory_spread(st.table("dependencies"), st.table("advisory_payloads"), stages.downloads(st))


def fix_adoption_study(spark: SparkSession, root: str) -> DataFrame:
    """How long packages keep a vulnerable dependency after its fix is out, for all and by security score."""
    st = Study.of(spark, root)
    arms = analysis_jobs.assign_treatment(spark, root).filter("treatment = 'aggregated_score'").select(
        "package_name", F.when(F.col("treated") == 1, "treated").otherwise("control").alias("arm")).distinct()
    return upgrades.waiting_curves(upgrades.fix_cases(st.table("dependencies"), st.table("advisory_payloads"), stages.fixes(st)), arms)


def score_shifts(spark: SparkSession, root: str, penalty: float = 3.0) -> DataFrame:
    """Dates on which a repository's security score moved to a lastingly different level."""
    return shifts.score_shifts(Study.of(spark, root).table("scorecard_runs"), penalty)


def lookalike_names(spark: SparkSession, root: str) -> DataFrame:
    """Package names one typing slip apart, the most downloaded originals first."""
    st = Study.of(spark, root)
    return names.lookalike_names(st.table("package_versions"), stages.downloads(st))


def cohort_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows that each source knows by the same name, only by another spelling, or not at all."""
    st = Study.of(spark, root)
    by_repo = {"repo_stats": st.table("repo_stats").select("github_repo"),
               "scorecard_runs": st.table("scorecard_runs").select(normalize_repo(F.col("repo.name"))),
               "scan_log": repo_jobs.vulnerability_counts(spark, root).select(normalize_repo(F.col("repo")))}
    by_package = {"file_downloads": stages.downloads(st).select("package_name"),
                  "registry_payloads": st.table("registry_payloads").select("package_name"),
                  "advisory_payloads": st.table("advisory_payloads").select("package_name")}
    found = [cohort.source_coverage(stages.pairs(st), source, known, "github_repo", F.lower) for source, known in by_repo.items()]
    found += [cohort.source_coverage(stages.pairs(st), source, known, "package_name", names.folded) for source, known in by_package.items()]
    return reduce(DataFrame.unionByName, found)
