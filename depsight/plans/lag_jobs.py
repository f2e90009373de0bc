"""Jobs for release catalogs, dependency resolution and update/remediation lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depsight.operators import lag
from depsight.plans import stages
from depsight.plans.study import Study


def release_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every dated release of each package, ranked by version precedence."""
    return stages.catalog(Study.of(spark, root)).drop("vkey")


def requirement_table(spark: SparkSession, root: str) -> DataFrame:
    """Declared requirements per version document that apply to CPython 3.11 on Linux."""
    return stages.requirements(Study.of(spark, root))


def release_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive publication times of each cohort package."""
    return stages.intervals(Study.of(spark, root))


def resolved_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Parent and dependency versions resolved at the start of each interval."""
    return stages.resolved(Study.of(spark, root)).drop("dep_vkey")


def advisory_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Fixed versions named by advisories of each queried package version."""
    return stages.fixes(Study.of(spark, root))


def update_lag(spark: SparkSession, root: str) -> DataFrame:
    """Time-to-update per interval and resolved dependency."""
    d = stages.dependency_lags(Study.of(spark, root))
    return d.select(*lag.LAG_KEYS[:2], "snapshot_end", "position", "dep_name", "dep_version", "ttu")


def remediation_lag(spark: SparkSession, root: str) -> DataFrame:
    """Time-to-remediate per interval and resolved dependency."""
    d = stages.dependency_lags(Study.of(spark, root))
    return d.select(*lag.LAG_KEYS[:2], "snapshot_end", "position", "dep_name", "dep_version", "ttr")


def interval_lag_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean TTU and TTR of every release interval, published."""
    return stages.interval_metrics(Study.of(spark, root))


def decayed_lag_metrics(spark: SparkSession, root: str, half_life: float = 180.0) -> DataFrame:
    """Lag means per interval with long lags down-weighted by a half-life."""
    st = Study.of(spark, root)
    return lag.decayed_lag_metrics(stages.intervals(st), stages.dependency_lags(st), half_life)


def latest_lag_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Latest TTU and latest non-zero TTR per package."""
    return stages.latest_lag(Study.of(spark, root))


def vulnerable_dependency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Direct and vulnerable direct dependencies per snapshot and package version."""
    st = Study.of(spark, root)
    return lag.vulnerable_dependency_exposure(st.table("dependencies"), st.table("advisory_payloads"))
