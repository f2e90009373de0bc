"""Jobs for the cohort funnel, the dependency history and the dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.operators import cohort, graph, profile
from depsight.plans import stages
from depsight.plans.study import Study
from depsight.sources import sinks


def cohort_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct PyPI package names at each funnel step, down to single-package repos."""
    st = Study.of(spark, root)
    return cohort.funnel_counts(st.table("package_versions"), st.table("version_projects"),
                                st.table("dependencies"), st.table("dependents"))


def cohort_dependency_history(spark: SparkSession, root: str) -> DataFrame:
    """The study's dependency history, written as Parquet and read back."""
    return stages.history(Study.of(spark, root))


def dependencies_over_time(spark: SparkSession, root: str) -> DataFrame:
    """PyPI-to-PyPI dependency rows with the depending version's publication time."""
    st = Study.of(spark, root)
    return cohort.dependencies_over_time(st.table("dependencies"), st.table("package_versions"))


def snapshot_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest snapshot of the version export."""
    return cohort.snapshot_range(Study.of(spark, root).table("package_versions"))


def source_links(spark: SparkSession, root: str) -> DataFrame:
    """First 100 PyPI packages whose latest version links a GitHub source repo."""
    return cohort.source_links(Study.of(spark, root).table("latest_versions"))


def repos_with_language(spark: SparkSession, root: str) -> DataFrame:
    """First 100 repos whose language list holds 'Python' exactly."""
    return cohort.repos_with_language(Study.of(spark, root).table("repo_stats"))


def table_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and distinct (System, Name) keys of the version export."""
    return cohort.table_cardinality(Study.of(spark, root).table("package_versions"),
                                    ["System", "Name"])


def dependency_count_features(spark: SparkSession, root: str) -> DataFrame:
    """Direct edges, per-package and per-version dependency counts, all three published."""
    st = Study.of(spark, root)
    stages.edges(st)
    sinks.write_table(graph.dependency_count_by_version(stages.edges(st)),
                      st.folder("dependency_count_by_version"))
    return stages.dependency_counts(st).orderBy(F.desc("dependency_count"), "package_name")


def dependency_graph_export(spark: SparkSession, root: str, k: int = 16) -> DataFrame:
    """Stable edges (weight >= k) with degrees, exported as a CSV edge list."""
    st = Study.of(spark, root)
    attrs = graph.edge_attributes(graph.stable_edges(stages.weighted(st), k))
    path = st.folder(f"dependency_graph_k{k}.csv")
    sinks.write_csv(attrs, path)
    return spark.read.schema(attrs.schema).option("header", True).csv(path)


def edge_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Edges shared by at least k package versions, for every k up to the largest weight."""
    return graph.edge_threshold_curve(stages.weighted(Study.of(spark, root)))


def node_roles(spark: SparkSession, root: str, k: int = 16) -> DataFrame:
    """Role and display size of each node of the stable graph."""
    return graph.node_roles(graph.stable_edges(stages.weighted(Study.of(spark, root)), k))


def dependency_snapshot_churn(spark: SparkSession, root: str) -> DataFrame:
    """Direct dependencies added, removed and kept between a package's consecutive snapshots."""
    return graph.snapshot_churn(Study.of(spark, root).table("dependencies"))


def approx_dependents_per_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct direct dependents per snapshot and dependency name."""
    return graph.dependents_per_dependency(Study.of(spark, root).table("dependencies"))


def downloads_feature_publish(spark: SparkSession, root: str,
                              as_of: str = "2024-01-01") -> DataFrame:
    """Downloads per package and version over the 12 months before ``as_of``, published."""
    return stages.downloads(Study.of(spark, root), as_of).orderBy("total_downloads", ascending=False)


def approx_download_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of daily downloads per project over the whole log."""
    return cohort.download_quantiles(Study.of(spark, root).table("file_downloads"))


def download_profile(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Package versions per bin of log10 downloads; package count, summary and box-plot numbers are published beside."""
    st = Study.of(spark, root)
    counts = stages.downloads(st)
    sinks.write_table(profile.count_profile(counts, "total_downloads").crossJoin(
        counts.agg(F.count_distinct("package_name").alias("packages"))), st.folder("download_summary"))
    log = counts.select(F.log10(F.col("total_downloads") + 1).alias("x"))
    return profile.histogram(log, "x", bins).select("bin", "lower", "upper", F.col("count").alias("package_versions"))
