"""Cohort construction: the funnel of PyPI packages and the dependency history.

All steps are semi-joins and distinct counts over the package tables, so the
dependency table (by far the largest) is only ever projected to its keys and
deduplicated map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

KEYS4 = ["SnapshotAt", "System", "Name", "Version"]


def repo_rows(version_projects: DataFrame, system: str = "PYPI",
              project_type: str = "GITHUB") -> DataFrame:
    """Version-to-repo rows of one ecosystem and code host with a known repo."""
    return version_projects.filter(
        (F.col("System") == system) & (F.col("ProjectType") == project_type)
        & F.col("ProjectName").isNotNull())


def single_package_repos(version_projects: DataFrame, system: str = "PYPI",
                         project_type: str = "GITHUB") -> DataFrame:
    """Distinct (Name, Version, ProjectName) for repos that host exactly one package name.

    Monorepos (one repo, several package names) are removed, so each cohort
    repo speaks for a single package.
    """
    rows = repo_rows(version_projects, system, project_type)
    single = (rows.groupBy("ProjectName").agg(F.count_distinct("Name").alias("names"))
              .filter(F.col("names") == 1).select("ProjectName"))
    return (rows.join(single, "ProjectName", "left_semi")
            .select("Name", "Version", "ProjectName").distinct())


def _count_names(df: DataFrame, step: str) -> DataFrame:
    return df.agg(F.count_distinct("Name").alias("packages")).select(
        F.lit(step).alias("step"), F.col("packages").cast("bigint"))


def funnel_counts(package_versions: DataFrame, version_projects: DataFrame,
                  dependencies: DataFrame, dependents: DataFrame,
                  system: str = "PYPI", project_type: str = "GITHUB") -> DataFrame:
    """Distinct package names at each of the five funnel steps (snapshots ignored)."""
    versions = package_versions.filter(F.col("System") == system)
    repos = repo_rows(version_projects, system, project_type)
    dep_keys = dependencies.filter(F.col("System") == system).select("Name", "Version").distinct()
    dependent_keys = dependents.filter(F.col("System") == system).select("Name", "Version").distinct()

    with_repo = repos.join(versions.select("System", "Name", "Version"),
                           ["System", "Name", "Version"], "left_semi")
    with_deps = repos.join(dep_keys, ["Name", "Version"], "left_semi")
    with_dependents = with_deps.join(dependent_keys, ["Name", "Version"], "left_semi")
    single = (repos.groupBy("ProjectName").agg(F.count_distinct("Name").alias("names"))
              .filter(F.col("names") == 1).select("ProjectName"))
    single_step = with_dependents.join(single, "ProjectName", "left_semi")

    parts = [
        _count_names(versions, "all_packages"),
        _count_names(with_repo, "with_repo"),
        _count_names(with_deps, "with_dependencies"),
        _count_names(with_dependents, "with_dependents"),
        _count_names(single_step, "single_package_repo"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def source_coverage(cohort: DataFrame, source: str, names: DataFrame, column: str, fold) -> DataFrame:
    """(source, exact, respelled, missing): cohort rows whose ``column`` is a name of a source, as it is or once both are folded.

    ``names`` has one column; its nulls and repeats do not matter.
    """
    known = names.toDF("_name").dropna().distinct()
    folds = known.select(fold(F.col("_name")).alias("_fold")).distinct().withColumn("alike", F.lit(True))
    found = cohort.join(known.withColumn("same", F.lit(True)), F.col(column) == F.col("_name"), "left").join(
        folds, fold(F.col(column)) == F.col("_fold"), "left")
    same, alike = F.col("same").isNotNull(), F.col("alike").isNotNull()
    return found.agg(F.count_if(same).alias("exact"), F.count_if(~same & alike).alias("respelled"),
                     F.count_if(~same & ~alike).alias("missing")).select(F.lit(source).alias("source"), "exact", "respelled", "missing")


def dependency_history(dependencies: DataFrame, version_projects: DataFrame,
                       dependents: DataFrame, package_versions: DataFrame,
                       system: str = "PYPI", project_type: str = "GITHUB") -> DataFrame:
    """The study's dependency history.

    Dependency rows of single-repo package versions that also have a dependent
    in the same snapshot, with the version's publication time and its repo.
    Every depth is kept; the result holds no two equal rows.
    """
    cohort = single_package_repos(version_projects, system, project_type)
    deps = dependencies.filter(F.col("System") == system).select(
        *KEYS4,
        F.col("Dependency.Name").alias("dep_name"),
        F.col("Dependency.Version").alias("dep_version"),
        "MinimumDepth")
    with_repo = deps.join(cohort, ["Name", "Version"], "inner")
    # a popular version has a row per dependent: one key of it is enough, and only if it is in the cohort
    versions = cohort.select("Name", "Version").distinct()
    has_dependent = dependents.filter(F.col("System") == system).select(*KEYS4).join(
        versions, ["Name", "Version"], "left_semi").select(*KEYS4).distinct()
    with_dependent = with_repo.join(has_dependent, KEYS4, "left_semi")
    published = package_versions.filter(F.col("System") == system).select(*KEYS4, "UpstreamPublishedAt").distinct()
    joined = with_dependent.join(published, KEYS4, "inner")
    return joined.select(
        "SnapshotAt",
        F.col("Name").alias("package_name"),
        F.col("Version").alias("package_version"),
        F.col("UpstreamPublishedAt").alias("package_published_at"),
        "dep_name", "dep_version", "MinimumDepth",
        F.col("ProjectName").alias("github_repo"),
    ).distinct()


def dependencies_over_time(dependencies: DataFrame, package_versions: DataFrame,
                           system: str = "PYPI") -> DataFrame:
    """Every same-ecosystem dependency row with the depending version's publication time.

    The join ignores the snapshot, so a row repeats once per package_versions
    row of that version; that repetition is part of the definition.
    """
    deps = dependencies.filter((F.col("System") == system)
                               & (F.col("Dependency.System") == system))
    versions = package_versions.select("System", "Name", "Version", "UpstreamPublishedAt")
    return deps.join(versions, ["System", "Name", "Version"], "inner").select(
        "SnapshotAt",
        F.col("Name").alias("package_name"),
        F.col("Version").alias("package_version"),
        F.col("UpstreamPublishedAt").alias("package_published_at"),
        F.col("Dependency.Name").alias("dep_name"),
        F.col("Dependency.Version").alias("dep_version"),
        "MinimumDepth")


def snapshot_range(package_versions: DataFrame) -> DataFrame:
    """Earliest and latest snapshot time of the version export."""
    return package_versions.agg(F.min("SnapshotAt").alias("first_snapshot"),
                                F.max("SnapshotAt").alias("last_snapshot"))


def source_links(latest_versions: DataFrame, system: str = "PYPI", limit: int = 100) -> DataFrame:
    """Packages whose latest version links a GitHub source repository, first ``limit`` rows."""
    links = latest_versions.filter(F.col("System") == system).select(
        "Name", "Version", F.explode("Links").alias("link"))
    hits = links.filter((F.lower(F.col("link.Label")) == "source_repo")
                        & F.lower(F.col("link.URL")).contains("github.com"))
    out = hits.select(F.col("Name").alias("package_name"),
                      F.col("Version").alias("latest_version"),
                      F.col("link.URL").alias("source_url")).distinct()
    return out.orderBy("package_name", "latest_version", "source_url").limit(limit)


def repos_with_language(repo_stats: DataFrame, name: str = "Python", limit: int = 100) -> DataFrame:
    """Repos whose language list holds ``name`` exactly; the ``limit`` smallest names."""
    hit = repo_stats.filter(F.exists("languages", lambda lang: lang["name"] == F.lit(name)))
    return hit.select("github_repo").distinct().orderBy("github_repo").limit(limit)


def downloads_by_version(file_downloads: DataFrame, as_of: str = "2024-01-01",
                         months: int = 12) -> DataFrame:
    """Downloads per project and version from midnight ``months`` before ``as_of``, largest first.

    Names are taken as stored; there is no upper time bound. The date filter
    reaches the Parquet scan as a pushed predicate.
    """
    start = F.add_months(F.to_date(F.lit(as_of)), -months).cast("timestamp_ntz")
    recent = file_downloads.filter((F.col("timestamp") >= start)
                                   & F.col("file.version").isNotNull())
    return (recent.groupBy(F.col("file.project").alias("package_name"),
                           F.col("file.version").alias("package_version"))
            .agg(F.count(F.lit(1)).alias("total_downloads"))
            .orderBy(F.col("total_downloads").desc()))


def download_quantiles(file_downloads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days with downloads and approximate median and 90th percentile of daily counts per project.

    Daily counts are a grouped count (partially aggregated before the
    shuffle); the quantiles use a mergeable sketch per project whose rank
    error is at most 1/``accuracy`` of the project's days, and every returned
    value is one of the observed daily counts.
    """
    daily = file_downloads.groupBy(F.col("file.project").alias("project"),
                                   F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("c"))
    q = daily.groupBy("project").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("c", [0.5, 0.9], accuracy).alias("q"))
    return q.select("project", F.col("days").cast("bigint"), F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"))


def table_cardinality(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, top-level columns and distinct key combinations (null counts as a value)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias("distinct_keys"),
    ).select("rows", F.lit(len(df.columns)).cast("bigint").alias("columns"), "distinct_keys")


FUNNEL_COUNTS_SQL = """
WITH repos AS (
  SELECT * FROM version_projects
  WHERE System = 'PYPI' AND ProjectType = 'GITHUB' AND ProjectName IS NOT NULL),
dep AS (SELECT DISTINCT Name, Version FROM dependencies WHERE System = 'PYPI'),
dnt AS (SELECT DISTINCT Name, Version FROM dependents WHERE System = 'PYPI'),
single AS (SELECT ProjectName FROM repos GROUP BY ProjectName HAVING count(DISTINCT Name) = 1),
wd AS (SELECT r.* FROM repos r WHERE (r.Name, r.Version) IN (SELECT (Name, Version) FROM dep)),
wdd AS (SELECT r.* FROM wd r WHERE (r.Name, r.Version) IN (SELECT (Name, Version) FROM dnt))
SELECT 'all_packages' AS step, count(DISTINCT Name)::BIGINT AS packages
  FROM package_versions WHERE System = 'PYPI'
UNION ALL
SELECT 'with_repo', count(DISTINCT r.Name)::BIGINT FROM repos r
  WHERE EXISTS (SELECT 1 FROM package_versions p WHERE p.System = r.System
                AND p.Name = r.Name AND p.Version = r.Version)
UNION ALL SELECT 'with_dependencies', count(DISTINCT Name)::BIGINT FROM wd
UNION ALL SELECT 'with_dependents', count(DISTINCT Name)::BIGINT FROM wdd
UNION ALL SELECT 'single_package_repo', count(DISTINCT Name)::BIGINT FROM wdd
  WHERE ProjectName IN (SELECT ProjectName FROM single)
"""

DEPENDENCY_HISTORY_SQL = """
WITH repos AS (
  SELECT * FROM version_projects
  WHERE System = 'PYPI' AND ProjectType = 'GITHUB' AND ProjectName IS NOT NULL),
single AS (SELECT ProjectName FROM repos GROUP BY ProjectName HAVING count(DISTINCT Name) = 1),
cohort AS (SELECT DISTINCT Name, Version, ProjectName FROM repos
           WHERE ProjectName IN (SELECT ProjectName FROM single))
SELECT DISTINCT d.SnapshotAt, d.Name AS package_name, d.Version AS package_version,
       p.UpstreamPublishedAt AS package_published_at, d.Dependency.Name AS dep_name,
       d.Dependency.Version AS dep_version, d.MinimumDepth, c.ProjectName AS github_repo
FROM dependencies d
JOIN cohort c ON c.Name = d.Name AND c.Version = d.Version
JOIN package_versions p ON p.SnapshotAt = d.SnapshotAt AND p.System = d.System
     AND p.Name = d.Name AND p.Version = d.Version
WHERE d.System = 'PYPI'
  AND EXISTS (SELECT 1 FROM dependents t WHERE t.SnapshotAt = d.SnapshotAt
              AND t.System = d.System AND t.Name = d.Name AND t.Version = d.Version)
"""

DEPENDENCIES_OVER_TIME_SQL = """
SELECT d.SnapshotAt, d.Name AS package_name, d.Version AS package_version,
       p.UpstreamPublishedAt AS package_published_at, d.Dependency.Name AS dep_name,
       d.Dependency.Version AS dep_version, d.MinimumDepth
FROM dependencies d JOIN package_versions p
  ON p.System = d.System AND p.Name = d.Name AND p.Version = d.Version
WHERE d.System = 'PYPI' AND d.Dependency.System = 'PYPI'
"""

SNAPSHOT_RANGE_SQL = """
SELECT min(SnapshotAt) AS first_snapshot, max(SnapshotAt) AS last_snapshot FROM package_versions
"""

SOURCE_LINKS_SQL = """
SELECT DISTINCT Name AS package_name, Version AS latest_version, l.URL AS source_url
FROM (SELECT Name, Version, unnest(Links) AS l FROM latest_versions WHERE System = 'PYPI')
WHERE lower(l.Label) = 'source_repo' AND contains(lower(l.URL), 'github.com')
ORDER BY 1, 2, 3 LIMIT 100
"""

REPOS_WITH_LANGUAGE_SQL = """
SELECT DISTINCT github_repo FROM repo_stats
WHERE len(list_filter(languages, lambda x: x.name = 'Python')) > 0
ORDER BY github_repo LIMIT 100
"""

DOWNLOADS_BY_VERSION_SQL = """
SELECT file.project AS package_name, file.version AS package_version,
       count(*)::BIGINT AS total_downloads
FROM file_downloads
WHERE timestamp >= TIMESTAMP '2023-01-01 00:00:00' AND file.version IS NOT NULL
GROUP BY 1, 2 ORDER BY total_downloads DESC
"""

TABLE_CARDINALITY_SQL = """
SELECT count(*)::BIGINT AS rows, 5::BIGINT AS columns,
       (SELECT count(*) FROM (SELECT DISTINCT System, Name FROM package_versions))::BIGINT
         AS distinct_keys
FROM package_versions
"""
