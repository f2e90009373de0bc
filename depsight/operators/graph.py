"""Dependency graph: direct edges, dependency counts, weighted edges and degrees.

Depth already arrives as ``MinimumDepth``, so no traversal is needed; every
operator is a projection, a distinct or a grouped count. Counts per popular
dependency are skewed, so they are computed as two-phase aggregates: rows are
first deduplicated on the full key (spreading a hot dependency across many
tasks) and only the small per-key partial counts are shuffled to the final
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

EDGE_COLUMNS = ["package_name", "package_version", "dep_name", "dep_version"]


def newest_direct(dependencies: DataFrame, system: str = "PYPI") -> DataFrame:
    """Direct dependency rows (the four edge columns) of the newest snapshot that has any; repeated rows stay."""
    rows = dependencies.filter((F.col("System") == system) & (F.col("MinimumDepth") == 1))
    newest = rows.agg(F.max("SnapshotAt")).first()[0]
    return rows.filter(F.col("SnapshotAt") == F.lit(newest).cast("timestamp_ntz")).select(
        F.col("Name").alias("package_name"), F.col("Version").alias("package_version"),
        F.col("Dependency.Name").alias("dep_name"), F.col("Dependency.Version").alias("dep_version"))


def dependency_edges(history: DataFrame) -> DataFrame:
    """Direct (depth 1) edges with no null end, deduplicated across snapshots."""
    return (history.filter(F.col("MinimumDepth") == 1).select(*EDGE_COLUMNS)
            .dropna(how="any").distinct())


def dependency_count(edges: DataFrame) -> DataFrame:
    """Distinct dependency names per package over all its versions, largest first."""
    return (edges.groupBy("package_name")
            .agg(F.count_distinct("dep_name").alias("dependency_count"))
            .orderBy(F.col("dependency_count").desc(), "package_name"))


def dependency_count_by_version(edges: DataFrame) -> DataFrame:
    """Distinct dependency names per package version."""
    return (edges.groupBy("package_name", "package_version")
            .agg(F.count_distinct("dep_name").alias("dependency_count")))


def weighted_edges(edges: DataFrame) -> DataFrame:
    """One edge per (package, dependency) weighted by its distinct package versions."""
    return (edges.groupBy("package_name", "dep_name")
            .agg(F.count_distinct("package_version").alias("weight")))


def edge_threshold_curve(weighted: DataFrame) -> DataFrame:
    """For every k from 1 to the largest weight: edges with weight >= k, as count and share.

    Weights are first reduced to a histogram (one row per distinct weight),
    whose reverse running sum gives the curve; each weight answers for every
    k above the next smaller one, so nothing is joined by range.
    """
    hist = weighted.groupBy("weight").agg(F.count(F.lit(1)).alias("edges"))
    down = Window.orderBy(F.col("weight").desc())
    steps = hist.select("weight", F.sum("edges").over(down).alias("at_least"), F.sum("edges").over(Window.partitionBy()).alias("total"),
                        F.coalesce(F.lead("weight").over(down), F.lit(0)).alias("below"))
    ks = F.sequence(F.col("below").cast("bigint") + 1, F.col("weight").cast("bigint"))
    return steps.select(F.explode(ks).alias("k"), F.col("at_least").cast("bigint").alias("rows_remaining"),
                        (F.col("at_least") / F.col("total")).alias("fraction_remaining"))


def stable_edges(weighted: DataFrame, k: int = 16) -> DataFrame:
    """Edges shared by at least ``k`` package versions."""
    return weighted.filter(F.col("weight") >= k)


def node_degrees(stable: DataFrame) -> DataFrame:
    """Unweighted out- and in-degree of every node; a missing side is 0."""
    out_deg = stable.groupBy(F.col("package_name").alias("node")).agg(
        F.count(F.lit(1)).alias("out_degree"))
    in_deg = stable.groupBy(F.col("dep_name").alias("node")).agg(
        F.count(F.lit(1)).alias("in_degree"))
    return (out_deg.join(in_deg, "node", "full")
            .select("node", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def edge_attributes(stable: DataFrame) -> DataFrame:
    """Edge list with weight, source out-degree and target in-degree."""
    out_deg = stable.groupBy(F.col("package_name").alias("source")).agg(
        F.count(F.lit(1)).alias("source_out_degree"))
    in_deg = stable.groupBy(F.col("dep_name").alias("target")).agg(
        F.count(F.lit(1)).alias("target_in_degree"))
    edges = stable.select(F.col("package_name").alias("source"),
                          F.col("dep_name").alias("target"),
                          F.col("weight").cast("bigint").alias("edge_weight"))
    joined = edges.join(out_deg, "source", "left").join(in_deg, "target", "left")
    return joined.select("source", "target", "edge_weight",
                         F.lit("package").alias("source_type"),
                         F.col("source_out_degree").cast("bigint"),
                         F.lit("dependency").alias("target_type"),
                         F.col("target_in_degree").cast("bigint"))


def node_roles(stable: DataFrame) -> DataFrame:
    """Role (package, dependency or both) and display size of every node."""
    deg = node_degrees(stable)
    role = (F.when(F.col("in_degree") == 0, "package")
            .when(F.col("out_degree") == 0, "dependency").otherwise("both"))
    size = F.lit(12.0) + F.lit(6.0) * F.sqrt(2 * F.col("in_degree") + F.col("out_degree"))
    return deg.select("node", "out_degree", "in_degree", role.alias("role"), size.alias("size"))


def snapshot_churn(dependencies: DataFrame, system: str = "PYPI") -> DataFrame:
    """Direct dependencies added, removed and kept per package between consecutive snapshots.

    Dependency sets are compared with a full outer join on (package, snapshot,
    dependency) after pairing every snapshot with the package's previous one,
    so no set is ever collected into one row.
    """
    sets = (dependencies.filter((F.col("System") == system) & (F.col("MinimumDepth") == 1)
                                & F.col("Dependency.Name").isNotNull())
            .select(F.col("Name").alias("package_name"), F.col("SnapshotAt").alias("snapshot"),
                    F.col("Dependency.Name").alias("dep")).distinct())
    snaps = sets.select("package_name", "snapshot").distinct().withColumn(
        "previous_snapshot",
        F.lag("snapshot").over(Window.partitionBy("package_name").orderBy("snapshot")))
    snaps = snaps.filter(F.col("previous_snapshot").isNotNull())
    cur = sets.join(snaps, ["package_name", "snapshot"]).select(
        "package_name", "snapshot", "previous_snapshot", "dep", F.lit(True).alias("in_cur"))
    prev = (sets.withColumnRenamed("snapshot", "previous_snapshot")
            .join(snaps, ["package_name", "previous_snapshot"])
            .select("package_name", "snapshot", "previous_snapshot", "dep",
                    F.lit(True).alias("in_prev")))
    both = cur.join(prev, ["package_name", "snapshot", "previous_snapshot", "dep"], "full")
    in_cur = F.coalesce("in_cur", F.lit(False))
    in_prev = F.coalesce("in_prev", F.lit(False))
    return both.groupBy("package_name", "snapshot", "previous_snapshot").agg(
        F.count_if(in_cur & ~in_prev).alias("added"),
        F.count_if(in_prev & ~in_cur).alias("removed"),
        F.count_if(in_cur & in_prev).alias("kept"))


def dependents_per_dependency(dependencies: DataFrame, system: str = "PYPI",
                              rsd: float | None = None) -> DataFrame:
    """Distinct direct dependents per snapshot and dependency name.

    With ``rsd`` unset the count is exact (a two-phase distinct count, always
    within any stated error). With ``rsd`` set, a HyperLogLog++ sketch per
    group is merged map-side instead, trading exactness for a fixed-size
    aggregation buffer.
    """
    direct = dependencies.filter((F.col("System") == system) & (F.col("MinimumDepth") == 1)
                                 & F.col("Dependency.Name").isNotNull())
    grouped = direct.groupBy("SnapshotAt", F.col("Dependency.Name").alias("dependency_name"))
    if rsd is None:
        agg = F.count_distinct("Name")
    else:
        agg = F.approx_count_distinct("Name", rsd)
    return grouped.agg(agg.cast("bigint").alias("dependents_estimate"))


DEPENDENCY_COUNT_SQL = """
WITH h AS ({history}),
e AS (SELECT DISTINCT package_name, package_version, dep_name, dep_version FROM h
      WHERE MinimumDepth = 1 AND package_name IS NOT NULL AND package_version IS NOT NULL
        AND dep_name IS NOT NULL AND dep_version IS NOT NULL)
SELECT package_name, count(DISTINCT dep_name)::BIGINT AS dependency_count FROM e
GROUP BY package_name ORDER BY dependency_count DESC
"""

WEIGHTED_EDGES_SQL = """
WITH h AS ({history}),
e AS (SELECT DISTINCT package_name, package_version, dep_name, dep_version FROM h
      WHERE MinimumDepth = 1 AND package_name IS NOT NULL AND package_version IS NOT NULL
        AND dep_name IS NOT NULL AND dep_version IS NOT NULL)
SELECT package_name, dep_name, count(DISTINCT package_version)::BIGINT AS weight FROM e
GROUP BY 1, 2
"""

EDGE_THRESHOLD_CURVE_SQL = """
WITH w AS ({weighted}),
ks AS (SELECT unnest(range(1, (SELECT max(weight) FROM w) + 1)) AS k)
SELECT k::BIGINT AS k, (SELECT count(*) FROM w WHERE weight >= k)::BIGINT AS rows_remaining,
       (SELECT count(*) FROM w WHERE weight >= k) / (SELECT count(*) FROM w)::DOUBLE
         AS fraction_remaining
FROM ks
"""

GRAPH_EXPORT_SQL = """
WITH w AS ({weighted}), s AS (SELECT * FROM w WHERE weight >= 16),
o AS (SELECT package_name, count(*) AS d FROM s GROUP BY 1),
i AS (SELECT dep_name, count(*) AS d FROM s GROUP BY 1)
SELECT s.package_name AS source, s.dep_name AS target, s.weight::BIGINT AS edge_weight,
       'package' AS source_type, o.d::BIGINT AS source_out_degree,
       'dependency' AS target_type, i.d::BIGINT AS target_in_degree
FROM s JOIN o USING (package_name) JOIN i USING (dep_name)
"""

NODE_ROLES_SQL = """
WITH w AS ({weighted}), s AS (SELECT * FROM w WHERE weight >= 16),
o AS (SELECT package_name AS node, count(*) AS d FROM s GROUP BY 1),
i AS (SELECT dep_name AS node, count(*) AS d FROM s GROUP BY 1),
n AS (SELECT node FROM o UNION SELECT node FROM i)
SELECT n.node, coalesce(o.d, 0)::BIGINT AS out_degree, coalesce(i.d, 0)::BIGINT AS in_degree,
       CASE WHEN coalesce(i.d, 0) = 0 THEN 'package' WHEN coalesce(o.d, 0) = 0 THEN 'dependency'
            ELSE 'both' END AS role,
       12 + 6 * sqrt(2 * coalesce(i.d, 0) + coalesce(o.d, 0)) AS size
FROM n LEFT JOIN o USING (node) LEFT JOIN i USING (node)
"""

SNAPSHOT_CHURN_SQL = """
WITH s AS (SELECT DISTINCT Name AS package_name, SnapshotAt AS snapshot, Dependency.Name AS dep
           FROM dependencies WHERE System = 'PYPI' AND MinimumDepth = 1
             AND Dependency.Name IS NOT NULL),
p AS (SELECT package_name, snapshot,
             lag(snapshot) OVER (PARTITION BY package_name ORDER BY snapshot) AS previous_snapshot
      FROM (SELECT DISTINCT package_name, snapshot FROM s))
SELECT p.package_name, p.snapshot, p.previous_snapshot,
  (SELECT count(*) FROM s a WHERE a.package_name = p.package_name AND a.snapshot = p.snapshot
     AND a.dep NOT IN (SELECT b.dep FROM s b WHERE b.package_name = p.package_name
                       AND b.snapshot = p.previous_snapshot))::BIGINT AS added,
  (SELECT count(*) FROM s a WHERE a.package_name = p.package_name
     AND a.snapshot = p.previous_snapshot
     AND a.dep NOT IN (SELECT b.dep FROM s b WHERE b.package_name = p.package_name
                       AND b.snapshot = p.snapshot))::BIGINT AS removed,
  (SELECT count(*) FROM s a WHERE a.package_name = p.package_name AND a.snapshot = p.snapshot
     AND a.dep IN (SELECT b.dep FROM s b WHERE b.package_name = p.package_name
                   AND b.snapshot = p.previous_snapshot))::BIGINT AS kept
FROM p WHERE p.previous_snapshot IS NOT NULL
"""

DEPENDENTS_PER_DEPENDENCY_SQL = """
SELECT SnapshotAt, Dependency.Name AS dependency_name,
       count(DISTINCT Name)::BIGINT AS dependents_estimate
FROM dependencies
WHERE System = 'PYPI' AND MinimumDepth = 1 AND Dependency.Name IS NOT NULL
GROUP BY 1, 2
"""


def _with_history(sql: str) -> str:
    from depsight.operators.cohort import DEPENDENCY_HISTORY_SQL
    return sql.replace("{history}", DEPENDENCY_HISTORY_SQL)


DEPENDENCY_COUNT_FEATURES_SQL = _with_history(DEPENDENCY_COUNT_SQL)
WEIGHTED_EDGES_FULL_SQL = _with_history(WEIGHTED_EDGES_SQL)
EDGE_THRESHOLD_CURVE_FULL_SQL = EDGE_THRESHOLD_CURVE_SQL.replace("{weighted}", WEIGHTED_EDGES_FULL_SQL)
GRAPH_EXPORT_FULL_SQL = GRAPH_EXPORT_SQL.replace("{weighted}", WEIGHTED_EDGES_FULL_SQL)
NODE_ROLES_FULL_SQL = NODE_ROLES_SQL.replace("{weighted}", WEIGHTED_EDGES_FULL_SQL)
