"""Update and remediation lag per release interval.

A package's releases split time into intervals. At the start of each
interval the package's own version and each declared dependency are resolved
to the highest matching version already released; within the interval, the
update lag is how long a newer dependency release went unused and the
remediation lag how long a released fix for a known advisory went unused.

Every "as of time t, the highest matching version" lookup is an as-of join:
releases and queries are unioned, sorted by (package, specifier, time) over
range partitions and a running maximum carries the best version forward,
which costs one sort instead of pairing each query with every release, and
no task holds all queries of a popular dependency. The
"earliest higher release" lookup is precomputed once per release with a
window over versions, turning the range condition into an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from depsight.functions.ordering import running
from depsight.functions.versions import matches_specifier, requirement, version_key

RELEASES_SCHEMA = "releases MAP<STRING, ARRAY<STRUCT<upload_time: STRING>>>"
INFO_SCHEMA = "info STRUCT<requires_dist: ARRAY<STRING>>"
ADVISORY_SCHEMA = (
    "vulns ARRAY<STRUCT<id: STRING, affected: ARRAY<STRUCT<package: STRUCT<name: STRING, "
    "ecosystem: STRING>, ranges: ARRAY<STRUCT<type: STRING, events: ARRAY<MAP<STRING, STRING>>>>>>>>"
)

DAY_MICROS = 86_400_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end`` (seconds / 86400)."""
    return (micros(end) - micros(start)) / F.lit(float(DAY_MICROS))


def release_catalog(registry_payloads: DataFrame) -> DataFrame:
    """Every dated release of each package, ranked in PEP 440 order (1 = lowest).

    A release is a key of the project document's ``releases`` object with at
    least one file and a valid version; it is dated by its first file's
    upload time read as UTC. Internal column ``vkey`` is the sortable key.
    """
    docs = registry_payloads.filter(F.col("version").isNull()).select(
        "package_name", F.from_json("body", RELEASES_SCHEMA).alias("doc"))
    rel = docs.select("package_name", F.explode("doc.releases").alias("version", "files"))
    rel = rel.filter(F.size("files") > 0).select(
        "package_name", "version",
        F.try_to_timestamp(F.col("files")[0]["upload_time"]).cast("timestamp_ntz").alias("released_at"))
    rel = rel.filter(F.col("released_at").isNotNull()).distinct()
    rel = rel.withColumn("vkey", version_key(F.col("version"))).filter(F.col("vkey").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("package_name").orderBy("vkey"))
    return rel.withColumn("version_rank", rank.cast("int"))


def requirement_table(registry_payloads: DataFrame) -> DataFrame:
    """Declared requirements of each version document that apply to the fixed environment."""
    docs = registry_payloads.filter(F.col("version").isNotNull()).select(
        "package_name", "version", "body").distinct().select(
        "package_name", "version", F.from_json("body", INFO_SCHEMA).alias("doc"))
    reqs = docs.select("package_name", "version",
                       F.posexplode("doc.info.requires_dist").alias("position", "text"))
    parsed = reqs.withColumn("r", requirement(F.col("text"))).filter(F.col("r.name").isNotNull())
    return parsed.select("package_name", "version", F.col("position").cast("int"),
                         F.col("r.name").alias("dep_name"), F.col("r.specifier").alias("specifier"))


def release_intervals(history: DataFrame) -> DataFrame:
    """Each distinct publication time of a package paired with the next one."""
    times = (history.select("package_name", F.col("package_published_at").alias("snapshot_start"))
             .filter(F.col("snapshot_start").isNotNull()).distinct())
    nxt = F.lead("snapshot_start").over(Window.partitionBy("package_name").orderBy("snapshot_start"))
    return times.withColumn("snapshot_end", nxt).filter(F.col("snapshot_end").isNotNull())


def _asof_best(releases: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
    """For each query (keys, t): the highest release (vkey, version, released_at) with released_at <= t.

    Releases sort before queries of the same instant, so "at or before" holds.
    """
    rel = releases.select(*keys, F.col("released_at").alias("t"), F.lit(0).alias("kind"),
                          F.struct("vkey", "version", "released_at").alias("best"))
    qry = queries.select(*keys, "t", F.lit(1).alias("kind"),
                         F.lit(None).cast(rel.schema["best"].dataType).alias("best"))
    both = running(rel.unionByName(qry), keys, ["t", "kind"], F.max, "best", "best")
    return both.filter((F.col("kind") == 1) & F.col("best").isNotNull()).select(*keys, "t", "best")


def resolved_dependencies(intervals: DataFrame, catalog: DataFrame,
                          requirements: DataFrame) -> DataFrame:
    """Parent version and each declared dependency resolved at the start of every interval."""
    parents = _asof_best(catalog, intervals.select(
        "package_name", F.col("snapshot_start").alias("t")).distinct(), ["package_name"])
    parent = (intervals.join(parents.withColumnRenamed("t", "snapshot_start"),
                             ["package_name", "snapshot_start"])
              .select("package_name", "snapshot_start", "snapshot_end",
                      F.col("best.version").alias("parent_version")))
    req = requirements.withColumnRenamed("version", "parent_version")
    wanted = parent.join(req, ["package_name", "parent_version"])
    queries = wanted.select("dep_name", "specifier", F.col("snapshot_start").alias("t")).distinct()
    specs = queries.select("dep_name", "specifier").distinct()
    cands = specs.join(catalog.select(F.col("package_name").alias("dep_name"), "version",
                                      "vkey", "released_at"), "dep_name")
    cands = cands.filter(matches_specifier(F.col("specifier"), F.col("version")))
    best = _asof_best(cands, queries, ["dep_name", "specifier"]).withColumnRenamed("t", "snapshot_start")
    out = wanted.join(best, ["dep_name", "specifier", "snapshot_start"])
    return out.select("package_name", "snapshot_start", "snapshot_end", "parent_version",
                      "position", "dep_name", F.col("best.version").alias("dep_version"),
                      F.col("best.released_at").alias("dep_released_at"),
                      F.col("best.vkey").alias("dep_vkey"))


def earliest_higher_release(catalog: DataFrame) -> DataFrame:
    """Per package and version key: the earliest release time of any strictly higher version."""
    per_key = catalog.groupBy("package_name", "vkey").agg(F.min("released_at").alias("first_at"))
    w = (Window.partitionBy("package_name").orderBy(F.col("vkey").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    return per_key.withColumn("higher_at", F.min("first_at").over(w)).select(
        F.col("package_name").alias("dep_name"), F.col("vkey").alias("dep_vkey"), "higher_at")


def _lag_days(start: Column, end: Column, onset: Column) -> Column:
    """Days from max(start, onset) to end when that is before end; else 0."""
    begin = F.greatest(start, onset)
    return F.when(onset.isNotNull() & (begin < end), days_between(begin, end)).otherwise(F.lit(0.0))


def update_lag(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Time-to-update per interval and resolved dependency."""
    higher = earliest_higher_release(catalog)
    joined = resolved.join(higher, ["dep_name", "dep_vkey"], "left")
    return joined.select("package_name", "snapshot_start", "snapshot_end", "position", "dep_name",
                         "dep_version",
                         _lag_days(F.col("snapshot_start"), F.col("snapshot_end"),
                                   F.col("higher_at")).alias("ttu"))


def advisory_fixes(advisory_payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every fixed version named by an advisory of the queried package version, with its release time."""
    docs = advisory_payloads.select("package_name", "version",
                                    F.from_json("body", ADVISORY_SCHEMA).alias("doc"))
    vulns = docs.select("package_name", "version", F.explode("doc.vulns").alias("v"))
    aff = vulns.select("package_name", "version", F.col("v.id").alias("advisory_id"),
                       F.explode("v.affected").alias("a"))
    aff = aff.filter(F.col("a.package.name") == F.col("package_name"))
    rng = aff.select("package_name", "version", "advisory_id", F.explode("a.ranges").alias("r"))
    ev = rng.select("package_name", "version", "advisory_id", F.explode("r.events").alias("e"))
    fixes = ev.filter(F.map_contains_key("e", "fixed")).select(
        "package_name", "version", "advisory_id", F.col("e")["fixed"].alias("fixed_version"))
    fixes = fixes.withColumn("fkey", version_key(F.col("fixed_version")))
    lookup = catalog.groupBy("package_name", "vkey").agg(
        F.max(F.struct("version", "released_at")).alias("hit"))
    joined = fixes.join(lookup, (fixes["package_name"] == lookup["package_name"])
                        & (fixes["fkey"] == lookup["vkey"]), "left")
    return joined.select(fixes["package_name"], fixes["version"], "advisory_id", "fixed_version",
                         F.col("hit.released_at").alias("fix_released_at"))


def remediation_lag(resolved: DataFrame, fixes: DataFrame) -> DataFrame:
    """Time-to-remediate per interval and resolved dependency."""
    first_fix = (fixes.filter(F.col("fix_released_at").isNotNull())
                 .groupBy(F.col("package_name").alias("dep_name"), F.col("version").alias("dep_version"))
                 .agg(F.min("fix_released_at").alias("fix_at")))
    joined = resolved.join(first_fix, ["dep_name", "dep_version"], "left")
    onset = F.when(F.col("fix_at") <= F.col("snapshot_end"), F.col("fix_at"))
    return joined.select("package_name", "snapshot_start", "snapshot_end", "position", "dep_name",
                         "dep_version",
                         _lag_days(F.col("snapshot_start"), F.col("snapshot_end"), onset).alias("ttr"))


LAG_KEYS = ["package_name", "snapshot_start", "position"]


def dependency_lags(resolved: DataFrame, catalog: DataFrame, fixes: DataFrame) -> DataFrame:
    """TTU and TTR of every resolved dependency in one pass (two lookups, no self-join)."""
    higher = earliest_higher_release(catalog)
    first_fix = (fixes.filter(F.col("fix_released_at").isNotNull())
                 .groupBy(F.col("package_name").alias("dep_name"), F.col("version").alias("dep_version"))
                 .agg(F.min("fix_released_at").alias("fix_at")))
    joined = (resolved.join(higher, ["dep_name", "dep_vkey"], "left")
              .join(first_fix, ["dep_name", "dep_version"], "left"))
    start, end = F.col("snapshot_start"), F.col("snapshot_end")
    onset = F.when(F.col("fix_at") <= end, F.col("fix_at"))
    return joined.select(*LAG_KEYS, "snapshot_end", "dep_name", "dep_version",
                         _lag_days(start, end, F.col("higher_at")).alias("ttu"),
                         _lag_days(start, end, onset).alias("ttr"))


def interval_lag_metrics(intervals: DataFrame, per_dep: DataFrame) -> DataFrame:
    """Mean TTU and TTR over each interval's resolved dependencies; 0 and 0 when none resolved."""
    means = per_dep.groupBy("package_name", "snapshot_start").agg(
        F.avg("ttu").alias("avg_ttu"), F.avg("ttr").alias("avg_ttr"))
    out = intervals.join(means, ["package_name", "snapshot_start"], "left")
    return out.select("package_name", "snapshot_start", "snapshot_end",
                      F.coalesce("avg_ttu", F.lit(0.0)).alias("avg_ttu"),
                      F.coalesce("avg_ttr", F.lit(0.0)).alias("avg_ttr"))


def decayed_lag_metrics(intervals: DataFrame, per_dep: DataFrame,
                        half_life: float = 180.0) -> DataFrame:
    """Exponentially weighted lag means; intervals with no resolved dependency are dropped."""
    wu = F.pow(F.lit(0.5), F.col("ttu") / F.lit(half_life))
    wr = F.pow(F.lit(0.5), F.col("ttr") / F.lit(half_life))
    # weights of lags centuries long underflow to 0; their mean is null, not an error
    means = per_dep.groupBy("package_name", "snapshot_start").agg(
        F.try_divide(F.sum(wu * F.col("ttu")), F.sum(wu)).alias("avg_ttu"),
        F.try_divide(F.sum(wr * F.col("ttr")), F.sum(wr)).alias("avg_ttr"))
    return intervals.join(means, ["package_name", "snapshot_start"]).select(
        "package_name", "snapshot_start", "snapshot_end", "avg_ttu", "avg_ttr")


def latest_lag_metrics(metrics: DataFrame) -> DataFrame:
    """Per package: TTU of the latest interval and TTR of the latest non-zero one; nulls become 0."""
    nonzero = F.when(F.col("avg_ttr").isNotNull() & (F.col("avg_ttr") != 0), F.col("snapshot_start"))
    agg = metrics.groupBy("package_name").agg(
        F.max_by("avg_ttu", "snapshot_start").alias("mttu"),
        F.max_by(F.when(nonzero.isNotNull(), F.col("avg_ttr")), nonzero).alias("mttr"))
    return agg.select("package_name", F.coalesce("mttu", F.lit(0.0)).alias("mttu"),
                      F.coalesce("mttr", F.lit(0.0)).alias("mttr"))


def vulnerable_dependency_exposure(dependencies: DataFrame, advisory_payloads: DataFrame,
                                   system: str = "PYPI") -> DataFrame:
    """Per snapshot and package version: direct dependencies, and those with a known advisory."""
    docs = advisory_payloads.select("package_name", "version",
                                    F.from_json("body", ADVISORY_SCHEMA).alias("doc"))
    hit = F.exists(F.col("doc.vulns"),
                   lambda v: F.coalesce(F.exists(v["affected"],
                                                 lambda a: a["package"]["name"] == F.col("package_name")),
                                        F.lit(False)))
    vulnerable = docs.filter(hit).select(F.col("package_name").alias("dep_name"),
                                         F.col("version").alias("dep_version")).distinct()
    direct = dependencies.filter((F.col("System") == system) & (F.col("MinimumDepth") == 1)).select(
        "SnapshotAt", F.col("Name").alias("package_name"), F.col("Version").alias("package_version"),
        F.col("Dependency.Name").alias("dep_name"), F.col("Dependency.Version").alias("dep_version"))
    flagged = direct.join(vulnerable.withColumn("vuln", F.lit(True)), ["dep_name", "dep_version"], "left")
    return flagged.groupBy("SnapshotAt", "package_name", "package_version").agg(
        F.count_distinct("dep_name").alias("direct_deps"),
        F.count_distinct(F.when(F.col("vuln"), F.col("dep_name"))).alias("vulnerable_deps"))


def _with_history(sql: str) -> str:
    from depsight.operators.cohort import DEPENDENCY_HISTORY_SQL
    return sql.replace("{history}", DEPENDENCY_HISTORY_SQL)


RELEASE_INTERVALS_SQL = _with_history("""
WITH h AS ({history}),
t AS (SELECT DISTINCT package_name, package_published_at AS snapshot_start FROM h
      WHERE package_published_at IS NOT NULL),
n AS (SELECT package_name, snapshot_start,
             lead(snapshot_start) OVER (PARTITION BY package_name ORDER BY snapshot_start) AS snapshot_end
      FROM t)
SELECT * FROM n WHERE snapshot_end IS NOT NULL
""")

VULNERABLE_DEPENDENCY_EXPOSURE_SQL = """
WITH a AS (SELECT package_name, version,
                  json_extract_string(body, '$.vulns[*].affected[*].package.name') AS names
           FROM advisory_payloads),
v AS (SELECT DISTINCT package_name AS dep_name, version AS dep_version FROM a
      WHERE list_contains(names, package_name)),
d AS (SELECT SnapshotAt, Name AS package_name, Version AS package_version,
             Dependency.Name AS dep_name, Dependency.Version AS dep_version
      FROM dependencies WHERE System = 'PYPI' AND MinimumDepth = 1)
SELECT d.SnapshotAt, d.package_name, d.package_version,
       count(DISTINCT d.dep_name)::BIGINT AS direct_deps,
       count(DISTINCT CASE WHEN v.dep_name IS NOT NULL THEN d.dep_name END)::BIGINT AS vulnerable_deps
FROM d LEFT JOIN v ON v.dep_name = d.dep_name AND v.dep_version = d.dep_version
GROUP BY 1, 2, 3
"""
