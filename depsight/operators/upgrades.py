"""Advisories over the dependency graph: safe upgrades, spread through the ecosystem, and time until a fix is adopted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from depsight.functions.versions import version_key
from depsight.operators.graph import newest_direct
from depsight.operators.lag import ADVISORY_SCHEMA, days_between


def affected_releases(advisory_payloads: DataFrame) -> DataFrame:
    """(dep_name, dep_version, advisory_id): releases whose own advisories name their package; ids may be null."""
    docs = advisory_payloads.select("package_name", "version", F.from_json("body", ADVISORY_SCHEMA).alias("doc"))
    named = docs.select("package_name", "version", F.explode("doc.vulns").alias("v")).filter(
        F.exists("v.affected", lambda a: a["package"]["name"] == F.col("package_name")))
    return named.select(F.col("package_name").alias("dep_name"), F.col("version").alias("dep_version"),
                        F.col("v.id").alias("advisory_id")).distinct()


def is_stable(version: Column) -> Column:
    """Whether a valid version is neither a pre-release nor a development release.

    Before a local part, only those two put an a, b, c, ``pre`` or ``dev`` into a version.
    """
    return ~F.substring_index(version, "+", 1).rlike("(?i)[abc]|pre|dev")


def safe_upgrades(dependencies: DataFrame, catalog: DataFrame, advisory_payloads: DataFrame) -> DataFrame:
    """Every direct use of a release with an advisory, and the nearest higher stable release known to be free of them.

    One sweep per package from its highest version down carries the last safe
    release seen, so no use is paired with the releases above it.
    """
    hits = affected_releases(advisory_payloads)
    advised = hits.groupBy("dep_name", "dep_version").agg(F.count("advisory_id").alias("advisories"))
    uses = newest_direct(dependencies).dropna().distinct().join(advised, ["dep_name", "dep_version"])
    asked = advisory_payloads.filter(F.json_object_keys("body").isNotNull()).select("package_name", "version").distinct()
    safe = (catalog.filter(is_stable(F.col("version"))).join(asked, ["package_name", "version"], "left_semi")
            .join(advised.select(F.col("dep_name").alias("package_name"), F.col("dep_version").alias("version")),
                  ["package_name", "version"], "left_anti"))
    releases = (safe.groupBy("package_name", "vkey", "version").agg(F.min("released_at").alias("released_at"))
                .groupBy(F.col("package_name").alias("dep_name"), "vkey").agg(F.min(F.struct("version", "released_at")).alias("safe")))
    used = uses.select("dep_name", "dep_version").distinct().withColumn("vkey", version_key(F.col("dep_version"))).checkpoint()
    steps = releases.unionByName(used.select("dep_name", "vkey").dropna().distinct(), allowMissingColumns=True)
    steps = steps.groupBy("dep_name", "vkey").agg(F.max("safe").alias("safe"))
    above = Window.partitionBy("dep_name").orderBy(F.desc("vkey")).rowsBetween(Window.unboundedPreceding, -1)
    plans = steps.withColumn("up", F.last("safe", ignorenulls=True).over(above)).select("dep_name", "vkey", "up")
    planned = used.join(plans, ["dep_name", "vkey"], "left").select("dep_name", "dep_version", "up")
    return uses.join(planned, ["dep_name", "dep_version"], "left").select(
        "package_name", "package_version", "dep_name", "dep_version", "advisories",
        F.col("up.version").alias("safe_version"), F.col("up.released_at").alias("safe_released_at"))


def advisory_spread(dependencies: DataFrame, advisory_payloads: DataFrame, downloads: DataFrame, system: str = "PYPI") -> DataFrame:
    """Packages that pull in an affected release, at any depth and directly, per snapshot and advisory, with their downloads."""
    hits = affected_releases(advisory_payloads).dropna()
    rows = dependencies.filter(F.col("System") == system).select(
        "SnapshotAt", F.col("Name").alias("package_name"), F.col("Dependency.Name").alias("dep_name"),
        F.col("Dependency.Version").alias("dep_version"), (F.col("MinimumDepth") == 1).alias("direct"))
    keys = ["SnapshotAt", "advisory_id", "dep_name"]
    packages = rows.join(hits, ["dep_name", "dep_version"]).groupBy(*keys, "package_name").agg(F.max("direct").alias("direct"))
    loads = downloads.groupBy("package_name").agg(F.sum("total_downloads").alias("loads"))
    return packages.join(loads, "package_name", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("packages"), F.count_if("direct").alias("direct_packages"),
        F.coalesce(F.sum("loads"), F.lit(0)).alias("downloads"))


def fix_cases(dependencies: DataFrame, advisory_payloads: DataFrame, fixes: DataFrame, system: str = "PYPI") -> DataFrame:
    """(package_name, days, adopted) of every use of a dependency that met a fixed advisory.

    A use is a package version with a dependency name. It meets an advisory at
    the first snapshot with an affected release, and ends at the first later
    snapshot without one (adopted) or at its last snapshot. Days run from the
    fix, or from the meeting if that is later; cases that end before do not count.
    """
    use = ["package_name", "package_version", "dep_name"]
    fixed = fixes.filter(F.col("fix_released_at").isNotNull() & F.col("advisory_id").isNotNull()).groupBy(
        F.col("package_name").alias("dep_name"), "advisory_id").agg(F.min("fix_released_at").alias("fixed_at"))
    rows = dependencies.filter((F.col("System") == system) & (F.col("MinimumDepth") == 1)).select(
        F.col("Name").alias("package_name"), F.col("Version").alias("package_version"), F.col("Dependency.Name").alias("dep_name"),
        F.col("Dependency.Version").alias("dep_version"), "SnapshotAt").dropna(subset=["dep_name", "dep_version"]).distinct()
    met = rows.join(affected_releases(advisory_payloads).dropna().join(fixed, ["dep_name", "advisory_id"]), ["dep_name", "dep_version"])
    cases = met.groupBy(*use, "advisory_id", "fixed_at").agg(F.min("SnapshotAt").alias("met_at"), F.collect_set("SnapshotAt").alias("hit"))
    seen = rows.groupBy(*use).agg(F.array_sort(F.collect_set("SnapshotAt")).alias("snapshots"))  # one entry per snapshot of the table
    joined = cases.join(seen, use)
    free = F.get(F.filter("snapshots", lambda s: (s > F.col("met_at")) & ~F.array_contains("hit", s)), F.lit(0))
    ended = joined.select("package_name", F.greatest("met_at", "fixed_at").alias("start"), free.isNotNull().alias("adopted"),
                          F.coalesce(free, F.element_at("snapshots", -1)).alias("end")).filter("end >= start")
    return ended.select("package_name", F.floor(days_between(F.col("start"), F.col("end"))).cast("bigint").alias("days"), "adopted")


def waiting_curves(cases: DataFrame, arms: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of ``cases`` for all packages and per arm of ``arms`` (package_name, arm).

    Cases are counted per day before anything is sorted, so a curve has as many rows as it has different days.
    """
    daily = cases.groupBy("package_name", "days").agg(F.count_if("adopted").alias("adopted"), F.count_if(~F.col("adopted")).alias("censored"))
    both = daily.withColumn("arm", F.lit("all")).unionByName(daily.join(arms, "package_name"))
    steps = both.groupBy("arm", "days").agg(F.sum("adopted").alias("adopted"), F.sum("censored").alias("censored"))
    later = Window.partitionBy("arm").orderBy(F.desc("days"))
    risk = steps.withColumn("at_risk", F.sum(F.col("adopted") + F.col("censored")).over(later))
    upto = Window.partitionBy("arm").orderBy("days")
    left = 1 - F.col("adopted") / F.col("at_risk")
    share = F.when(F.min(left).over(upto) <= 0, 0.0).otherwise(F.exp(F.sum(F.log(F.when(left > 0, left))).over(upto)))
    return risk.select("arm", "days", "at_risk", "adopted", "censored", share.alias("waiting_share"))
