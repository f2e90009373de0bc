"""The dependency graph of the newest snapshot: importance, cycles, core numbers, and what an account can reach.

Most operators repeat a join and an aggregation over the links until nothing
changes. Every step is checkpointed, so its lineage stays one step long, and
popular packages are summed up before the shuffle. Links that every step reads
are laid out once by the package that the step joins them on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from depsight.operators.graph import newest_direct

#: Probability that a random walk follows a link instead of moving to any package.
FOLLOW = 0.85


def direct_links(dependencies: DataFrame, system: str = "PYPI") -> DataFrame:
    """(source, target): which package directly depends on which in the newest snapshot, without self-links."""
    return newest_direct(dependencies, system).select("package_name", "dep_name").toDF("source", "target").dropna().filter(
        "source <> target").distinct()


def laid_out(links: DataFrame, key: str) -> DataFrame:
    """``links`` kept in partitions by ``key``, so that joins on it leave them where they are; to be unpersisted."""
    return links.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).persist()


def importance(links: DataFrame, settled: float = 1e-11) -> DataFrame:
    """(package_name, importance): long-run share of visits of a random walk over the links.

    A walk that finds no link moves to any package, as it does at random, so
    both only scale the result. What is left is the sum over walks of 0, 1, 2,
    ... links that start anywhere. The steps end when another link adds less
    than ``settled`` of the total; without cycles that is after the longest path.
    """
    names = links.select(F.explode(F.array("source", "target")).alias("package_name")).distinct().checkpoint()
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("links"))
    shares = laid_out(links.join(out, "source").select("source", "target", (FOLLOW / F.col("links")).alias("share")), "source")
    step = names.withColumn("visits", F.lit(1.0))
    total, found = names.count(), [step]
    while True:
        step = (shares.join(step.withColumnRenamed("package_name", "source"), "source")
                .groupBy(F.col("target").alias("package_name")).agg(F.sum(F.col("visits") * F.col("share")).alias("visits"))).checkpoint()
        more = step.agg(F.sum("visits")).first()[0] or 0.0
        found.append(step)
        total += more
        settles = more <= settled * total
        if settles or len(found) > 20:  # keeps the plan short
            merged = reduce(DataFrame.unionByName, found).groupBy("package_name").agg(F.sum("visits").alias("visits"))
            found = [merged.checkpoint()]
        if settles:
            shares.unpersist()
            return found[0].select("package_name", (F.col("visits") / F.lit(float(total) or 1.0)).alias("importance"))


def maintainers(version_projects: DataFrame, repo_stats: DataFrame, system: str = "PYPI") -> DataFrame:
    """(package_name, contributors, last_push) over all GitHub repositories of a package's versions."""
    repos = version_projects.filter((F.col("System") == system) & (F.col("ProjectType") == "GITHUB")).select(
        F.col("Name").alias("package_name"), F.col("ProjectName").alias("github_repo")).distinct()
    people = repo_stats.select("github_repo", "pushed_at", F.col("contributors").isNotNull().alias("listed"),
                               F.explode_outer("contributors").alias("login"))
    found = repos.join(people, "github_repo").groupBy("package_name").agg(
        F.max("listed").alias("listed"), F.count_distinct("login").alias("logins"), F.max("pushed_at").alias("last_push"))
    return found.select("package_name", F.when(F.col("listed"), F.col("logins")).alias("contributors"), "last_push")


def weak_links(links: DataFrame, version_projects: DataFrame, repo_stats: DataFrame) -> DataFrame:
    """Importance of every package of the graph beside its dependents, contributors and last push."""
    dependents = links.groupBy(F.col("target").alias("package_name")).agg(F.count(F.lit(1)).alias("dependents"))
    found = importance(links).join(dependents, "package_name", "left").join(
        maintainers(version_projects, repo_stats), "package_name", "left")
    return found.select("package_name", F.coalesce("dependents", F.lit(0)).alias("dependents"), "importance",
                        "contributors", "last_push")


def _trimmed(links: DataFrame) -> DataFrame:
    """The links left when packages without a link in or without a link out are taken away until none is left."""
    size = links.count()
    while size:
        both = links.select("source").intersect(links.select("target"))
        kept = links.join(both, "source", "left_semi").join(both.withColumnRenamed("source", "target"), "target", "left_semi")
        links = kept.select("source", "target").checkpoint()
        before, size = size, links.count()
        if size == before:
            break
    return links


def _spread(links: DataFrame, marks: DataFrame) -> DataFrame:
    """(node, mark): the least mark among a node's own and those of all nodes that reach it by ``links``."""
    changed = marks
    while not changed.isEmpty():
        sent = links.join(changed.withColumnRenamed("node", "source"), "source").groupBy(F.col("target").alias("node")).agg(
            F.min("mark").alias("new"))
        both = marks.join(sent, "node", "left").select("node", F.least("mark", "new").alias("mark"), (
            F.col("new") < F.col("mark")).alias("moved")).checkpoint()
        marks, changed = both.select("node", "mark"), both.filter("moved").select("node", "mark")
    return marks


def dependency_cycles(links: DataFrame) -> DataFrame:
    """(package_name, cycle_group, group_size) of every package that depends on itself through others.

    Packages on no cycle are mostly trimmed away at once. Then the least name
    that reaches a package marks it, forward along the links. Those that lead
    back to their mark by packages of the same mark are in its group. Groups
    found are taken out and the rest starts over.
    """
    left, groups = _trimmed(links), []
    while not left.isEmpty():
        nodes = left.select(F.explode(F.array("source", "target")).alias("node")).distinct()
        marks = _spread(left, nodes.withColumn("mark", F.col("node")))
        ends = [marks.withColumnsRenamed({"node": side, "mark": f"{side}_mark"}) for side in ("source", "target")]
        inside = (left.join(ends[0], "source").join(ends[1], "target").filter("source_mark = target_mark")
                  .select(F.col("target").alias("source"), F.col("source").alias("target")).checkpoint())
        back = _reached(inside, marks.filter("node = mark")).checkpoint()
        groups.append(back)
        rest = left.join(back.select(F.col("node").alias("source")), "source", "left_anti")
        left = _trimmed(rest.join(back.select(F.col("node").alias("target")), "target", "left_anti").select("source", "target").checkpoint())
    if not groups:
        return links.select(F.col("source").alias("package_name"), F.col("source").alias("cycle_group"),
                            F.lit(0).cast("bigint").alias("group_size")).limit(0)
    found = reduce(DataFrame.unionByName, groups)
    sizes = found.groupBy("mark").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return found.join(sizes, "mark").select(F.col("node").alias("package_name"), F.col("mark").alias("cycle_group"), "group_size")


def _reached(links: DataFrame, marks: DataFrame) -> DataFrame:
    """``marks`` (node, mark) and all nodes that its nodes reach by ``links``, with the same mark."""
    seen = new = marks.checkpoint()
    while not new.isEmpty():
        new = (links.join(new.withColumnRenamed("node", "source"), "source").select(F.col("target").alias("node"), "mark").distinct()
               .join(seen, "node", "left_anti").checkpoint())
        seen = seen.unionByName(new).checkpoint()
    return seen


def dependency_core(links: DataFrame) -> DataFrame:
    """(package_name, neighbours, core): k-core number of every package, links taken without direction.

    A package's number starts at its neighbours and falls to the largest k for
    which k neighbours have at least k themselves, until none falls. Numbers
    of neighbours are counted by value before they meet at a package.
    """
    ways = laid_out(links.unionByName(links.select(F.col("target").alias("source"), F.col("source").alias("target"))).distinct(), "target")
    core = ways.groupBy("source").agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")).checkpoint()
    down = Window.partitionBy("source").orderBy(F.desc("value"))
    while True:
        around = ways.join(core.select(F.col("source").alias("target"), F.col("core").alias("value")), "target")
        at_least = around.groupBy("source", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(down))
        fallen = at_least.groupBy("source").agg(F.max(F.least("value", "n")).alias("new"))
        both = core.join(fallen, "source").select(
            "source", "neighbours", F.least("core", "new").alias("core"), (F.col("new") < F.col("core")).alias("moved")).checkpoint()
        core = both.drop("moved")
        if both.filter("moved").isEmpty():
            ways.unpersist()
            return core.withColumnRenamed("source", "package_name")


def account_reach(repo_stats: DataFrame, version_projects: DataFrame, dependencies: DataFrame, system: str = "PYPI") -> DataFrame:
    """(login, packages, direct_dependents, dependents): packages an account works on, and all that depend on them.

    Many accounts work on exactly the same packages. Their dependents are
    counted once for all of them: accounts with the same packages share a
    ``team``, two 64-bit hashes over the set of package names.
    """
    people = repo_stats.select("github_repo", F.explode("contributors").alias("login")).dropna().distinct()
    repos = version_projects.filter((F.col("System") == system) & (F.col("ProjectType") == "GITHUB")).select(
        F.col("Name").alias("package_name"), F.col("ProjectName").alias("github_repo")).dropna().distinct()
    owned = people.join(repos, "github_repo").select("login", "package_name").distinct().checkpoint()
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "package_name")) for seed in ("a", "b")]
    accounts = owned.groupBy("login").agg(F.struct(*hashes).alias("team"), F.count(F.lit(1)).alias("packages")).checkpoint()
    speakers = accounts.groupBy("team").agg(F.min("login").alias("login"))  # one account of each team stands for it
    teams = owned.join(speakers, "login").select("team", "package_name")

    rows = dependencies.filter(F.col("System") == system)
    newest = F.lit(rows.agg(F.max("SnapshotAt")).first()[0]).cast("timestamp_ntz")
    links = (rows.filter(F.col("SnapshotAt") == newest).groupBy(F.col("Name").alias("dependent"), F.col("Dependency.Name").alias("package_name"))
             .agg(F.max(F.coalesce(F.col("MinimumDepth") == 1, F.lit(False))).alias("direct")).dropna())
    met = links.join(teams, "package_name").select("team", "dependent", "direct", F.lit(False).alias("own"))
    own = teams.select("team", F.col("package_name").alias("dependent"), F.lit(False).alias("direct"), F.lit(True).alias("own"))
    reached = met.unionByName(own).groupBy("team", "dependent").agg(F.max("direct").alias("direct"), F.max("own").alias("own"))
    counts = reached.groupBy("team").agg(F.count_if(F.col("direct") & ~F.col("own")).alias("direct_dependents"),
                                         F.count_if(~F.col("own")).alias("dependents"))
    return accounts.join(counts, "team").select("login", "packages", "direct_dependents", "dependents")


ACCOUNT_REACH_SQL = """
WITH o AS (SELECT DISTINCT login, v.Name AS package_name
           FROM (SELECT github_repo, unnest(contributors) AS login FROM repo_stats) p
           JOIN version_projects v ON v.ProjectName = p.github_repo
           WHERE v.System = 'PYPI' AND v.ProjectType = 'GITHUB' AND login IS NOT NULL AND v.Name IS NOT NULL),
d AS (SELECT DISTINCT Name, Dependency.Name AS dep_name, MinimumDepth FROM dependencies
      WHERE System = 'PYPI' AND SnapshotAt = (SELECT max(SnapshotAt) FROM dependencies WHERE System = 'PYPI')),
r AS (SELECT o.login, d.Name, bool_or(coalesce(MinimumDepth = 1, false)) AS direct FROM o JOIN d ON d.dep_name = o.package_name
      WHERE d.Name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o x WHERE x.login = o.login AND x.package_name = d.Name)
      GROUP BY o.login, d.Name),
p AS (SELECT login, count(*) AS packages FROM o GROUP BY login),
c AS (SELECT login, count(*) FILTER (direct) AS direct_dependents, count(*) AS dependents FROM r GROUP BY login)
SELECT p.login, packages, coalesce(direct_dependents, 0) AS direct_dependents, coalesce(dependents, 0) AS dependents
FROM p LEFT JOIN c ON c.login = p.login
"""
