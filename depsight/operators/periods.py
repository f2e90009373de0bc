"""Periods of validity of dependencies: from which snapshot to which one each fact held.

Snapshots repeat nearly all of the one before. What is kept is therefore a log
of changes: a fact is ``added`` at the first snapshot that has it and
``removed`` at the first one that lacks it again. A new snapshot adds its own
changes to the log and rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from depsight.sources import sinks

#: Columns that make up a fact; nulls count as equal.
FACT = ["System", "Name", "Version", "dep_system", "dep_name", "dep_version", "MinimumDepth"]
LOG = T.StructType([T.StructField(c, T.LongType() if c == "MinimumDepth" else T.StringType()) for c in FACT]
                   + [T.StructField("change", T.StringType()), T.StructField("at", T.TimestampNTZType())])


def _facts(dependencies: DataFrame) -> DataFrame:
    return dependencies.filter("SnapshotAt IS NOT NULL").select(
        "System", "Name", "Version", F.col("Dependency.System").alias("dep_system"), F.col("Dependency.Name").alias("dep_name"),
        F.col("Dependency.Version").alias("dep_version"), "MinimumDepth", F.col("SnapshotAt").alias("at"))


def _changes(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Changes of facts in ``rows`` over numbered ``snapshots`` (at, n); what holds at number 0 is known already."""
    # one number per snapshot that has the fact, so the list is as short as the list of snapshots
    held = rows.join(F.broadcast(snapshots), "at").groupBy(*FACT).agg(F.array_sort(F.collect_set("n")).alias("ns"))
    before = F.transform("ns", lambda n: n - 1)
    after = F.transform("ns", lambda n: n + 1)
    moves = F.concat(
        F.transform(F.filter(F.array_except("ns", after), lambda n: n > 0), lambda n: F.struct(F.lit("added").alias("change"), n.alias("n"))),
        F.transform(F.array_except("ns", before), lambda n: F.struct(F.lit("removed").alias("change"), (n + 1).alias("n"))))
    # a removal behind the newest snapshot has no number to join
    return held.select(*FACT, F.inline(moves)).join(F.broadcast(snapshots), "n").select(*LOG.names)


def take_in(dependencies: DataFrame, path: str) -> DataFrame:
    """Bring the log of changes at ``path`` up to date with all snapshots that it has not seen, and return it.

    One snapshot after another gives the same log as all at once. Snapshots
    older than the newest one taken in are an error, since later changes
    already build on it. Rows without a snapshot time belong to none.
    """
    spark = dependencies.sparkSession
    log, facts = sinks.read_existing(spark, path, LOG), _facts(dependencies)
    taken = log.filter("change = 'taken'").select("at")
    newest = taken.agg(F.max("at")).first()[0]
    last = F.lit(newest).cast("timestamp_ntz")
    new = facts.select("at").distinct().join(taken, "at", "left_anti").checkpoint()
    if new.isEmpty():
        return log
    if newest is not None and not new.filter(F.col("at") < last).isEmpty():
        raise ValueError(f"snapshots older than {newest} can't be taken in any more")
    numbers = new.withColumn("n", F.row_number().over(Window.orderBy("at")))  # one row per snapshot
    snapshots = numbers.unionByName(taken.filter(F.col("at") == last).withColumn("n", F.lit(0))).checkpoint()
    now = (log.filter("change <> 'taken'").groupBy(*FACT).agg(F.max_by("change", "at").alias("state"))
           .filter("state = 'added'").select(*FACT, last.alias("at")))
    marks = sinks.conform(new.withColumn("change", F.lit("taken")), LOG)
    fresh = facts.join(F.broadcast(new), "at", "left_semi").unionByName(now)
    return sinks.append_relaxed(_changes(fresh, snapshots).unionByName(marks), path, LOG)


def periods(log: DataFrame) -> DataFrame:
    """One row per fact and unbroken run of snapshots: ``valid_from``, and ``valid_to`` where the run has ended."""
    following = Window.partitionBy(*FACT).orderBy("at")
    return (log.filter("change <> 'taken'").withColumn("valid_to", F.lead("at").over(following)).filter("change = 'added'")
            .select(*FACT, F.col("at").alias("valid_from"), "valid_to"))


DEPENDENCY_PERIODS_SQL = """
WITH s AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT SnapshotAt AS day FROM dependencies WHERE SnapshotAt IS NOT NULL)),
f AS (SELECT DISTINCT System, Name, Version, Dependency.System AS dep_system, Dependency.Name AS dep_name,
             Dependency.Version AS dep_version, MinimumDepth, n
      FROM dependencies JOIN s ON SnapshotAt = day),
g AS (SELECT *, n - row_number() OVER (PARTITION BY System, Name, Version, dep_system, dep_name, dep_version, MinimumDepth
                                       ORDER BY n) AS run FROM f),
r AS (SELECT System, Name, Version, dep_system, dep_name, dep_version, MinimumDepth, min(n) AS a, max(n) + 1 AS b
      FROM g GROUP BY System, Name, Version, dep_system, dep_name, dep_version, MinimumDepth, run)
SELECT System, Name, Version, dep_system, dep_name, dep_version, MinimumDepth, s.day AS valid_from, t.day AS valid_to
FROM r JOIN s ON s.n = a LEFT JOIN s t ON t.n = b
"""
