"""Lag metrics kept current as new history files land.

Each new history file is one micro-batch. Its rows are added to the
accumulated history; every package the file touches is then recomputed from
its full accumulated history, so an interval spanning two files is neither
lost nor counted twice. Packages whose own or whose dependencies' releases,
requirements or fixes changed since the last run are recomputed too. The
published view keeps, per package, the rows of the latest batch that
recomputed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from depsight.operators import lag
from depsight.session import exists
from depsight.streaming.sources import run_available, stream_folder


def metrics_for(history: DataFrame, catalog: DataFrame, requirements: DataFrame,
                fixes: DataFrame) -> DataFrame:
    intervals = lag.release_intervals(history)
    resolved = lag.resolved_dependencies(intervals, catalog, requirements)
    return lag.interval_lag_metrics(intervals, lag.dependency_lags(resolved, catalog, fixes))


#: Numbers between two history batches, for the refreshes that follow one.
REFRESHES = 1_000_000


def _inputs(catalog: DataFrame, requirements: DataFrame, fixes: DataFrame) -> DataFrame:
    """(name, digest) of all that a package adds to anybody's lags: releases, requirements and fixes."""
    parts = [df.select(F.col("package_name").alias("name"), F.xxhash64(F.lit(kind), *columns).cast("decimal(38,0)").alias("h"))
             for kind, df, columns in (("release", catalog, ("version", "released_at")),
                                       ("requirement", requirements, ("version", "position", "dep_name", "specifier")),
                                       ("fix", fixes, ("version", "advisory_id", "fix_released_at")))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("name").agg(F.sum("h").cast("string").alias("digest"))


def _refresh(spark: SparkSession, folder: str, seen: DataFrame, catalog: DataFrame, requirements: DataFrame,
             fixes: DataFrame) -> None:
    """Recompute the packages that changed inputs reach, and keep the inputs' digests for the next run."""
    now, runs, last = _inputs(catalog, requirements, fixes), f"{folder}/inputs", -1
    if exists(spark, runs):
        kept = spark.read.parquet(runs)
        last = kept.agg(F.max("run")).first()[0]
        before = kept.filter(F.col("run") == last).select("name", "digest")
        changed = now.exceptAll(before).unionByName(before.exceptAll(now)).select("name").distinct().checkpoint()
        if changed.isEmpty():
            return
        users = requirements.join(changed.withColumnRenamed("name", "dep_name"), "dep_name", "left_semi").select("package_name")
        reached = users.unionByName(changed.select(F.col("name").alias("package_name"))).distinct()
        touched = seen.select("package_name").distinct().join(reached, "package_name", "left_semi").checkpoint()
        turn = spark.read.parquet(f"{folder}/touched").agg(F.max("batch")).first()[0] + 1
        metrics_for(seen.join(touched, "package_name", "left_semi"), catalog, requirements, fixes).write.mode(
            "overwrite").parquet(f"{folder}/metrics/batch={turn}")
        touched.write.mode("overwrite").parquet(f"{folder}/touched/batch={turn}")
    now.write.mode("overwrite").parquet(f"{runs}/run={last + 1}")


def lag_metrics_incremental(spark: SparkSession, landing: str, folder: str, catalog: DataFrame,
                            requirements: DataFrame, fixes: DataFrame,
                            files_per_trigger: int = 1) -> DataFrame:
    """Process history files not handled before and return the current lag metrics."""
    seen_dir, out_dir = f"{folder}/history_seen", f"{folder}/metrics"
    schema = spark.read.parquet(landing).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{seen_dir}/batch={batch_id}")
        seen = spark.read.schema(schema).parquet(seen_dir)
        touched = batch.select("package_name").distinct()
        full = seen.join(touched, "package_name", "left_semi")
        metrics_for(full, catalog, requirements, fixes).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id * REFRESHES}")
        touched.write.mode("overwrite").parquet(f"{folder}/touched/batch={batch_id * REFRESHES}")

    run_available(stream_folder(spark, landing, schema, files_per_trigger), f"{folder}/_checkpoint", handle)
    cols = ["package_name", "snapshot_start", "snapshot_end", "avg_ttu", "avg_ttr"]
    if not exists(spark, f"{folder}/touched"):  # nothing has arrived yet
        return spark.createDataFrame([], "package_name STRING, snapshot_start TIMESTAMP_NTZ, "
                                         "snapshot_end TIMESTAMP_NTZ, avg_ttu DOUBLE, avg_ttr DOUBLE")
    _refresh(spark, folder, spark.read.schema(schema).parquet(seen_dir), catalog, requirements, fixes)
    touched = spark.read.parquet(f"{folder}/touched")
    last = touched.groupBy("package_name").agg(F.max("batch").alias("batch"))
    rows = spark.read.parquet(out_dir)
    return rows.join(last, ["package_name", "batch"]).select(*cols)
