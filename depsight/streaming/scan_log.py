"""Latest successful scan per repository, maintained from scanner log lines as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.operators import scorecard
from depsight.session import exists
from depsight.sources.jsonlog import entries_of, malformed_segments, split_lines
from depsight.streaming.sources import run_available, stream_table

ORDER = ["t", "source_file", "line_no", "pos"]


def _candidates(entries: DataFrame) -> DataFrame:
    ok = entries.filter((F.col("status") == "success") & F.col("repo").isNotNull())
    t = F.coalesce(-F.unix_micros(F.col("scanned_at").cast("timestamp")), F.lit(2 ** 62))
    return ok.select("repo", t.alias("t"), "source_file", "line_no", "pos", "scanned_at", "scorecard")


def best_per_repo(cands: DataFrame) -> DataFrame:
    """Latest instant per raw repo, the first seen winning a tie; merging bests is associative."""
    order = F.struct(*[F.col(c) for c in ORDER])
    payload = F.struct(*[F.col(c) for c in ORDER], "scanned_at", "scorecard")
    return cands.groupBy("repo").agg(F.min_by(payload, order).alias("b")).select("repo", "b.*")


def scan_log_stream_latest(spark: SparkSession, root: str, folder: str,
                           files_per_trigger: int = 200) -> tuple[DataFrame, DataFrame]:
    """(latest scan per repo with checks, malformed segments per file) from the streamed log."""
    best_dir, bad_dir = f"{folder}/best", f"{folder}/malformed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = split_lines(batch).cache()
        try:
            entries = scorecard.scan_entries_from(entries_of(lines))
            best_per_repo(_candidates(entries)).write.mode("overwrite").parquet(
                f"{best_dir}/batch={batch_id}")
            malformed_segments(lines).write.mode("overwrite").parquet(f"{bad_dir}/batch={batch_id}")
        finally:
            lines.unpersist()

    run_available(stream_table(spark, root, "scan_log", files_per_trigger), f"{folder}/_checkpoint", handle)
    if not exists(spark, best_dir):  # nothing has arrived yet
        return (spark.createDataFrame([], "repo STRING, scanned_at TIMESTAMP_NTZ, scorecard_date DATE, "
                                          "aggregate_score DOUBLE, vulnerabilities_detected BIGINT"),
                spark.createDataFrame([], "source_file STRING, malformed BIGINT"))
    merged = best_per_repo(spark.read.parquet(best_dir).drop("batch"))
    kept = merged.filter(F.col("scorecard").isNotNull()
                         & (F.coalesce(F.size("scorecard.checks"), F.lit(0)) > 0))
    latest = kept.select("repo", "scanned_at",
                         F.to_date(F.substring("scorecard.date", 1, 10)).alias("scorecard_date"),
                         F.col("scorecard.score").alias("aggregate_score"),
                         scorecard.vulnerability_count(F.col("scorecard.checks"))
                         .alias("vulnerabilities_detected"))
    bad = spark.read.parquet(bad_dir).groupBy("source_file").agg(
        F.sum("malformed").cast("bigint").alias("malformed"))
    return latest, bad
