"""Downloads per project and UTC day from the download log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.session import exists
from depsight.streaming.sources import run_available, stream_table


def partial_counts(batch: DataFrame) -> DataFrame:
    """Rows per (project, day, version) of one micro-batch; null versions kept."""
    return batch.groupBy(F.col("file.project").alias("project"),
                         F.to_date("timestamp").alias("day"),
                         F.col("file.version").alias("version")).agg(
        F.count(F.lit(1)).alias("downloads"))


def merge_counts(partials: DataFrame) -> DataFrame:
    """Totals per (project, day) and distinct non-null versions over all batches."""
    return partials.groupBy("project", "day").agg(
        F.sum("downloads").cast("bigint").alias("downloads"),
        F.count_distinct("version").alias("versions"))


def downloads_stream_counts(spark: SparkSession, root: str, folder: str,
                            files_per_trigger: int = 200) -> DataFrame:
    """Stream the download log into per-batch partial counts under ``folder`` and merge them.

    Each batch overwrites only its own ``batch=<id>`` folder, so a replayed
    batch replaces its earlier output instead of adding to it; no watermark
    is set, so no row is dropped for arriving late.
    """
    partial_dir = f"{folder}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial_counts(batch).write.mode("overwrite").parquet(f"{partial_dir}/batch={batch_id}")

    run_available(stream_table(spark, root, "file_downloads", files_per_trigger),
                  f"{folder}/_checkpoint", handle)
    schema = "project STRING, day DATE, version STRING, downloads BIGINT, batch INT"
    if not exists(spark, partial_dir):  # nothing has arrived yet
        return merge_counts(spark.createDataFrame([], schema))
    return merge_counts(spark.read.schema(schema).parquet(partial_dir))
