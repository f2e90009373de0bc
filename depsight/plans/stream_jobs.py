"""Streaming jobs: download counts, latest scanner results and incremental lag metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depsight.plans import stages
from depsight.plans.study import Study
from depsight.session import exists
from depsight.streaming import downloads, incremental, scan_log


def downloads_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Downloads and distinct versions per project and UTC day, from the log as a stream."""
    st = Study.of(spark, root)
    return st.stage("downloads_stream", lambda: downloads.downloads_stream_counts(
        spark, root, st.state("downloads_stream")))


def scan_log_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful scan per raw repo, maintained from the streamed scanner log."""
    st = Study.of(spark, root)

    def build():
        latest, bad = scan_log.scan_log_stream_latest(spark, root, st.state("scan_log_stream"))
        from depsight.sources import sinks
        sinks.write_table(bad, st.folder("scan_log_stream_malformed"))
        return latest
    return st.stage("scan_log_stream", build)


def lag_metrics_incremental(spark: SparkSession, root: str, files: int = 4) -> DataFrame:
    """Lag metrics over the history landed as ``files`` files, processed file by file."""
    st = Study.of(spark, root)

    def build():
        landing, history = st.state("history_landing"), stages.history(st)
        if exists(spark, landing):  # a later run lands only the rows that are new, whatever their date
            history = history.exceptAll(spark.read.parquet(landing))
        if not exists(spark, landing) or not history.isEmpty():
            history.repartition(files, "SnapshotAt").write.mode("append").parquet(landing)
        return incremental.lag_metrics_incremental(
            spark, landing, st.state("lag_incremental"), stages.catalog(st), stages.requirements(st),
            stages.fixes(st))
    return st.stage("lag_incremental", build)
