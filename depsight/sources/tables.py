"""Explicit schemas of the landed input tables and a reader for them.

Every input is read with a declared schema, so a drifting export fails loudly
instead of silently changing a column type, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PACKAGE_REF = "STRUCT<System: STRING, Name: STRING, Version: STRING>"

SCHEMAS: dict[str, str] = {
    "package_versions": "SnapshotAt TIMESTAMP_NTZ, System STRING, Name STRING, Version STRING, "
                        "UpstreamPublishedAt TIMESTAMP_NTZ",
    "version_projects": "System STRING, Name STRING, Version STRING, ProjectType STRING, ProjectName STRING",
    "dependencies": f"SnapshotAt TIMESTAMP_NTZ, System STRING, Name STRING, Version STRING, "
                    f"Dependency {PACKAGE_REF}, MinimumDepth BIGINT",
    "dependents": f"SnapshotAt TIMESTAMP_NTZ, System STRING, Name STRING, Version STRING, "
                  f"Dependent {PACKAGE_REF}, MinimumDepth BIGINT",
    "latest_versions": "System STRING, Name STRING, Version STRING, "
                       "Links ARRAY<STRUCT<Label: STRING, URL: STRING>>",
    "file_downloads": "timestamp TIMESTAMP_NTZ, country_code STRING, "
                      "file STRUCT<filename: STRING, project: STRING, version: STRING, type: STRING>, "
                      "details STRUCT<installer: STRING, python: STRING>",
    "scorecard_runs": "date DATE, repo STRUCT<name: STRING, commit: STRING>, "
                      "scorecard STRUCT<version: STRING, commit: STRING>, score DOUBLE, "
                      "checks ARRAY<STRUCT<name: STRING, score: BIGINT, reason: STRING>>",
    "scan_log": "source_file STRING, line_no BIGINT, line STRING",
    "repo_stats": "github_repo STRING, repo_id BIGINT, created_at TIMESTAMP_NTZ, pushed_at TIMESTAMP_NTZ, "
                  "size BIGINT, contributors ARRAY<STRING>, languages ARRAY<STRUCT<name: STRING, bytes: BIGINT>>",
    "repo_payloads": "github_repo STRING, http_status INT, fetched_at TIMESTAMP_NTZ, body STRING",
    "registry_payloads": "package_name STRING, version STRING, body STRING",
    "advisory_payloads": "package_name STRING, version STRING, body STRING",
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table below a root folder: ``name.parquet`` file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a file, folder or pattern leads to any Parquet file, on every file system that Spark reads."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def read_table(spark: SparkSession, paths: str | list[str], columns: list[str] | None = None,
               limit: int | None = None, schema: str | None = None) -> DataFrame:
    """Read a Parquet file, folder, glob or list of them as one table.

    ``columns`` projects (and so prunes the scan); ``limit`` caps rows for
    previews. Finding no file at all is an error, as an empty cohort would
    otherwise flow silently into every later step.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    found = [path for path in plist if _holds_data(spark, path)]
    if not found:
        raise FileNotFoundError(f"no Parquet files at {plist}")
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(*found)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df
