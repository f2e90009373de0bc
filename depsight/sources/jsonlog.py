"""Readers for JSON-lines scanner output: per-file parse statistics and all entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from depsight.functions.jsonsplit import split_objects

SCAN_ENTRY_SCHEMA = (
    "status STRING, repo STRING, timestamp STRING, error STRING, "
    "scorecard STRUCT<date: STRING, repo: STRUCT<name: STRING>, score DOUBLE, "
    "checks: ARRAY<STRUCT<name: STRING, score: BIGINT, reason: STRING>>>"
)


def parse_stats(log: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, lines holding exactly one object, and the rest."""
    s = log.select("source_file", split_objects(F.col("line")).alias("s"))
    return s.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("s.blank")).alias("blank"),
        F.count_if(F.col("s.single")).alias("parsed"),
    ).select("source_file", "lines", "blank", "parsed",
             (F.col("lines") - F.col("blank") - F.col("parsed")).alias("malformed"))


def concatenated_entries(log: DataFrame, schema: str = SCAN_ENTRY_SCHEMA) -> DataFrame:
    """Every JSON object of every line, in order, with its position on the line.

    A segment that fails to parse ends its line; objects before it are kept.
    """
    return entries_of(split_lines(log), schema)


def split_lines(log: DataFrame) -> DataFrame:
    """Each line with its objects and its number of malformed segments, in column ``s``."""
    return log.select("source_file", "line_no", split_objects(F.col("line")).alias("s"))


def entries_of(lines: DataFrame, schema: str = SCAN_ENTRY_SCHEMA) -> DataFrame:
    """The objects of split lines, one row each."""
    entries = lines.select("source_file", "line_no", F.posexplode("s.objects").alias("pos", "text"))
    return entries.select("source_file", "line_no", "pos", F.from_json("text", schema).alias("entry"))


def malformed_segments(lines: DataFrame) -> DataFrame:
    """Malformed segments per file, lines without any readable object included."""
    return lines.groupBy("source_file").agg(F.sum("s.malformed").cast("bigint").alias("malformed"))
