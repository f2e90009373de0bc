"""Writers for published tables: replace, CSV export, relaxed append, numbered chunks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from depsight.functions.ordering import row_index
from depsight.session import exists


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as Parquet at ``path``, replacing an earlier version, and read it back.

    Reading the written files back cuts the lineage: later steps start from the
    published table instead of recomputing the whole plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Export a table as CSV files with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by name; missing columns become typed nulls.

    A batch whose column is all null arrives untyped (void) and would otherwise
    fix the table's type to null; casting widens it to the declared type.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_relaxed(new: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Append a batch to the table at ``path`` without deduplication.

    The first batch creates the table; an empty batch appends nothing and never
    truncates existing rows. Returns the whole table after the append.
    """
    batch = conform(new, schema)
    batch.write.mode("append").parquet(path)
    return new.sparkSession.read.schema(schema).parquet(path)


def read_existing(spark, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` if nothing was written yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def chunk_numbers(rows: DataFrame, keys: list[str], path: str, size: int) -> DataFrame:
    """(keys, chunk) of every key ever seen, kept at ``path``: new keys fill the last chunk up, then open new ones."""
    spark, schema = rows.sparkSession, T.StructType([*[rows.schema[k] for k in keys], T.StructField("chunk", T.LongType())])
    known = read_existing(spark, path, schema)
    last = known.groupBy("chunk").count().orderBy(F.desc("chunk")).first()
    taken = last["chunk"] * size + last["count"] if last else 0
    fresh = row_index(rows.select(*keys).distinct().join(known, same_keys(rows, known, keys), "left_anti"), keys, "_at")
    fresh.select(*keys, F.floor((F.col("_at") + taken) / size).alias("chunk")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` under which nulls are equal."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def write_chunks(df: DataFrame, keys: list[str], path: str, size: int = 2500,
                 start: int = 0) -> DataFrame:
    """Write rows in numbered chunks of ``size`` keys, resumable from ``start``.

    A key gets its chunk when it is first seen and keeps it: the numbers are
    kept beside the table, so chunks stay as small when the table grows.
    Only chunks numbered ``start`` or higher are (re)written: dynamic partition
    overwrite replaces exactly those chunk folders and leaves earlier ones.
    """
    spark = df.sparkSession
    numbers = chunk_numbers(df, keys, f"{path.rstrip('/')}-keys", size)
    chunked = df.join(numbers, same_keys(df, numbers, keys)).select(*[df[c] for c in df.columns], "chunk").filter(
        F.col("chunk") >= start).repartition("chunk")
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        chunked.write.mode("overwrite").partitionBy("chunk").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    return spark.read.parquet(path)
