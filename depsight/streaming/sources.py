"""File-stream sources over landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from depsight.session import is_local_path, local_part
from depsight.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """Read a landed table as a stream of its files, oldest first.

    A table stored as a single Parquet file is streamed from its folder with a
    file-name filter, so the other tables beside it are not picked up.
    """
    path = table_path(root, name)
    reader = (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
              .option("latestFirst", False))
    if is_local_path(path) and os.path.isfile(local_part(path)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_folder(spark: SparkSession, path: str, schema, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False).parquet(path))


def run_available(stream: DataFrame, checkpoint: str, handle_batch) -> None:
    """Process everything available now in micro-batches, then stop.

    Offsets are committed to ``checkpoint`` only after ``handle_batch``
    returns, so a batch that fails is replayed with the same id on the next
    run; handlers write idempotently per batch id.
    """
    query = (stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
