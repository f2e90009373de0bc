"""Shared stages of the study pipeline, materialised once per session and root folder.

The pipeline is a chain of published tables (history, features, lag metrics,
the final table). Each stage is built lazily the first time a job needs it and
then either written as a table in the run folder or checkpointed to the shared
checkpoint folder. Both cut the lineage, so a lost executor recomputes from the
stored stage instead of from the raw inputs, and later jobs reuse the stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from depsight.session import bound_batches, checkpoint_root, run_folder, ship_package, shuffle_joins, state_folder
from depsight.sources import sinks
from depsight.sources.tables import load

_STUDIES: dict[tuple[str, str], "Study"] = {}


class Study:
    """Lazily built, cached stages over the tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stages: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Study":
        key = (spark.sparkContext.applicationId, root.rstrip("/"))
        if key not in _STUDIES:
            ship_package(spark)
            bound_batches(spark)
            shuffle_joins(spark)
            _STUDIES[key] = cls(spark, root)
        return _STUDIES[key]

    @classmethod
    def reset(cls) -> None:
        """Forget every cached stage (the stored files stay until the session ends)."""
        _STUDIES.clear()

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.root, name)

    def folder(self, name: str) -> str:
        """Where this study publishes ``name``: one folder per input root, so
        studies of two roots in one session never replace each other's tables."""
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        return run_folder(self.spark, f"{tag}/{name}")

    def state(self, name: str) -> str:
        """Where ``name`` is kept for later sessions (see ``state_folder``)."""
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        return state_folder(self.spark, f"{tag}/{name}")

    def stage(self, name: str, build: Callable[[], DataFrame], publish: bool = False) -> DataFrame:
        """Build ``name`` once; publish it as a table or checkpoint it."""
        if name not in self._stages:
            df = build()
            if publish:
                df = sinks.write_table(df, self.folder(name))
            else:
                checkpoint_root(self.spark)
                df = df.checkpoint(eager=True)
            self._stages[name] = df
        return self._stages[name]

    def value(self, name: str, build: Callable[[], object]):
        """Cache a small driver-side result (fitted coefficients, cut points)."""
        key = "value:" + name
        if key not in self._stages:
            self._stages[key] = build()
        return self._stages[key]
