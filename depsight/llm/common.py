"""Steps the corpus operators share: reading tables, storing intermediates, picking rows by id."""

from __future__ import annotations

import ctypes
import gc
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from depsight.session import bound_batches, run_folder, ship_package

#: Up to this many ids (8 bytes each) are sent to every executor; more are shuffled.
BROADCAST_IDS = 1_000_000


def prepare(spark: SparkSession) -> None:
    """Ready a session for texts: ship this package, and bound Arrow batches by their bytes."""
    ship_package(spark)
    bound_batches(spark)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table below ``root``, by any path that Spark can read."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared folder and read it back.

    Later steps start from the files, so a lost executor never recomputes the
    plan behind them and two readers always see the same rows.
    """
    path = run_folder(df.sparkSession, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(ids: DataFrame, rows: int | None = None) -> DataFrame:
    """``ids`` with a broadcast hint if it holds at most ``BROADCAST_IDS`` rows."""
    return F.broadcast(ids) if (ids.count() if rows is None else rows) <= BROADCAST_IDS else ids


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in ``dropped`` (one column); rows with a null id stay."""
    gone = stored(dropped.toDF("_gone").filter("_gone IS NOT NULL").distinct(), "dropped")
    return docs.join(sized(gone), docs["doc_id"] == gone["_gone"], "left_anti")


def crc_bucket(doc_id: Column, buckets: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``buckets``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


_KEPT: dict[tuple[str, str], object] = {}


def kept(name: str, path: str, build: Callable[[str], object]):
    """What ``build`` makes of ``path``, held by a Python worker over its tasks.

    Workers outlive a job, so they hold one such object at a time: another one,
    or an operator that calls ``release``, takes its place.
    """
    if (name, path) not in _KEPT:
        release()
        _KEPT[name, path] = build(path)
    return _KEPT[name, path]


def release() -> None:
    """Free the memory that an earlier job's tasks left in this Python worker."""
    if _KEPT:
        _KEPT.clear()
        give_back()


def give_back() -> None:
    """Return freed memory to the system, for the executor and the other workers on its machine.

    Arrow and the C library both hold on to it otherwise, and a worker outlives its task.
    """
    import pyarrow

    gc.collect()
    pyarrow.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:  # other C libraries than glibc have no such call
        trim(0)


class WordCache(dict):
    """What ``work`` gives for each different word, worked out once while the word stays in use.

    A Python worker keeps it over its tasks. Once ``limit`` words are held,
    they become the older half, from which words still in use are taken back.
    """

    def __init__(self, work: Callable[[list[str]], Iterable], limit: int = 400_000):
        super().__init__()
        self.work, self.limit, self.older = work, limit, {}

    def learn(self, words: set[str]) -> None:
        """Hold the results of all ``words``, at least until the next call."""
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        missing = [w for w in words if w not in self]
        self.update((w, self.older[w]) for w in missing if w in self.older)
        new = [w for w in missing if w not in self]
        if new:
            self.update(zip(new, self.work(new)))

    def all(self, words: list[str]) -> list:
        """The results of all ``words`` in order."""
        self.learn(set(words))
        return list(map(self.__getitem__, words))
