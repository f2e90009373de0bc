"""Exact duplicates: binary fuse filters of an immutable snapshot screen incoming digests."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.llm.common import sized, stored, without

SPACE = " \t\n\x0b\x0c\r"
#: Distinct digests a filter bucket is planned for; hashing keeps buckets near this size.
BUCKET_KEYS = 200_000


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACE, "")


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys with a seeded multiply-and-shift finaliser."""
    h = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _places(h: np.ndarray, length: int, starts: int) -> np.ndarray:
    """Three slots per key, one in each of three neighbouring segments of ``length`` slots."""
    first = ((h >> np.uint64(40)) * np.uint64(starts)) >> np.uint64(24)
    slots = [(first + np.uint64(j)) * np.uint64(length) + ((h >> np.uint64(13 * j)) & np.uint64(length - 1))
             for j in range(3)]
    return np.stack(slots, axis=1).astype(np.int64)


def _tags(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, segment length, segment starts, slots) of a binary fuse filter over distinct keys.

    The three slots of every member xor to its 8-bit tag. Keys that own a slot
    alone are peeled in waves and assigned in reverse; a seed whose keys do
    not all peel is followed by the next.
    """
    n = len(keys)
    length = 1 << min(12, max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    starts = max(1, math.ceil(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3))) / length))
    for seed in range(1, 1000):
        h = _mix(keys, seed)
        places = _places(h, length, starts)
        size = (starts + 2) * length
        count = np.bincount(places.ravel(), minlength=size)
        owners = np.zeros(size, dtype=np.int64)
        np.add.at(owners, places.ravel(), np.repeat(np.arange(n), 3))
        waves, free = [], np.flatnonzero(count == 1)
        while len(free):
            peeled, at = np.unique(owners[free], return_index=True)
            waves.append((peeled, free[at]))
            touched = places[peeled].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(owners, touched, np.repeat(peeled, 3))
            free = np.unique(touched)
            free = free[count[free] == 1]
        if sum(len(k) for k, _ in waves) == n:
            slots, tags = np.zeros(size, dtype=np.uint8), _tags(h)
            for peeled, own in reversed(waves):
                slots[own] = 0
                slots[own] = tags[peeled] ^ np.bitwise_xor.reduce(slots[places[peeled]], axis=1)
            return seed, length, starts, slots.tobytes()
    raise ValueError("the keys repeat: a filter needs distinct keys")


def may_contain(keys: np.ndarray, seed: int, length: int, starts: int, slots: bytes) -> np.ndarray:
    """True for every member and for about 1 in 256 other keys."""
    h = _mix(keys, seed)
    table = np.frombuffer(slots, dtype=np.uint8)
    return np.bitwise_xor.reduce(table[_places(h, length, starts)], axis=1) == _tags(h)


def build_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter per digest bucket of a snapshot's groups (column ``key``)."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seed, length, starts, slots = build_filter(np.unique(rows["key"].to_numpy()).view(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "seed": seed, "length": length,
                             "starts": starts, "slots": [slots]})
    keyed = groups.select("key", F.pmod("key", F.lit(buckets)).alias("bucket"))
    return keyed.groupBy("bucket").applyInPandas(
        build, "bucket long, seed long, length long, starts long, slots binary")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digests (``sha``) that the snapshot's filters let through."""
    def check(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(rows):
            return rows[["sha"]][:0]
        f = found.iloc[0]
        hit = may_contain(rows["key"].to_numpy().view(np.uint64), int(f.seed), int(f.length), int(f.starts), f.slots)
        return rows.loc[hit, ["sha"]]
    keyed = groups.select("sha", "key", F.pmod("key", F.lit(buckets)).alias("bucket"))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(check, "sha string")


def _texts(docs: DataFrame, wanted: DataFrame, rows: int) -> DataFrame:
    """(sha, body): the normalised text of the wanted (doc, sha) rows."""
    found = docs.join(sized(wanted.select(F.col("doc").alias("_doc"), F.col("sha").alias("_sha")), rows),
                      docs["doc_id"].eqNullSafe(F.col("_doc")))
    body = found.select("_sha", normalised(F.col("text")).alias("body"))
    return body.filter(F.sha2("body", 256) == F.col("_sha")).dropDuplicates(["_sha"]).withColumnRenamed("_sha", "sha")


def duplicate_groups(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """Every row's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    ``in_snapshot`` marks the rows ingested earlier. They are reduced to one
    row per digest and frozen with a binary fuse filter per digest bucket. The
    other rows are grouped among themselves, their digests are screened, and
    only those let through meet the snapshot's groups, where the texts
    themselves are compared before two groups become one.

    The row with the most code points in the original text stays, then the
    least doc_id (null ids come last). A null text is an empty one. Rows that
    repeat a doc_id are rows of their own in ``group_size``; all rows with the
    id and length of the row that stays count as kept.
    """
    docs = docs.select("doc_id", "text", F.coalesce(in_snapshot, F.lit(False)).alias("old"))
    rows = stored(docs.select(
        "doc_id", "old", F.length(F.coalesce("text", F.lit(""))).alias("points"),
        F.sha2(normalised(F.col("text")), 256).alias("sha")), "digests")
    order = F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id"))
    groups = stored(rows.groupBy("old", "sha").agg(
        F.count(F.lit(1)).alias("size"), F.min(order).alias("best"),
    ).withColumn("key", F.xxhash64("sha")), "digest-groups")
    snapshot, batch = groups.filter("old"), groups.filter("NOT old")
    buckets = max(1, -(-groups.count() // BUCKET_KEYS))
    filters = stored(build_filters(snapshot, buckets), "fuse-filters")
    maybe = screen(batch, filters, buckets)
    pairs = stored(maybe.join(snapshot.select("sha", F.col("best.doc_id").alias("old_doc")), "sha")
                   .join(batch.select("sha", F.col("best.doc_id").alias("new_doc")), "sha"), "digest-pairs")
    n = pairs.count()
    old, new = [_texts(docs.filter(side), pairs.select(F.col(doc).alias("doc"), "sha"), n).withColumnRenamed("body", doc)
                for side, doc in (("old", "old_doc"), ("NOT old", "new_doc"))]
    same = old.join(new, "sha").filter("old_doc = new_doc").select("sha", F.lit(True).alias("same"))
    # groups of both sides merge where their texts are equal, and stay apart otherwise
    sides = groups.join(same, "sha", "left").withColumn(
        "part", F.when(F.col("same"), "both").when(F.col("old"), "old").otherwise("new"))
    merged = sides.groupBy("sha", "part").agg(F.sum("size").alias("group_size"), F.min("best").alias("best"))
    final = sides.select("sha", "old", "part").join(merged, ["sha", "part"]).drop("part")
    return rows.join(final, ["sha", "old"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (order == F.col("best")).alias("kept"), F.col("sha").alias("text_sha256"))


def earlier_half(docs: DataFrame) -> Column:
    """Marks the lower half of the id range: ids rise as documents come in."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of equal texts.

    Rows with a null id stay, since no id names them; of rows that repeat both
    id and text all stay or none.
    """
    found = duplicate_groups(docs, earlier_half(docs))
    return without(docs, found.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("NOT kept").select("doc_id"))
