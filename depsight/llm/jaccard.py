"""Jaccard join of word shingles with prefix filters under several token orders.

If two sets are similar enough, then under any order of all tokens their first
few tokens have one in common. A pair is therefore compared only if that holds
under three orders: rare shingles first, and least and greatest hash first.
Shingles that no other text has are never exchanged beyond a first, short prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.llm.common import kept, sized, stored
from depsight.llm.components import components

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Odd factor of the rolling hash, its inverse modulo 2^64, and a random number for each byte.
FACTOR = 0xC2B2AE3D27D4EB4F
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTES = np.random.default_rng(42).integers(0, 1 << 64, 256, dtype=np.uint64)
#: Shingles hashed at once, which bounds the memory of a very long text.
BLOCK = 100_000


class Powers:
    """Powers of the factor and of its inverse, made once for the longest line so far."""

    def __init__(self, _: str):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            self.up, self.down = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, f, dtype=np.uint64))))
                                  for f in (FACTOR, INVERSE))
        return self.up, self.down


def shingle_hashes(text: str | None, words: int, powers: Powers) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles, least first.

    A shingle's hash comes from two running sums over the bytes of its line, so no shingle is cut out.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    line = np.frombuffer(b" ".join(found), dtype=np.uint8)
    ends = np.append(np.flatnonzero(line == 32), len(line))
    size = min(words, len(found))
    starts = np.concatenate(([0], ends[:len(found) - size] + 1))
    out = []
    for at in range(0, len(starts), BLOCK):
        first, last = starts[at:at + BLOCK], ends[size - 1:][at:at + BLOCK]
        low = first[0]
        up, down = powers.upto(int(last[-1] - low) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[line[low:last[-1]]] * up[:last[-1] - low], dtype=np.uint64)))
        mixed = (sums[last - low] - sums[first - low]) * down[first - low]
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
        out.append(mixed)
    return np.unique(np.concatenate(out))


def needed(size, percent: int):
    """Tokens that a set of ``size`` must share with another one to be similar enough."""
    return -(-size * percent // 100)


def _needed(size: Column, percent: int) -> Column:
    return F.ceil(size * percent / F.lit(100))


def _spare(size):
    """Tokens beyond the shortest prefix, which then must share as many more."""
    return size // 10


def shingle_sets(text: Column, words: int, percent: int | None) -> Column:
    """(n, node, tokens) of a text: its number of shingles, a hash of the set, and the set, least hash first.

    With ``percent`` given, ``tokens`` is only the prefix in which similar sets meet.
    """
    @F.pandas_udf("struct<n: long, node: long, tokens: array<long>>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_digest

        powers = kept("shingle-powers", "", Powers)
        for batch in batches:
            out = []
            for text in batch:
                tokens = shingle_hashes(text, words, powers)
                n = len(tokens)
                node = int.from_bytes(xxh64_digest(tokens.tobytes()), "big", signed=True)
                size = n if percent is None else min(n, n - needed(n, percent) + 1 + _spare(n))
                out.append((n, node, tokens[:size].view(np.int64)))
            yield pd.DataFrame(out, columns=["n", "node", "tokens"])
    return sets(text)


def _likely(prints: DataFrame, percent: int) -> DataFrame:
    """Sets of ``prints`` whose prefix meets those of other sets often enough to have a partner."""
    held = prints.select("node", "n", F.explode("tokens").alias("token"))
    shared = (held.groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("b"))
              .filter("a <> b").select("token"))
    met = held.join(shared, "token").groupBy("node", "n").agg(F.count_distinct("token").alias("met"))
    least = _needed(F.col("n"), percent)  # a partner may be that much smaller, and so may its prefix
    return met.filter(F.col("met") >= 1 + F.floor(least / 10)).select("node")


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with their shared tokens, rarest first, that are large enough a part of them to have a partner."""
    held = sets.select("node", F.explode("tokens").alias("token"))
    counts = held.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    found = held.join(counts, "token").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("shared"))
    out = sets.join(found, "node").withColumn("need", _needed(F.col("n"), percent))
    return out.filter(F.size("shared") >= F.col("need")).select(
        "node", "n", F.col("shared.token").alias("shared"),
        F.slice("tokens", F.lit(1), (F.col("n") - F.col("need") + 1).cast("int")).alias("first"),
        F.slice("tokens", -(F.col("n") - F.col("need") + 1).cast("int"), (F.col("n") - F.col("need") + 1).cast("int")).alias("last"),
        (F.col("n") - F.size("shared")).alias("own"),
        # tokens of its own come before all shared ones, so they use up the prefix
        (F.size("shared") - F.col("need") + 1).cast("int").alias("open"))


def _similar(pairs: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that meet under the other two orders too and are similar enough."""
    sides = [ranked.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("n", "first", "last", "shared")))
             for side in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    met = both.filter(F.arrays_overlap("a_first", "b_first") & F.arrays_overlap("a_last", "b_last"))
    common = F.size(F.array_intersect("a_shared", "b_shared"))
    return met.filter(100 * common >= percent * (F.col("a_n") + F.col("b_n") - common)).select("a", "b")


def similar_sets(ranked: DataFrame, percent: int) -> DataFrame:
    """(node, root) of all sets with a partner: components of the sets that are similar enough.

    The sets that meet at a token are first compared with one of them, the one
    with the fewest shingles of its own: the text that others were copied from.
    What this ties together needs no more pairs. After that, every set outside
    a token's largest component is compared with all sets of other components
    there, so no link between components is missed.
    """
    held = ranked.select("node", "n", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("open"))).alias("at", "token"))
    held = held.withColumn("left", F.col("n") - F.col("own") - F.col("at"))  # tokens from this one on
    held = stored(held, "shingle-prefixes")
    hubs = held.groupBy("token").agg(F.min(F.struct(F.col("own") / F.col("n"), "node", "n")).alias("hub"), F.count(F.lit(1)).alias("sets"))
    near = held.join(hubs.filter("sets > 1").select("token", F.col("hub.node").alias("b"), F.col("hub.n").alias("b_n")), "token")
    in_size = F.least("n", "b_n") * 100 >= F.greatest("n", "b_n") * percent
    pairs = near.filter((F.col("node") != F.col("b")) & in_size).select(F.col("node").alias("a"), "b").distinct()
    links = stored(_similar(pairs, ranked, percent), "shingle-links")
    roots = stored(components(links), "shingle-roots")

    placed = held.select("node", "n", "left", "token").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = placed.groupBy("token", "root").agg(F.count(F.lit(1)).alias("sets"))
    main = parts.groupBy("token").agg(F.max(F.struct("sets", "root")).alias("m"), F.count(F.lit(1)).alias("parts"))
    main = main.filter("parts > 1").select("token", F.col("m.root").alias("main"))
    open_sets = stored(placed.join(main, "token"), "shingle-open")
    left = open_sets.filter("root <> main").select("token", F.col("node").alias("a"), F.col("n").alias("a_n"), F.col("left").alias("a_left"),
                                                   F.col("root").alias("a_root"))
    right = open_sets.select("token", F.col("node").alias("b"), F.col("n").alias("b_n"), F.col("left").alias("b_left"),
                             F.col("root").alias("b_root"), "main")
    apart = (F.col("a_root") != F.col("b_root")) & ((F.col("b_root") == F.col("main")) | (F.col("a") < F.col("b")))
    # behind the first token that two sets share, enough must be left of both
    enough = F.least("a_left", "b_left") * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent
    rest = left.join(right, "token").filter(apart & enough).select("a", "b").distinct()
    more = stored(_similar(rest, ranked, percent), "shingle-links")
    return roots if more.isEmpty() else components(links.unionByName(more))


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked if their sets of distinct ``words``-word shingles
    share at least ``percent`` in a hundred of all their shingles; component_id
    is the least doc_id reachable by links. A-Z are lower-cased, words are runs
    without ASCII white space, and a text of fewer words is one shingle.
    Null texts and texts without words have no shingle and no link. Equal sets
    are compared once, so thousands of copies cost no pairs. Rows with a null
    doc_id are linked too but name a component only if all its ids are null.
    """
    prints = stored(docs.select("doc_id", shingle_sets(F.col("text"), words, percent).alias("s")).select("doc_id", "s.*"), "shingles")
    full = prints.filter("n > 0")
    likely = stored(_likely(full, percent), "shingle-nodes")
    one = stored(full.join(sized(likely), "node").groupBy("node").agg(F.min("doc_id").alias("_id")), "shingle-documents")
    picked = docs.join(sized(one.select("_id").distinct()), docs["doc_id"].eqNullSafe(F.col("_id"))).select("text")
    sets = picked.select(shingle_sets(F.col("text"), words, None).alias("s")).select("s.*").join(sized(likely), "node")
    ranked = stored(_ranked(stored(sets.dropDuplicates(["node"]), "shingle-candidates"), percent), "shingle-sets")
    roots = similar_sets(ranked, percent)
    nodes = full.groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    named = nodes.join(nodes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    alone = prints.filter("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return full.join(named, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)
