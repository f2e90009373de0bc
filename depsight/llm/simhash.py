"""SimHash near-duplicates: fingerprints of word shingles linked by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.llm.common import give_back, release, stored, without
from depsight.llm.components import components

BITS = 64


def fingerprint(text: Column, words: int = 4, seed: int = 42) -> Column:
    """64-bit SimHash of a text as a signed long.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle of ``words`` words (repeats included; a shorter text is one
    shingle) is hashed with XXH64. A bit is set if more than half of the
    hashes set it. A null text or one without words has fingerprint zero.
    """
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import numpy as np
        from xxhash import xxh64_digest

        lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

        def one(value: str | None) -> int:
            found = (value or "").encode("utf-8", "surrogatepass").translate(lower).split()
            if not found:
                return 0
            line = b" ".join(found)
            ends = np.cumsum([len(w) + 1 for w in found]) - 1
            k = min(words, len(found))
            starts = np.concatenate(([0], ends[:len(found) - k] + 1))
            counts = np.zeros(BITS, dtype=np.int64)
            for at in range(0, len(starts), 100_000):  # bounds the memory of a very long text
                spans = zip(starts[at:at + 100_000].tolist(), ends[k - 1:][at:at + 100_000].tolist())
                digests = b"".join([xxh64_digest(line[a:b], seed) for a, b in spans])
                counts += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(
                    axis=0, dtype=np.int64)
            return int(np.packbits(counts * 2 > len(starts)).view(">i8")[0])

        release()
        for batch in batches:
            yield pd.Series([one(t) for t in batch], dtype="int64")
        give_back()
    return simhash(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` nearly equal runs of bits that cover the fingerprint."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints in column ``fp`` at ``max_bits`` or fewer differing bits.

    Two such fingerprints differ in at most ``max_bits // segments`` bits of
    some segment. Every fingerprint looks up the small Hamming ball around
    each of its segments in the table of segment values; a match is verified
    on the whole distance. Of the two directions only one is looked up: the
    side whose lowest differing bit is 0 flips it. More segments mean smaller
    balls but more matches to verify; three suit up to some 10 million
    different fingerprints, two suit more.
    """
    radius = max_bits // segments
    masks, keys = [], []
    for number, (shift, width) in enumerate(_segments(segments)):
        segment = _signed(((1 << width) - 1) << shift)
        keys.append(F.struct(F.lit(number).alias("s"), F.col("fp").bitwiseAND(F.lit(segment)).alias("v")))
        for flips in range(radius + 1):
            for bits in combinations(range(shift, shift + width), flips):
                lowest = _signed(1 << bits[0]) if bits else 0
                masks.append((number, segment, _signed(sum(1 << b for b in bits)), lowest))
    ball = F.array(*[F.struct(F.lit(n).alias("s"), F.lit(seg).alias("seg"), F.lit(m).alias("m"),
                              F.lit(low).alias("low")) for n, seg, m, low in masks])
    probes = (prints.select(F.col("fp").alias("a"), F.explode(ball).alias("p"))
              .filter(F.col("a").bitwiseAND(F.col("p.low")) == 0)
              .select("a", F.col("p.s").alias("s"), (F.col("p.m") == 0).alias("same"),
                      F.col("a").bitwiseAND(F.col("p.seg")).bitwiseXOR(F.col("p.m")).alias("v")))
    table = prints.select(F.col("fp").alias("b"), F.explode(F.array(*keys)).alias("k")).select("b", "k.s", "k.v")
    near = ((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            & (~F.col("same") | (F.col("a") < F.col("b"))))
    # both sides are far larger than the size estimated before the explode, so neither may be broadcast
    p, t = probes.alias("p").hint("merge"), table.alias("t")
    return (p.join(t, (F.col("p.s") == F.col("t.s")) & (F.col("p.v") == F.col("t.v")) & near)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) of every document; component_id is the least doc_id reachable.

    Equal fingerprints are one node, so thousands of copies cost no pairs.
    Null texts have fingerprint zero and are linked like any other; rows with
    a null doc_id are linked too but never name a component unless all of its
    ids are null; repeated ids keep one row each.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "simhash")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash-nodes")
    roots = components(near_links(nodes, max_bits, segments)).withColumnsRenamed({"node": "fp"})
    tied = nodes.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = tied.join(tied.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(named.select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with only the least doc_id of each near-duplicate component left."""
    found = near_duplicates(docs, words, max_bits)
    return without(docs, found.filter("doc_id <> component_id").select("doc_id"))
