"""Benchmark decontamination: rare n-gram seeds find passages, Smith-Waterman alignment scores them."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from depsight.llm.common import give_back, release, without

#: Characters of test items sent to every executor at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 8_000_000
#: Shorter items are only found whole and unchanged.
ITEM_WORDS = 5
#: Items that a run may belong to before the words around it are looked at.
FEW = 4
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def align(item: list[str], passage: list[str]) -> tuple[float, int]:
    """Best local alignment score of ``item`` in ``passage`` and the position after its last word."""
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    target = np.array([codes.get(w, -1) for w in passage])
    step = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row + GAP, 0.0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(target == codes[word], MATCH, MISMATCH))
        row = np.maximum.accumulate(new - step) + step  # gaps along the passage
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


class SeedIndex:
    """Where runs of ``n`` words stand in test items, and which items a passage can match at all.

    An alignment that scores ``min_score`` of an item holds that share of its
    words, so it holds one of its rarest words too: as many as may be missing,
    and one more. Where a run belongs to many items, only those with such a
    word nearby are aligned, and none is left out.
    """

    def __init__(self, items: list[list[str]], n: int, min_score: float):
        self.items, self.n = items, n
        self.whole: dict[tuple[str, ...], list[int]] = defaultdict(list)  # items too short to be found by parts
        self.places: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        self.rare: dict[str, set[int]] = defaultdict(set)
        common = Counter(w for ws in items for w in set(ws))
        for number, ws in enumerate(items):
            if len(ws) < ITEM_WORDS:
                self.whole[tuple(ws)].append(number)
                continue
            for at in range(len(ws) - n + 1):
                self.places[tuple(ws[at:at + n])].append((number, at))
            for word in sorted(ws, key=lambda w: (common[w], w))[:len(ws) - math.ceil(min_score * len(ws)) + 1]:
                self.rare[word].add(number)
        self.reach = 3 * max(map(len, items), default=0)

    def near(self, words: list[str], at: int) -> list[tuple[int, int]]:
        """(item, position) of the run at ``at``, for the items that the words around it can match."""
        found = self.places.get(tuple(words[at:at + self.n]), [])
        if len(found) <= FEW:
            return found
        around = set(words[max(0, at - self.reach):at + self.reach]) & self.rare.keys()
        likely = set().union(*(self.rare[w] for w in around))
        return [hit for hit in found if hit[0] in likely]


def score(item: list[str], passage: list[str]) -> tuple[float, int, int]:
    """Share of the item's own score that its best alignment reaches, and the words of the passage it covers."""
    best, end = align(item, passage)
    _, back = align(item[::-1], passage[:end][::-1])
    return best / (MATCH * len(item)), end - back, end


def _matches(items: list[list[str]], n: int, min_score: float):
    """UDF: the items that a text holds, as (item, score, first word, end).

    Passages are found and aligned in one function: every further one that a
    task calls has a Python worker of its own, which stays after the task.
    """
    @F.pandas_udf("array<struct<item: int, score: double, first_word: int, end_word: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release()
        index = SeedIndex(items, n, min_score)
        grams = defaultdict(list)
        for gram in [*index.places, *index.whole]:
            grams[len(gram)].append(gram)
        known = {w: i for i, w in enumerate({w for line in grams.values() for g in line for w in g}, 1)}
        mix = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(max(grams, default=0))], dtype=np.uint64)
        keys = {size: np.sort(np.array([sum(known[w] * int(m) for w, m in zip(g, mix)) & (1 << 64) - 1 for g in line],
                                       dtype=np.uint64)) for size, line in grams.items()}

        def starts(codes: np.ndarray, size: int) -> list[int]:
            """Where a text of word codes may hold one of the runs of ``size`` words."""
            if len(codes) < size:
                return []
            sums = sum(codes[i:len(codes) - size + 1 + i] * mix[i] for i in range(size))
            at = np.minimum(np.searchsorted(keys[size], sums), len(keys[size]) - 1)
            return np.flatnonzero(keys[size][at] == sums).tolist()

        def one(text: str | None) -> list[tuple[int, float, int, int]]:
            words = words_of(text)
            codes = np.fromiter((known.get(w, 0) for w in words), dtype=np.uint64, count=len(words))
            cells, out = set(), []

            def judge(item: int, start: int, passage: list[str]) -> None:
                share, first, end = score(items[item], passage)
                if share >= min_score:
                    out.append((item, share, start + first, start + end))
            for size in keys:
                for i in starts(codes, size):
                    for item in index.whole.get(tuple(words[i:i + size]), ()):
                        judge(item, i, words[i:i + size])
                    if size == n:
                        cells.update((item, (i - pos) // len(items[item])) for item, pos in index.near(words, i))
            for item, cell in sorted(cells):  # items that start in this cell, with half an item to spare
                size = len(items[item])
                start = max(0, cell * size - size // 2)
                passage = words[start:(cell + 2) * size + size // 2]
                # an alignment scores at most the words that both hold
                if (Counter(items[item]) & Counter(passage)).total() / (MATCH * size) >= min_score:
                    judge(item, start, passage)
            return out

        for batch in batches:
            yield pd.Series([one(t) for t in batch])
        give_back()
    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 3, min_score: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word) for every test item that a document holds.

    A run of ``seed_words`` words that a document shares with an item marks a
    passage, however many items hold the run. The passage counts from an
    alignment score of ``min_score`` of the item's own. With a quarter of its
    words replaced, a copy of an item of over ten words still has three in a
    row, wherever the replaced ones stand, and scores above 0.6. An item is
    searched in every document, whole texts included; the benchmark is sent
    out in blocks of bounded size, which have no influence on the result.

    Null and empty texts hold nothing, items of fewer than ``ITEM_WORDS`` words
    are found only where all of their words stand in a row, items without a
    word are not searched, equal items each give a row, and a null doc_id or
    item_id is carried along.
    """
    tests = benchmark.select("item_id", "text")
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS + 1)
    parts = []
    for block in range(blocks):
        rows = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        held = [(r["item_id"], w) for r in rows if (w := words_of(r["text"]))]
        items = [w for _, w in held]
        # an Arrow table, as Spark starts more Python workers to turn a list of rows into a table
        ids = docs.sparkSession.createDataFrame(pa.table({"item": range(len(held)), "item_id": [i for i, _ in held]}),
                                                f"item int, item_id {tests.schema['item_id'].dataType.simpleString()}")
        found = docs.select("doc_id", F.explode(_matches(items, seed_words, min_score)("text")).alias("m")).select("doc_id", "m.*")
        parts.append(found.join(F.broadcast(ids), "item").drop("item"))
    best = F.struct("score", -F.col("first_word"), "end_word")
    return reduce(DataFrame.unionAll, parts).groupBy("doc_id", "item_id").agg(F.max(best).alias("b")).select(
        "doc_id", "item_id", "b.score", (-F.col("b.col2")).alias("first_word"), "b.end_word")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, seed_words: int = 3, min_score: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    return without(docs, find_leaks(docs, benchmark, seed_words, min_score).select("doc_id"))
