"""SentencePiece encoding with the N best segmentations, and decoding."""

from __future__ import annotations

import heapq
import math
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.llm.common import WordCache, give_back, kept

#: No piece holds a space behind its first letters, a line break, or a letter with a mark behind
#: it, so these stretches are segmented apart.
STRETCH = re.compile(r"▁*+\n?[A-Za-zß-öø-ÿ]++(?=[^\w▁])|[^\w\s▁]++(?=\n)|▁*[^▁]+|▁+")

#: Rows handed back to Spark at once: their ids take several times the memory of the texts.
OUTPUT_ROWS = 500
#: Stretches whose segmentation a Python worker holds at least; twice as many take about 55 MB.
HELD = 120_000
#: Cells of four bytes that hold the two scores in front of a stretch's ids.
HEAD = 4
ENCODED = ("doc_id string, ids array<int>, score double, others array<struct<score: double, "
           "changes: array<struct<at: int, length: int, ids: array<int>>>>>")


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceLattice:
    """Segmentations of a stretch of text over a model's pieces, best first.

    The model ranks its pieces by merge order; a piece's log-probability
    follows Zipf's law over that rank. Characters without a piece are spelled
    in byte pieces, which cost more than any piece.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        scores = [self.model.get_score(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i)
                                                or self.model.is_byte(i) or self.model.is_unused(i))]
        if any(len(STRETCH.findall(self.model.id_to_piece(i))) > 1 for i in plain):
            raise ValueError("this model has pieces that reach over the stretches in which texts are segmented")
        total = math.log(sum(1 / (k + 2.7) for k in range(len(plain))))
        self.trie: dict = {}  # letter -> [letters that follow, piece that ends here or None, its score]
        for rank, i in enumerate(sorted(plain, key=lambda i: (-scores[i], i))):
            node = [self.trie]
            for letter in self.model.id_to_piece(i):
                node = node[0].setdefault(letter, [{}, None, 0.0])
            node[1:] = i, -math.log(rank + 2.7) - total
        self.letters = {letter for letter, (_, i, _) in self.trie.items() if i is not None}
        self.byte = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_cost = -math.log(len(plain) + 2.7) - total - 1.0

    def forward(self, text: str) -> tuple[list[float], list[list[tuple[int, tuple[int, ...], float]]]]:
        """Viterbi scores of every position, and the edges (start, ids, score) that end there."""
        best, edges = [0.0] + [-math.inf] * len(text), [[] for _ in range(len(text) + 1)]
        for start in range(len(text)):
            here, follow, at = best[start], self.trie, start
            while at < len(text) and text[at] in follow:
                follow, i, score = follow[text[at]]
                at += 1
                if i is not None:
                    edges[at].append((start, (i,), score))
                    best[at] = max(best[at], here + score)
            if text[start] not in self.letters:  # this character has no piece of its own
                spelled = self.spell(text[start])
                score = self.byte_cost * len(spelled)
                edges[start + 1].append((start, spelled, score))
                best[start + 1] = max(best[start + 1], here + score)
        return best, edges

    def two_best(self, text: str) -> tuple[tuple[int, ...], float, float]:
        """The best segmentation's ids and score, and what the second best loses, without listing the edges."""
        size, trie = len(text), self.trie
        best, second = [-math.inf] * (size + 1), [-math.inf] * (size + 1)
        best[0], back = 0.0, [None] * (size + 1)
        for start in range(size):
            here, next_best, follow, at = best[start], second[start], trie, start
            while at < size and text[at] in follow:
                follow, piece, gain = follow[text[at]]
                at += 1
                if piece is not None:
                    score = here + gain
                    if score > best[at]:
                        other = next_best + gain
                        second[at] = other if other > best[at] else best[at]
                        best[at], back[at] = score, (start, piece)
                    elif score > second[at]:
                        second[at] = score
            if text[start] not in self.letters:  # spelled in byte pieces
                spelled = self.spell(text[start])
                score = here + self.byte_cost * len(spelled)
                if score > best[start + 1]:
                    second[start + 1] = max(best[start + 1], next_best + score - here)
                    best[start + 1], back[start + 1] = score, (start, spelled)
                else:
                    second[start + 1] = max(second[start + 1], score)
        ids, at = [], size
        while at:
            at, piece = back[at]
            if isinstance(piece, int):
                ids.append(piece)
            else:
                ids.extend(reversed(piece))
        return tuple(reversed(ids)), best[size], best[size] - second[size]

    def spell(self, letter: str) -> tuple[int, ...]:
        return tuple(self.byte[b] for b in letter.encode("utf-8", "replace"))

    def n_best(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best (score, ids), by A* from the end: forward scores are exact for what is left."""
        best, edges = self.forward(text)
        found, queue, turn = [], [(-best[-1], 0, len(text), 0.0, None)], 0
        while queue and len(found) < n:
            cost, _, at, behind, tail = heapq.heappop(queue)
            if not at:
                ids = []
                while tail:
                    ids.extend(tail[0])
                    tail = tail[1]
                found.append((-cost, tuple(ids)))
                continue
            for start, ids, score in edges[at]:
                turn += 1
                heapq.heappush(queue, (-(best[start] + score + behind), turn, start, behind + score, (ids, tail)))
        return found


def _segmenter(path: str) -> tuple[WordCache, Callable]:
    """What ``_unpack`` reads for each stretch, and the ``n`` best segmentations of one.

    A stretch is held as one string of bytes: its score, the loss of its second
    best segmentation and its ids. That is under half the memory of a tuple.
    """
    lattice = PieceLattice(path)

    def work(stretches: list[str]) -> Iterator[bytes]:
        for ids, score, loss in map(lattice.two_best, stretches):
            yield struct.pack(f"={HEAD // 2}d{len(ids)}i", score, loss, *ids)
    return WordCache(work, HELD), lru_cache(20_000)(lattice.n_best)


def _unpack(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(all ids in order, number of ids, score, loss of the second best) of a text's stretches."""
    cells = np.frombuffer(b"".join(found), dtype=np.int32)
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // cells.itemsize
    heads = (np.cumsum(sizes) - sizes)[:, None] + np.arange(HEAD)
    is_id = np.ones(len(cells), dtype=bool)
    is_id[heads] = False
    scores, losses = cells[heads].view(np.float64).T
    return cells[is_id], sizes - HEAD, scores, losses


def _combine(stretches: list[str], gaps: np.ndarray, n: int, options) -> list[tuple[float, list[tuple[int, int]]]]:
    """The ``n`` best choices over a whole text, as (loss, [(stretch, option)]), the best first."""
    near = np.argsort(gaps, kind="stable")[:n - 1] if len(gaps) <= 4 * n else np.argpartition(gaps, n - 1)[:n - 1]
    ways = [(0.0, [])]
    for at in sorted(near.tolist()):
        found = options(stretches[at])
        ways = heapq.nsmallest(n, [(loss + found[0][0] - score, picks + [(at, k)] if k else picks)
                                   for loss, picks in ways for k, (score, _) in enumerate(found)])
    return ways


def encode(text: str | None, path: str, n: int = 4) -> tuple[np.ndarray, float, list]:
    """(ids, score, others) of a whole text: its best segmentation and how the next ones differ from it."""
    if not text:
        return np.empty(0, dtype=np.int32), 0.0, []
    words, options = kept("pieces", path, _segmenter)
    stretches = STRETCH.findall("▁" + text.replace(" ", "▁"))
    best, sizes, scores, losses = _unpack(words.all(stretches))
    score = math.fsum(scores.tolist())
    ways = _combine(stretches, losses, n, lambda s: options(s, n)) if n > 1 else []
    others = []
    if len(ways) > 1:
        starts = np.cumsum(sizes) - sizes
        others = [(score - loss, [(int(starts[at]), int(sizes[at]), list(options(stretches[at], n)[k][1]))
                                  for at, k in picks]) for loss, picks in ways[1:]]
    return best, score, others


def decode(ids: Column, path: str) -> Column:
    """The text that a sequence of piece ids spells; null gives an empty text."""
    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in batches:
            yield pd.Series([model.decode(i.tolist()) if i is not None and len(i) else "" for i in batch])
    return spell(ids)


def encode_documents(docs: DataFrame, path: str, n: int = 4, held: int = HELD) -> DataFrame:
    """(doc_id, n_pieces, score, ids, others): the ``n`` best segmentations of every whole text into pieces.

    ``ids`` and ``score`` are the best one's. ``others`` lists the next ones by
    falling score with their changes to it: the ``length`` ids from ``at`` on
    give way to ``ids``. A null text is an empty one: no ids, score 0, no
    others. Null ids and repeated rows are encoded like any other. Workers with
    memory to spare save a quarter of the time if they hold more stretches.
    """
    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept("pieces", path, _segmenter)[0].limit = held
        for batch in batches:
            for at in range(0, len(batch), OUTPUT_ROWS):
                rows = batch.iloc[at:at + OUTPUT_ROWS]
                found = pd.DataFrame([encode(t, path, n) for t in rows["text"]], columns=["ids", "score", "others"])
                yield found.assign(doc_id=rows["doc_id"].to_numpy())
        give_back()

    ids = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(segment, ENCODED)
    return ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.size("ids").alias("n_pieces"),
                      "score", "ids", "others")
