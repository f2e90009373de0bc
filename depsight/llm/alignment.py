"""Alignment of two tokenizers: groups of tokens that cover the same bytes of a text.

A text is read in ranges. Each gives a fragment: tokens that may belong to a
group begun further left, closed groups, and tokens that may go on further
right. Fragments compose associatively, so the ranges of a very long document
are tokenized in different tasks and joined by a tree of small merges.
"""

from __future__ import annotations

import gc
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from depsight.llm.common import WordCache, kept, sized, stored

#: Both tokenizers end a token before a space that follows a visible character or stands alone
#: before one, between a letter and a mark, and before a single line break, so these stretches
#: are tokenized apart. Without the marks behind them, words repeat far more often.
STRETCH = re.compile(r" *+\n?[A-Za-zß-öø-ÿ]++(?=[^\w\s]|\n\S)|[^\w\s]++(?=\n\S)"
                     r"| *(?:[^ ]+(?:(?<=\s) (?!\S) *)?)+(?: +\Z)?| +")
#: Characters of a range; only longer documents have more than one.
RANGE_CHARS = 100_000
#: Fragments that one merge joins.
FAN = 8
#: Rows handed back to Spark at once.
OUTPUT_ROWS = 200
FRAGMENT = ("row long, part long, sound boolean, cut boolean, head_a array<int>, head_b array<int>, body string, "
            "tail_a array<int>, tail_b array<int>")
ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<long>"


def bytes_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Tokens(NamedTuple):
    """Ids of a stretch under both tokenizers, and whether both give its bytes back."""

    a: list[int]
    b: list[int]
    sound: bool


class Fragment(NamedTuple):
    """Tokens of a range of bytes; without a ``cut`` all of them are in the head."""

    sound: bool
    cut: bool
    head_a: list[int]
    head_b: list[int]
    body: str
    tail_a: list[int]
    tail_b: list[int]


EMPTY = Fragment(True, False, [], [], "", [], [])


def group_text(a: list[int], b: list[int]) -> str:
    if len(a) == len(b) == 1:
        return f"{a[0]}|{b[0]}"
    return ",".join(map(str, a)) + "|" + ",".join(map(str, b))


def _open_text(a: list[int], b: list[int]) -> str:
    return group_text(a, b) if len(a) or len(b) else ""


def _join(*parts: str) -> str:
    return ";".join(p for p in parts if p)


def compose(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative, with ``EMPTY`` as its unit."""
    sound = x.sound and y.sound
    if not x.cut:
        return y._replace(sound=sound, head_a=x.head_a + y.head_a, head_b=x.head_b + y.head_b)
    if not y.cut:
        return x._replace(sound=sound, tail_a=x.tail_a + y.head_a, tail_b=x.tail_b + y.head_b)
    middle = _open_text(x.tail_a + y.head_a, x.tail_b + y.head_b)
    return Fragment(sound, True, x.head_a, x.head_b, _join(x.body, middle, y.body), y.tail_a, y.tail_b)


def closed(f: Fragment) -> str:
    """All groups of a whole document's fragment, as ``a1,a2|b1;a3|b2,b3``; empty if bytes were lost."""
    if not f.sound:
        return ""
    return _join(_open_text(f.head_a, f.head_b), f.body, _open_text(f.tail_a, f.tail_b))


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes are
    written as the letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Tokenizes stretches with a byte-level model and a piece model, and keeps what repeats."""

    def __init__(self, paths: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share the cores already
        bytes_path, pieces_path = paths.split("\n")
        self.first = Tokenizer.from_file(bytes_path)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        letters = byte_letters()
        self.a_bytes = {i: bytes(letters[c] for c in entry) if set(entry) <= letters.keys() else entry.encode()
                        for entry, i in self.first.get_vocab().items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.second.get_piece_size()) for p in [self.second.id_to_piece(i)]]
        self.a_sizes = [len(self.a_bytes[i]) for i in range(len(self.a_bytes))]
        self.b_sizes = list(map(len, self.b_bytes))
        self.words = WordCache(self._summaries, 250_000)
        gc.set_threshold(100_000)  # the cache holds no cycles, and looking for them takes a fifth of the time

    def tokens(self, stretches: list[str]) -> Iterator[Tokens]:
        """Both tokenizations of stretches.

        The piece model puts a space before a text. It stands for a stretch's
        own first space, or is taken off again with a line break behind it,
        which never shares a piece with what follows.
        """
        firsts = self.first.encode_batch_fast(stretches, add_special_tokens=False)
        seconds = self.second.encode([s[1:] if s[0] == " " else "\n" + s for s in stretches], num_threads=1)
        for text, first, b in zip(stretches, firsts, seconds):
            a, want = first.ids, text.encode("utf-8", "surrogatepass")
            b = b if text[0] == " " else b[2:]
            yield Tokens(a, b, b"".join([self.a_bytes[i] for i in a]) == want == b"".join([self.b_bytes[i] for i in b]))

    def fragment_of(self, tokens: Tokens, low: int, high: int) -> Fragment:
        """The part of a stretch whose tokens end behind byte ``low`` and up to byte ``high``."""
        ends = [np.cumsum([0] + [sizes[i] for i in ids])[1:] for ids, sizes in ((tokens.a, self.a_sizes), (tokens.b, self.b_sizes))]
        cuts = np.intersect1d(*ends)
        edges = [low, *cuts[(cuts > low) & (cuts <= high)].tolist(), high]
        at = [np.searchsorted(line, edges, "right").tolist() for line in ends]
        groups = [(tokens.a[a:a_end], tokens.b[b:b_end]) for a, a_end, b, b_end in zip(at[0], at[0][1:], at[1], at[1][1:])]
        head, rest = groups[0], groups[1:]
        if not rest:
            return Fragment(tokens.sound, False, *head, "", [], [])
        return Fragment(tokens.sound, True, *head, _join(*(group_text(*g) for g in rest[:-1])), *rest[-1])

    def _summaries(self, stretches: list[str]) -> Iterator[tuple | None]:
        """(groups, their text, tokens of each side, pairs) of whole stretches; None where bytes are lost."""
        for a, b, sound in self.tokens(stretches):
            groups = shared_groups(a, b, self.a_sizes, self.b_sizes) if sound else None
            yield groups and (len(groups), ";".join([group_text(*g) for g in groups]), len(a), len(b), pairs_of(groups))


def shared_groups(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[tuple[list[int], list[int]]]:
    """The least groups of tokens of both sides that cover the same bytes."""
    groups, a_from, b_from, j, a_end, b_end = [], 0, 0, 0, 0, 0
    for i, token in enumerate(a, 1):
        a_end += a_sizes[token]
        while b_end < a_end:
            b_end += b_sizes[b[j]]
            j += 1
        if a_end == b_end:
            groups.append((a[a_from:i], b[b_from:j]))
            a_from, b_from = i, j
    return groups


def pairs_of(groups: Iterable[tuple[list[int], list[int]]]) -> tuple[int, ...]:
    """Every pair of ids that shares a group, as one number, as often as it does."""
    return tuple([i << 32 | j for a, b in groups for i in a for j in b])


def parsed(groups: str) -> Iterator[tuple[list[int], list[int]]]:
    """The groups that a text of groups lists."""
    for group in filter(None, groups.split(";")):
        a, b = group.split("|")
        yield list(map(int, a.split(","))), list(map(int, b.split(",")))


NOTHING = (0, 0, 0, "", [], [])


def align(texts: Iterable[str | None], aligner: Aligner) -> Iterator[tuple[int, int, int, str, list[int], list[int]]]:
    """(n_a, n_b, n_groups, groups, pairs, links) of texts that are each read in one range."""
    lines = [STRETCH.findall(" " + text) if text else [] for text in texts]
    aligner.words.learn({stretch for line in lines for stretch in line})
    for line in lines:
        found = [aligner.words[s] for s in line]
        if not found or None in found:
            yield NOTHING
            continue
        n_groups, parts, n_a, n_b, pairs = zip(*found)
        links = Counter(chain.from_iterable(pairs))
        yield sum(n_a), sum(n_b), sum(n_groups), ";".join(parts), list(links), list(links.values())


def ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[int, str, int, int]]:
    """(part, context, low, high): ranges of about ``size`` characters with the stretches they touch.

    A range covers the tokens that end behind byte ``low`` of its context and up to byte ``high``.
    """
    full = " " + text
    edges = [*range(0, len(full), size), len(full)]
    spans = [m.span() for m in STRETCH.finditer(full)]
    starts = np.array([s for s, _ in spans])
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        begin = spans[int(np.searchsorted(starts, low, "right")) - 1][0]
        end = spans[int(np.searchsorted(starts, high - 1, "right")) - 1][1]
        sizes = [len(full[begin:at].encode("utf-8", "surrogatepass")) for at in (low, high)]
        yield part, full[begin:end], *sizes


def range_fragment(context: str, low: int, high: int, aligner: Aligner) -> Fragment:
    """The fragment of one range: whole stretches inside it, and parts of those at its ends."""
    out, at = EMPTY, 0
    stretches = STRETCH.findall(context)
    bodies: list[str] = []

    def flush(f: Fragment) -> Fragment:
        body = ";".join(bodies)
        bodies.clear()
        return compose(f, Fragment(True, True, [], [], body, [], [])) if body else f

    aligner.words.learn(set(stretches))
    for stretch in stretches:
        size = len(stretch.encode("utf-8", "surrogatepass"))
        if low <= at and at + size <= high and aligner.words[stretch] is not None:
            bodies.append(aligner.words[stretch][1])
        else:
            tokens = next(aligner.tokens([stretch]))
            out = compose(flush(out), aligner.fragment_of(tokens, max(0, low - at), min(size, high - at)))
        at += size
    return flush(out)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments of one document as one."""
    out = EMPTY
    for r in rows.sort_values("part").itertuples(index=False):
        out = compose(out, Fragment(r.sound, r.cut, list(r.head_a), list(r.head_b), r.body, list(r.tail_a), list(r.tail_b)))
    return pd.DataFrame([(rows["row"].iloc[0], rows["part"].iloc[0] // FAN, *out)], columns=["row", "part", *Fragment._fields])


def align_documents(docs: DataFrame, bytes_path: str, pieces_path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, pairs, links) of every document.

    ``groups`` lists the ids of both tokenizers that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds every pair of ids that shares a
    group (the first id times 2^32 plus the second) and ``links`` how often it
    does. Documents of over ``range_chars`` characters are read in ranges by
    several tasks. Null and empty texts, and texts whose bytes a tokenizer does
    not give back, have no tokens: zeros and empty lists. Null and repeated ids
    keep their rows.
    """
    paths = f"{bytes_path}\n{pieces_path}"
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = kept("alignment", paths, Aligner)
        for batch in batches:
            for at in range(0, len(batch), OUTPUT_ROWS):
                rows = batch.iloc[at:at + OUTPUT_ROWS]
                found = pd.DataFrame(align(rows["text"], aligner), columns=names)
                yield found.assign(doc_id=rows["doc_id"].to_numpy())

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for part in ranges(text, range_chars):
                    yield pd.DataFrame([(row, *part)], columns=["row", "part", "context", "low", "high"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = kept("alignment", paths, Aligner)
        for batch in batches:
            for r in batch.itertuples(index=False):
                yield pd.DataFrame([(r.row, r.part, *range_fragment(r.context, r.low, r.high, aligner))],
                                   columns=["row", "part", *Fragment._fields])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                text = closed(Fragment(*r[2:]))
                groups = list(parsed(text))
                links = Counter(pairs_of(groups))
                out.append((r.row, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), text,
                            list(links), list(links.values())))
            yield pd.DataFrame(out, columns=["row", *names])

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    length = F.coalesce(F.length("text"), F.lit(0))
    short = texts.filter(length <= range_chars).mapInPandas(whole, f"doc_id string, {ALIGNED}")
    long = stored(texts.filter(length > range_chars).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = (long.agg(F.max(F.length("text"))).first()[0] or 0) // range_chars + 1
    pieces = long.select("row", "text").mapInPandas(split, "row long, part long, context string, low long, high long")
    tree = pieces.repartition("row", "part").mapInPandas(read, FRAGMENT)
    while parts > 1:
        tree = tree.groupBy("row", F.floor(F.col("part") / FAN)).applyInPandas(_merge, FRAGMENT)
        parts = -(-parts // FAN)
    joined = tree.mapInPandas(finish, f"row long, {ALIGNED}").join(long.select("row", "doc_id"), "row").drop("row")
    return short.unionByName(joined).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pair_scores(aligned: DataFrame) -> DataFrame:
    """``aligned`` rows with how common their links are: n_links, n_best and count_sum in place of the lists.

    A pair's count is the number of documents that hold it. ``count_sum`` adds
    up the counts of all links, and ``n_best`` counts the links whose pair is
    the most common one of its first id, ties included.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = rows.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnsRenamed({"pairs": "pair", "links": "n"})
    counts = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("docs")).withColumn("first", F.shiftright("pair", 32))
    counts = stored(counts, "pair-counts")
    best = counts.groupBy("first").agg(F.max("docs").alias("most"))
    counts = stored(counts.join(best, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("top")), "pair-ranks")
    scored = pairs.join(sized(counts), "pair").groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("top"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    out = rows.drop("pairs", "links").join(scored, "row", "left").drop("row")
    return out.fillna(0, ["n_links", "n_best", "count_sum"])
