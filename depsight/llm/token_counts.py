"""Token counts kept current under edits by per-document trees over pre-tokens."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.llm.common import WordCache, kept

#: Split pattern of the rank file's vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens in a leaf of the tree.
LEAF = 32
EDITS = "array<struct<at: int, length: int, text: string>>"
#: E-mail addresses, telephone numbers and card numbers are masked before training.
PRIVATE = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\+?1? ?\(\d{3}\) ?\d{3}-\d{4}|(?<!\w)\d{13,19}(?!\w)")


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class CountTree:
    """Token count of a text that follows edits without counting the whole text again.

    The leaves hold runs of pre-tokens; every inner node holds the characters
    and tokens below it.
    """

    def __init__(self, text: str, split: Callable[[str], list[str]], count: Callable[[list[str]], int]):
        self.split, self.count, self.recounted = split, count, 0
        parts = split(text)
        self.leaves = [parts[i:i + LEAF] for i in range(0, len(parts), LEAF)] or [[]]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(self.leaves):
            self.chars[self.size + i], self.tokens[self.size + i] = sum(map(len, leaf)), count(leaf)
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and the characters of that leaf before it."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.size, at

    def replace(self, at: int, length: int, new: str) -> None:
        """Put ``new`` in place of ``length`` characters from ``at`` on."""
        first, skip = self._leaf(at)
        last, _ = self._leaf(at + max(length, 1) - 1)
        while first:  # the pre-token before the edit may grow into it; earlier edits can leave leaves empty
            first -= 1
            skip += self.chars[self.size + first]
            if self.leaves[first]:
                break
        text = "".join(p for leaf in self.leaves[first:last + 1] for p in leaf)
        text = text[:skip] + new + text[skip + length:]
        parts: list[str] = []
        while True:  # go on to the right until the old pre-tokens come out again
            last += 1
            beyond = self.leaves[last] if last < len(self.leaves) else []
            text += "".join(beyond)
            parts = self.split(text)
            if last >= len(self.leaves) - 1 or len(beyond) > 2 and parts[-2:] == beyond[-2:]:
                break
        last = min(last, len(self.leaves) - 1)
        self.recounted += len(text)
        share = -(-len(parts) // (last - first + 1)) or 1
        for i in range(first, last + 1):
            self.leaves[i] = leaf = parts[(i - first) * share:(i - first + 1) * share]
            self.chars[self.size + i], self.tokens[self.size + i] = sum(map(len, leaf)), self.count(leaf)
        low, high = (self.size + first) // 2, (self.size + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def masking_edits(text: Column) -> Column:
    """Edits that mask private values of a text, in order of position."""
    @F.pandas_udf(EDITS)
    def edits(texts: pd.Series) -> pd.Series:
        return pd.Series([[(m.start(), m.end() - m.start(), "[private]") for m in PRIVATE.finditer(t or "")] for t in texts])
    return edits(text)


def _sizes(path: str) -> WordCache:
    """Tokens of a pre-token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return WordCache(lambda parts: [len(encoding.encode_ordinary(p)) for p in parts])


def recount(text: Column, edits: Column, path: str) -> Column:
    """Tokens of a text before and after ``edits``, and how many characters the edits made it count again.

    ``edits`` are (at, length, text) in positions of the original text, in
    order and without overlap; a null list is an empty one, and so is a null text.
    """
    @F.pandas_udf("struct<before: long, after: long, recounted_chars: long>")
    def counts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import regex

        split, sizes = regex.compile(PATTERN).findall, kept("token-sizes", path, _sizes)

        def count(parts: list[str]) -> int:
            return sum(sizes.all(parts))

        def one(value: str | None, changes) -> tuple[int, int, int]:
            tree = CountTree(value or "", split, count)
            before, moved = tree.total, 0
            for change in changes if changes is not None else ():
                tree.replace(change["at"] + moved, change["length"], change["text"])
                moved += len(change["text"]) - change["length"]
            return before, tree.total, tree.recounted

        for values, changes in batches:
            yield pd.DataFrame([one(v, c) for v, c in zip(values, changes)], columns=["before", "after", "recounted_chars"])
    return counts(text, edits)


def masked_token_counts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_edits, n_tokens, n_tokens_masked, recounted_chars): what masking private values does to counts.

    Null and empty texts have no tokens and no edits; null and repeated ids keep their rows.
    """
    edited = docs.select("doc_id", "text", masking_edits(F.col("text")).alias("edits"))
    found = edited.select("doc_id", F.size("edits").alias("n_edits"), recount(F.col("text"), F.col("edits"), path).alias("c"))
    return found.select("doc_id", "n_edits", F.col("c.before").alias("n_tokens"), F.col("c.after").alias("n_tokens_masked"),
                        "c.recounted_chars")
