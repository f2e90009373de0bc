"""Token ids in fixed-width bit-packed blocks with random access."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from depsight.llm.common import kept

#: A block is closed once it holds this many ids; a document is never split.
BLOCK_IDS = 1 << 16
#: Texts that are encoded at once.
TEXTS = 100
#: Words whose ids a Python worker holds at least.
HELD = 800_000
#: Letters of plain words, which may also have ASCII digits and marks.
LETTER = "a-zß-öø-ÿ"
PLAIN = re.compile("[!-~ß-öø-ÿ]+")
#: What the tokenizer makes of a plain word before its model sees it.
PART = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTER}]+|[0-9]|[^{LETTER}0-9]+")
#: Words of a text; marks behind plain letters are words of their own, as they never join a letter in a token.
WORD = re.compile(rf"[{LETTER}]++(?=[.,;:!?%$&#*)]*+(?:[ \n\t]|$))|[^ \n\t]+")
WIDE = re.compile("[^\x00-\xff]")
BLOCK = ("part int, block int, width int, n_ids long, doc_ids array<long>, lengths array<long>, packed binary")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack(ids: np.ndarray, width: int) -> bytes:
    """Each id in ``width`` bits, high bit first, without gaps."""
    if width == 16:
        return ids.astype(">u2").tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width:]).tobytes()


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on; only the bytes that hold them are read."""
    if width == 16:
        return np.frombuffer(packed, ">u2", count, 2 * start).astype(np.uint32)
    first = start * width
    part = np.frombuffer(packed, np.uint8)[first // 8:-(-(first + count * width) // 8)]
    bits = np.unpackbits(part)[first % 8:first % 8 + count * width].reshape(count, width)
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, 32 - width:] = bits
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, each word encoded once while it stays in use.

    A word of plain letters goes to the tokenizer's model directly, and one with
    digits and marks is the sum of its parts. The tokenizer itself, which takes
    several times as long, gets only words with other characters in them. A
    Python worker keeps the ids over its tasks: once ``HELD`` words are there,
    they become the older half, from which words still in use are taken back.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.older = Tokenizer.from_file(path), {}
        self.model = self.tokenizer.model
        letters = re.findall(f"[{LETTER}]", "".join(map(chr, range(128, 256))))
        self.spelled = {ord(x): self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters}

    def __missing__(self, word: str) -> bytes:
        if len(self) > HELD:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self.work(word)
        self[word] = found
        return found

    def work(self, word: str) -> bytes:
        low = word.lower()
        if not (low.isascii() and low.isalpha()):
            if not PLAIN.fullmatch(low) or "<|" in low:  # the tokenizer looks for its control tokens in texts
                return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            parts = PART.findall(low)
            if len(parts) > 1:
                return b"".join([self[p] for p in parts])
            low = low.translate(self.spelled)
        return array("I", [t.id for t in self.model.tokenize(low)]).tobytes()


def _words(path: str) -> WordIds:
    return WordIds(path)


def encode(texts: list[str | None], words: WordIds) -> list[bytes]:
    """Ids of whole texts. White space always separates tokens, so a text is the sum of its words."""
    return [b"".join(map(words.__getitem__, WORD.findall(lowered(t)))) if t else b"" for t in texts]


def lowered(text: str) -> str:
    """The text in lower case, as the tokenizer has it, where this changes letter by letter; else as it is."""
    return text if "<|" in text or WIDE.search(text) else text.lower()


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 1) -> str:
    """Write the ids of every document, ``end_id`` last, to ``path`` in ascending doc_id order.

    The files are Parquet rows of one block each: the documents' ids and
    lengths, and their token ids packed in the fewest bits that the vocabulary
    needs. A null text has only the end id. Null doc_ids come first; rows that
    repeat a doc_id follow each other.
    """
    from tokenizers import Tokenizer

    width = max(1, int(Tokenizer.from_file(tokenizer).get_vocab_size() - 1).bit_length())
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, number = kept("ids", tokenizer, _words), TaskContext.get().partitionId(), 0
        held, doc_ids, lengths, parts = 0, [], [], []

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pd.DataFrame({"part": [part], "block": [number], "width": [width], "n_ids": [len(ids)],
                                 "doc_ids": [doc_ids], "lengths": [lengths], "packed": [pack(ids, width)]})
        encoded = ((doc, ids) for batch in batches for at in range(0, len(batch), TEXTS)
                   for doc, ids in zip(batch["doc"][at:at + TEXTS], encode(batch["text"][at:at + TEXTS].tolist(), words)))
        for doc, ids in encoded:
            ids += end
            doc_ids.append(None if doc is None else int(doc))
            lengths.append(len(ids) // 4)
            parts.append(ids)
            held += len(ids) // 4
            if held >= BLOCK_IDS:
                yield close()
                number, held, doc_ids, lengths, parts = number + 1, 0, [], [], []
        if doc_ids:
            yield close()

    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("doc_id").asc_nulls_first()
    ordered = docs.select("doc_id", "text").repartitionByRange(slices, order).sortWithinPartitions(order, F.xxhash64("text"))
    ordered.select(F.col("doc_id").cast("string").alias("doc"), "text").mapInPandas(blocks, BLOCK).write.parquet(path)
    return path


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks below ``path`` with ``start``, the number of ids in all blocks before each."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))  # a row per written slice
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("part", "block", within.alias("within")).join(F.broadcast(before), "part").select(
        "part", "block", (F.col("before") + F.col("within")).alias("start"))
    return blocks.join(starts, ["part", "block"])


def documents_of(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the blocks, from its unpacked ids."""
    @F.pandas_udf("array<struct<skip: long, crc: long>>")
    def sums(packed: pd.Series, width: pd.Series, lengths: pd.Series) -> pd.Series:
        out = []
        for data, w, sizes in zip(packed, width, lengths):
            ids = unpack(data, w, 0, int(sum(sizes))).astype("<u4")
            ends = np.cumsum(sizes)
            out.append([(int(e - n), zlib.crc32(ids[e - n:e].tobytes())) for n, e in zip(sizes, ends)])
        return pd.Series(out)
    docs = blocks.select("start", F.explode(F.arrays_zip(
        "doc_ids", "lengths", sums("packed", "width", "lengths").alias("ids"))).alias("d"))
    return docs.select(F.col("d.doc_ids").alias("doc_id"), (F.col("start") + F.col("d.ids.skip")).alias("start"),
                       F.col("d.lengths").alias("n_tokens"), F.col("d.ids.crc").alias("ids_crc32"))


def ids_between(blocks: DataFrame, start: int, count: int) -> np.ndarray:
    """``count`` ids of the whole corpus from position ``start`` on; only blocks that hold them are read."""
    rows = blocks.filter((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start)).select(
        "start", "n_ids", "width", "packed").orderBy("start").toLocalIterator()
    found = [np.empty(0, dtype=np.uint32)]
    for r in rows:
        first, last = max(0, start - r["start"]), min(r["n_ids"], start + count - r["start"])
        found.append(unpack(bytes(r["packed"]), r["width"], first, last - first))
    return np.concatenate(found)
