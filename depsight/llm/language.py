"""Language identification with blended-spectrum string kernels, Nystroem landmarks and kernel ridge regression."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from depsight.llm.common import stored

#: n-grams of 1 to ORDERS letters are hashed into this many presence columns.
ORDERS, COLUMNS = 3, 1 << 16
#: Training texts in all, and landmarks among them.
TRAIN_ROWS, LANDMARKS = 4_000, 96
RIDGE = 1e-3
UNKNOWN = "und"
NO_LETTER = re.compile(r"[\W\d_]+")
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def presence(text: str | None) -> np.ndarray | None:
    """Which hashed letter n-grams a whole text holds; None for a text without a letter."""
    letters = NO_LETTER.sub(" ", (text or "").lower()).strip()
    if not letters:
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), dtype="<u4")
    found, mixed = np.zeros(COLUMNS, dtype=bool), np.zeros(len(codes), dtype=np.uint32)
    for n in range(ORDERS):
        mixed = (mixed[:len(codes) - n] ^ codes[n:]) * FACTORS[n]
        mixed ^= mixed >> np.uint32(15)
        found[mixed & np.uint32(COLUMNS - 1)] = True
    return found


@F.pandas_udf(T.BinaryType())
def packed_presence(texts: pd.Series) -> pd.Series:
    """Presence columns as bits: a training row has the same small size however long its text."""
    return pd.Series([None if (p := presence(t)) is None else np.packbits(p).tobytes() for t in texts])


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the presence vectors of every row of ``a`` and ``b``."""
    return (a @ b.T) / np.sqrt(np.outer(np.maximum(a.sum(axis=1), 1), np.maximum(b.sum(axis=1), 1)))


def fit(packed: np.ndarray, langs: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, landmark presence, weights) of one-versus-rest kernel ridge regressions.

    ``packed`` holds the presence bits of a text for each language name in
    ``langs``; they are unpacked block by block. The landmarks are spread
    evenly over the languages.
    """
    def rows(part: np.ndarray) -> np.ndarray:
        return np.unpackbits(part, axis=1).astype(np.float32)

    names = sorted(set(langs))
    turn = pd.Series(langs).groupby(langs).cumcount().to_numpy()
    marks = rows(packed[np.argsort(turn, kind="stable")[:LANDMARKS]])
    values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
    keep = values > 1e-6
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = np.concatenate([_kernel(rows(packed[i:i + 256]), marks) for i in range(0, len(packed), 256)]) @ root
    wanted = np.where(langs[:, None] == np.array(names)[None, :], 1.0, -1.0)
    weights = np.linalg.solve(mapped.T @ mapped + RIDGE * len(packed) * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return names, marks, root @ weights


def _scorer(names: list[str], marks: np.ndarray, weights: np.ndarray):
    used = np.flatnonzero(marks.any(axis=0))  # other columns add nothing to a kernel value
    packed, sizes = np.packbits(marks[:, used] > 0, axis=1), np.sqrt(marks.sum(axis=1))

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = np.unpackbits(packed, axis=1, count=len(used)).T.astype(np.float32)

        def block(texts: pd.Series) -> list[tuple[str, float]]:
            rows, norms, at, out = np.zeros((len(texts), len(used)), np.float32), [], [], [(UNKNOWN, 0.0)] * len(texts)
            for i, text in enumerate(texts):
                if (found := presence(text)) is not None:
                    rows[len(at)] = found[used]
                    norms.append(np.sqrt(found.sum()))
                    at.append(i)
            if at:
                values = (rows[:len(at)] @ table) / np.outer(norms, sizes) @ weights
                for i, line in zip(at, values):
                    best = int(line.argmax())
                    out[i] = names[best], float(np.clip((line[best] + 1) / 2, 0, 1))
            return out

        for batch in batches:
            yield pd.DataFrame([x for i in range(0, len(batch), 256) for x in block(batch[i:i + 256])],
                               columns=["lang", "score"])
    return predict


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, judged by its whole text alone.

    The model is fitted on about ``TRAIN_ROWS`` rows that ``learn_from`` admits
    and whose ``lang`` is not null, evenly over the languages, picked by a hash
    of the text and without repeated texts.
    Texts that are null or have no letter get ``und`` and score 0, as every
    text does if there is nothing to learn from. Repeated and null ids keep
    their rows.
    """
    text = docs.select("doc_id", "text")
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable if learn_from is None else usable.filter(learn_from)
    usable = usable.withColumn("_key", F.xxhash64("text"))
    sizes = {r["lang"]: r["texts"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("_key", 0.01).alias("texts")).collect()}
    if not sizes:
        return text.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, TRAIN_ROWS / len(sizes) / size).otherwise(share)
    place = F.pmod("_key", F.lit(1_000_000)) / 1e6
    # a text counts once for a language, however many copies of it there are
    picked = stored(usable.filter(place < share).select("lang", "text", "_key").dropDuplicates(["lang", "_key"]).select("lang", packed_presence("text").alias("bits"), place.alias("at")), "language-sample")
    rows = picked.dropna(subset=["bits"]).orderBy("at", "lang", "bits").toPandas()
    if rows.empty:
        return text.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    packed = np.frombuffer(b"".join(map(bytes, rows["bits"])), np.uint8).reshape(len(rows), -1)
    predict = _scorer(*fit(packed, rows["lang"].to_numpy(dtype=object).astype(str)))
    return text.select("doc_id", predict("text").alias("p")).select("doc_id", F.col("p.lang").alias("lang_pred"), "p.score")
