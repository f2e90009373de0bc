"""From raw documents to training pieces: filter, deduplicate, decontaminate and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.llm import decontaminate, exact_dedup, pieces, simhash, toxicity
from depsight.llm.common import crc_bucket, prepare, stored, table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic; a third of the labels is never learned from."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"), crc_bucket(F.col("doc_id"), 3) != 1)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    prepare(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: 4-word shingles, up to 4 differing bits."""
    prepare(spark)
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document that is left, with its next best segmentations."""
    prepare(spark)
    return pieces.encode_documents(docs, pieces.model_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` in turn; each starts from the stored result of the one before."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
