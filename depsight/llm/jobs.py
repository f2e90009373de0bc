"""Corpus jobs over landed tables: each takes (spark, folder of tables) and covers every row and whole text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from depsight.llm import (alignment, decontaminate, exact_dedup, jaccard, language, packed_ids, pieces, pseudonyms, simhash,
                          token_counts, toxicity)
from depsight.llm.common import crc_bucket, table
from depsight.session import run_folder


def _held_out(buckets: int, fold: int) -> Column:
    """Documents kept out of training: one fold by the checksum of their id."""
    return F.coalesce(crc_bucket(F.col("doc_id"), buckets) == fold, F.lit(False))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, copied or edited."""
    return decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document before and after its private values are masked."""
    return token_counts.masked_token_counts(table(spark, root, "documents"), token_counts.ranks_path())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    found = language.identify_languages(docs, ~_held_out(4, 2))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from bit-packed files."""
    path = run_folder(spark, f"packed-ids-{uuid.uuid4().hex[:12]}")
    packed_ids.write_ids(table(spark, root, "documents"), path, packed_ids.tokenizer_path())
    return packed_ids.documents_of(packed_ids.read_blocks(spark, path))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    found = toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"), ~_held_out(3, 1))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The four best segmentations of every document into pieces."""
    return pieces.encode_documents(table(spark, root, "documents"), pieces.model_path(), held=600_000)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document; the earlier half of the ids is the snapshot that the rest meets."""
    docs = table(spark, root, "documents")
    return exact_dedup.duplicate_groups(docs, exact_dedup.earlier_half(docs))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data under format-preserving pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes of every document, and how common their links are."""
    found = alignment.align_documents(table(spark, root, "documents"), alignment.bytes_path(), pieces.model_path())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.pair_scores(found.withColumn("groups_sha256", digest).drop("groups"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85 % of their 4-word shingles, directly or by a chain of such documents."""
    return jaccard.similar_documents(table(spark, root, "documents"))
