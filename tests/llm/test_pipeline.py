"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from depsight.llm import pieces
from depsight.llm.common import stored, table


def test_each_stage_works_on_what_the_one_before_kept(spark, small):
    docs = start = table(spark, small, "documents")
    texts = {r.doc_id: r.text for r in start.collect()}
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small), f"test-{name}")
        assert docs.columns == start.columns
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= left
        left = set(ids)
    assert len(left) > 0.7 * len(texts)
    normal = ["".join((texts[i] or "").split()) for i in left]
    assert len(normal) == len(set(normal))
    found = stored(corpus_pipeline.STAGES[-1][1](spark, docs, small), "test-pieces")
    assert {r.doc_id for r in found.select("doc_id").collect()} == left
    for r in found.select("doc_id", pieces.decode(found["ids"], pieces.model_path()).alias("text")).collect():
        assert r.text == (texts[r.doc_id] or "")


def test_an_empty_table_passes_every_stage(spark, small):
    docs = table(spark, small, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.count() == 0

