"""The pipeline's stages on stored documents and on none."""

from __future__ import annotations

import corpus_pipeline
from rollfeat.llm import decontaminate, neardup
from rollfeat.sources.tables import read_table


def test_stages(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    out = corpus_pipeline.run(spark, mid_dir).cache()
    kept, before = {r.doc_id: r for r in out.collect()}, {r.doc_id: r for r in docs.collect()}
    assert out.columns == [*docs.columns, "token_ids"] and 600 < len(kept) < len(before)
    assert all(r.token_ids and len(r.text) == len(before[i].text) for i, r in kept.items())
    assert any("****" in r.text for r in kept.values())
    assert decontaminate.find_leaks(out, read_table(spark, mid_dir, "benchmark")).count() == 0
    assert neardup.near_duplicate_groups(out).where("group_size > 1").count() == 0


def test_every_stage_takes_an_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).collect() == []
