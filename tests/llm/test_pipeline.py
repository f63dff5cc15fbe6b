"""The whole corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from kitchenload.llm.mixing import BLOCK_DOCS


def test_the_mixture_can_be_restored_from_the_result(spark, data_root):
    data = f"{data_root}/sf0.001"
    made = corpus_pipeline.run(spark, data)
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "source")
    rows = made.join(docs, "doc_id").select("doc_id", "source", "slot", "n_tokens", "ids").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == made.count() > 100
    slots = {}
    for r in rows:
        assert r.n_tokens == len(r.ids)
        slots.setdefault(r.slot, []).append(r.source)
    assert None not in slots and len(slots) > 3
    assert all(len(set(own)) == 1 and len(own) <= BLOCK_DOCS for own in slots.values())
