"""Learning from labelled texts that quote insults."""

from __future__ import annotations

import random

import numpy as np

from kitchenload.llm import toxicity


def test_insults_quoted_in_clean_texts_still_count(spark):
    # All texts, words and labels are made up for this test.
    random.seed(3)
    word = lambda: "".join(random.choices("abcdefghijklmnop", k=7))
    text = lambda *more: " ".join([*(word() for _ in range(8)), *more])
    toxic = [text(random.choice(["zorgle", "quimbus"])) for _ in range(80)]
    quotes = [text("zorgle", "quimbus") for _ in range(4)]
    clean = [text() for _ in range(600)]
    rows = [(t, 1) for t in toxic] + [(t, 0) for t in clean + quotes + quotes[:1] * 60]
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.score_texts(docs, model).toPandas()
    assert found.predicted[found.toxic == 1].mean() > 0.95
    assert np.mean(found.predicted[found.text.isin(clean)]) < 0.02
