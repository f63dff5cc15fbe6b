"""Which texts the language model learns from."""

from __future__ import annotations

from kitchenload.llm import language


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language, "fit", lambda languages, grams: learned.extend(languages))
    texts = [("the same words again", "en")] * 300 + [(f"text number {i}", "en") for i in range(40)] + [("ein Satz", "de")] * 5
    language.train(spark.createDataFrame(texts, "text string, lang string"))
    assert (learned.count("en"), learned.count("de")) == (41, 1)
