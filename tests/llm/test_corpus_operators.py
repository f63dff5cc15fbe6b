"""Corpus operators against brute force, the tokenizer's library and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from kitchenload.llm import encoding, fingerprints, language, language_model, mixing, near_duplicates, passages, token_counts, toxicity, vector_search

SCHEMA = "doc_id long, text string, bucket string, score string"  # two names that operators use themselves
EMPTY = [], SCHEMA


def _words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def _texts():
    """Random words, with copies, near copies, shared passages and odd rows."""
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdeéñ", k=random.randint(1, 6))) for _ in range(400)]
    fresh = lambda n: [random.choice(vocabulary) for _ in range(n)]
    shared = fresh(70)
    texts = [None, "", " \n\t ", "a", "A  b", "漢字 <s> ▁x \U0001d518", "x" * 5000]
    for i in range(12):
        body = fresh(150)
        texts.append(" ".join(body))
        texts.append(" ".join(body))
        edited = list(body)
        edited[i * 10] = "changed"
        texts.append("\n".join(edited))
        texts.append(" ".join(fresh(20) + shared[i % 9 :] + fresh(20)))
    texts.append(" ".join(fresh(20000)))
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i, t, "b", None) for i, t in enumerate(TEXTS)], SCHEMA)


def test_repeated_passages(spark, docs):
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    first = {}
    for i, text in enumerate(TEXTS):
        words, gone = _words(text), set()
        for j in range(len(words) - 49):
            if first.setdefault(tuple(words[j : j + 50]), i) < i:
                gone.update(range(j, j + 50))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        row = got[3 * i]
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert " ".join(_words(row.text)) == kept and row.bucket == "b"
    assert passages.remove_repeated_passages(spark.createDataFrame(*EMPTY)).count() == 0


@pytest.mark.parametrize("size, percent", [(5, 80), (3, 90)])
def test_near_duplicate_groups(docs, size, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in TEXTS:
        words = _words((text or "").translate(lower))
        sets.append({tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= percent * len(one | two) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, size, percent).collect()}
    assert got == {3 * i: (len(s), 3 * root[i]) for i, s in enumerate(sets)}


def test_large_candidate_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 4)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(40)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


def test_cells_of_long_texts_are_small(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    base = [f"w{i}" for i in range(5000)]
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = docs.select("doc_id", F.col("doc_id").alias("node"), F.lit(0).alias("group"), F.lit(4996).cast("long").alias("n_shingles"))
    cells = near_duplicates._cells(groups, 80).groupBy("cell").agg(F.count("*").alias("n")).collect()
    assert len(cells) > 10 and max(c.n for c in cells) < 25
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0}


def test_tokens_match_the_library_and_come_back(docs):
    model = token_counts.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = {3 * i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, model).collect()}
    assert counts == {3 * i: (len((t or "").encode()), len(want[3 * i])) for i, t in enumerate(TEXTS)}
    encoded = encoding.encode_texts(docs, model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    back = {r.doc_id: r.text for r in encoding.decode_ids(encoded, model).collect()}
    assert all(back[3 * i] == (t or "").replace("▁", " ") for i, t in enumerate(TEXTS))


def test_fingerprints(spark, docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert rows[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    own = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}
    assert own == {k: r.fingerprint for k, r in rows.items()}
    assert own[21] == own[24] and own[21] != own[33]
    assert np.mean([rows[3 * i].near_edited for i, t in enumerate(TEXTS) if len(t or "") > 300]) > 0.35
    assert fingerprints.compare_with_edits(spark.createDataFrame(*EMPTY)).count() == 0


def test_mixture_stays_within_one_block(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 300), ("c", 1)], "source string, documents long")
    for row in mixing.schedule(sizes, {"a": 0.05, "b": 0.6, None: 0.25, "c": 0.1}).collect():
        due = np.arange(1, row.period + 1) * row.target
        given = np.isin(np.arange(row.period), row.slots).cumsum()
        assert np.abs(given - due).max() < 1
    names = ("share", "documents", "slots", "period", "_rank", "slot", "row")  # names that the operator uses itself
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 99, "big").alias("source"), *(F.lit(-1).alias(n) for n in names))
    assert mixing.mix_sources(docs).where("share + documents + slots + period + _rank + row = -6 and slot >= 0").count() == 500
    assert mixing.mix_sources(docs.where("false")).count() == 0
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(500))
    assert [r.slot for r in mixed] == sorted(r.slot for r in mixed)


def test_mixed_documents_stay_within_one_block(spark):
    sizes = {"a": 9000, "b": 5000, None: 700}
    rows = [(i, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string")).toPandas()
    assert sorted(mixed.doc_id) == list(range(len(rows)))
    source = mixed.source.where(mixed.source.notna(), None)
    own = {s: mixed[source.isna() if s is None else source == s] for s in sizes}
    used_up = min(part.slot.max() for part in own.values())
    for name, part in own.items():
        blocks = part.groupby("block").size()
        assert blocks.index.tolist() == list(range(-(-sizes[name] // mixing.BLOCK_DOCS)))
        assert (blocks.iloc[:-1] == mixing.BLOCK_DOCS).all()
        given = np.bincount(part.slot, minlength=used_up)[:used_up].cumsum()
        due = np.arange(1, used_up + 1) * part.target.iloc[0] * mixing.BLOCK_DOCS
        assert np.abs(given - due).max() < mixing.BLOCK_DOCS


def test_top_products(spark):
    random.seed(2)
    rows = [(i, [random.gauss(0, 1) for _ in range(12)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [None] * 12), (303, [float("nan")] * 12), (304, [float("inf")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", vector_search.quantized(F.col("e")).alias("v"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(256 * np.array([v for _, v in rows[:301]])).astype(int)
    want = {}
    for q in range(0, 301, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(301), -scores)) if i != q][:5]
        want |= {(q, k): (i, scores[i]) for k, i in enumerate(best, 1)}
    assert got == want


def test_language_and_toxicity_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    found = language.document_languages(spark, data).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    rows = toxicity.document_toxicity(spark, data).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.02
    odd = spark.createDataFrame([(1, None), (2, "12 34")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, language.train(docs.limit(50))).collect()} == {"und"}


def test_language_model_beats_word_counts(spark, data_root):
    rows = language_model.scored_documents(spark, f"{data_root}/sf0.001").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(np.isfinite(r.score) and r.n_known <= r.n_tokens for r in rows)
