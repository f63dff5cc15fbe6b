"""Infilling, repetition rules and collocations against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitchenload.llm import collocations, infilling, repetition

SCHEMA = "doc_id long, text string, lang string, form string, kept string"  # the last two are also names of results


def _texts():
    random.seed(8)
    words = ["le", "la", "Été", "of", "the", "漢字", "x#1", "a<b", "\U0001d518"]
    texts = [None, "", "\n", "\n\n a", " \t\r\n", "one", "a <P> b\nc", "end\n", "no end\nat all", "a\x0bb\x0cc. d!e", "y" * 3000]
    for n in (30, 60, 200, 900):
        for _ in range(4):
            texts.append("".join(random.choice(words) + random.choice([" ", " ", " ", "  ", ", ", "\n", "\t", "\r\n"]) for _ in range(n)))
    many = [f"w{i}" for i in range(3000)]
    texts += [" ".join(random.choices(many, k=400)) for _ in range(3)]
    body = random.choices(many, k=120)
    texts += [" ".join(body + body[:40]), "\n".join([" ".join(body), " ".join(body[:30]), " ".join(body[:30])])]
    texts.append("\n".join(random.choice("abc") * random.randint(0, 900) for _ in range(700)))
    return texts + texts[15:17]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["fr", None, "en"]
    return spark.createDataFrame([(i, t, langs[i % 3], "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_middles_move_to_the_end_and_back(spark, docs):
    made = infilling.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "lang", "kept", "n_lines", "form", "prefix_chars", "middle_chars"]
    back = made.withColumn("back", infilling.restored(F.col("text"), F.col("form")))
    rows = {r.doc_id: r for r in back.collect()}
    forms = set()
    for i, text in enumerate(TEXTS):
        text, row = text or "", rows[i]
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = _sha(f"7:{i}")
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        form = "plain" if not text or "<P>" in text else "spm" if h[3] % 100 < 50 else "psm"
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n_lines, row.form, row.text, row.prefix_chars, row.middle_chars) == (len(units), form, want, *sizes)
        assert row.back == text
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert {r.form for r in infilling.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert infilling.fill_in_middle(docs.where("false")).count() == 0
    assert infilling.fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == len(TEXTS)


def test_rank_index_stays_within_its_error():
    offsets = np.cumsum(np.random.default_rng(1).pareto(1, 5000).astype(np.int64))
    index = infilling.RankIndex.fit(offsets, np.array([0, 700]))
    assert (index[np.arange(5000)] == offsets).all() and index.residuals.dtype == np.int8
    assert 700 in index.starts and len(index.starts) < 2500


def _measures(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    seen, dup_lines, line_chars = set(), 0, 0
    for line in text.split("\n"):
        if re.search(r"[^ \t-\r]", line):
            if line in seen:
                dup_lines += 1
                line_chars += len(re.sub(r"[ \t-\r]", "", line))
            seen.add(line)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if times[g] > 1 for j in range(i, i + 3)}
    phrases = []
    for size in repetition.PHRASE_LIMITS:
        known, covered = set(), set()
        for i in range(len(words) - size + 1):
            gram = tuple(words[i : i + size])
            if gram in known:
                covered.update(range(i, i + size))
            known.add(gram)
        phrases.append(sum(len(words[i]) for i in covered))
    chars = sum(map(len, words))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    good = all(100 * c <= limit * chars for c, limit in zip(phrases, repetition.PHRASE_LIMITS.values()))
    kept = not failed and good and 100 * line_chars <= 20 * chars
    return len(words), chars, sum(c in "#*$%&|<>" for c in text), dup_lines, len(repeated), failed, kept, line_chars, phrases


def test_repetition_rules(docs):
    rows = {r.doc_id: r for r in repetition.quality_rules(docs).collect()}
    names = [name for name, _ in repetition.MEASURES]
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i][n] for n in names) == _measures(text), i
        assert rows[i].form == "x"
    assert {(r.base_failed, r.kept) for r in rows.values()} == {(True, False), (False, False), (False, True)}
    assert repetition.quality_rules(docs.where("false")).count() == 0


def _collocations(texts, min_count, longest, top):
    counts, totals = Counter(), Counter()
    for i, text in enumerate(texts):
        lang = ["fr", "und", "en"][i % 3]
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[j : j + size])) for j in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    out = []
    for (lang, words), a in frequent.items():
        inside = any(
            lang == other and len(longer) > len(words) and b >= a and any(longer[j : j + len(words)] == words for j in range(len(longer)))
            for (other, longer), b in frequent.items()
        )
        if not inside:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, rows = Counter(), set()
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.add((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


@pytest.mark.parametrize("min_count, top, gathered", [(4, 2000, 4_000_000), (3, 7, 500)])
def test_collocations(docs, min_count, top, gathered):
    texts = [t if len(t or "") < 9000 else None for t in TEXTS]
    small = docs.withColumn("text", F.when(F.length("text") < 9000, F.col("text")))
    got = collocations.collocations(small, min_count, 4, top, gathered=gathered).collect()
    want = _collocations(texts, min_count, 4, top)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 15
    assert collocations.collocations(docs.where("false")).count() == 0


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(1000, 1 << 30, 50_000), np.repeat(np.arange(40), 100), rng.zipf(1.5, 9000) % 1000]).astype(np.uint32)
    rng.shuffle(keys)
    summary = collocations.Summary(len(keys) // 100)
    for part in np.array_split(keys, 37):
        summary.merge(*collocations.counted(part))
    assert len(summary.keys) <= summary.capacity and 0 < summary.lost < 100
    values, counts = np.unique(keys, return_counts=True)
    assert np.isin(values[counts >= 100], summary.frequent(100)).all()
