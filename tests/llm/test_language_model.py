"""Which texts the language model learns from."""

from __future__ import annotations

import numpy as np

from kitchenload.llm import attention, language_model


def test_every_window_is_trained_on(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FIRST_TEXTS", 0)

    def fitted(last):
        texts = ["one two"] * attention.BATCH + [last] * attention.BATCH
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        return attention.flatten(language_model.fit_network(docs))

    assert not np.allclose(fitted("three four"), fitted("four three"))


def _next_probability(w, before, target):
    """The plain formula: attend from the last id to all before it, then choose a group and a member."""
    x = w["embed"][before] + w["place"][: len(before)]
    scores = (x @ w["key"]) @ (x[-1] @ w["query"]) / np.sqrt(attention.WIDTH)
    share = np.exp(scores) / np.exp(scores).sum()
    hidden = x[-1] + share @ (x @ w["value"])
    group, member = divmod(target, attention.MEMBERS)
    top = np.exp(hidden @ w["group"] + w["group_bias"][0])
    if group == attention.GROUPS:
        return top[group] / top.sum()
    rows = slice(group * attention.WIDTH, (group + 1) * attention.WIDTH)
    within = np.exp(hidden @ w["member"][rows] + w["member_bias"][group])
    return top[group] / top.sum() * within[member] / within.sum()


def test_scores_follow_the_plain_formula():
    """Texts shorter and longer than a window, and an empty one."""
    rng, w = np.random.default_rng(3), attention.new_weights(5)
    texts = [np.append(rng.integers(0, attention.WORD_IDS, n), attention.END) for n in (0, 5, 31, 32, 90)]
    ids, offsets = np.concatenate(texts), np.cumsum([0] + [len(t) for t in texts])
    want = []
    for text in texts:
        before = np.append(attention.START, text[:-1])
        for i, target in enumerate(text):
            # The window that scores position i starts at the last multiple of STEP that leaves it in reach.
            start = 0 if i < attention.CONTEXT else (i - attention.CONTEXT) // attention.STEP * attention.STEP + attention.STEP
            want.append(np.log10(_next_probability(w, before[start : i + 1], target)))
    assert np.allclose(attention.log_probabilities(w, ids, offsets), want, atol=1e-4)
    every = np.arange(attention.WORD_IDS + 1)
    assert np.isclose(sum(_next_probability(w, np.array([attention.START, 7]), t) for t in every), 1, atol=1e-5)


def test_slopes_match_finite_differences():
    rng, w = np.random.default_rng(4), attention.new_weights(6)
    ids, offsets = np.append(rng.integers(0, attention.WORD_IDS, 20), attention.END), np.array([0, 21])
    (inputs, places, scored), = attention.windows(ids, offsets, attention.CONTEXT)
    slopes = attention._gradients(w, inputs, ids[places], scored)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        costs = []
        for nudge in (0.01, -0.01):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += nudge
            costs.append(-attention.log_probabilities(moved, ids, offsets).mean() * np.log(10))
        assert np.isclose((costs[0] - costs[1]) / 0.02, slope[at], rtol=0.02, atol=1e-4), name
