"""A small causal self-attention model over sequences of ids, in plain numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Ids of words, the id of a text's end, and the input before its first id.
WORD_IDS = 256
END, START = WORD_IDS, WORD_IDS + 1
WIDTH, CONTEXT, STEP = 16, 32, 16
#: Windows computed at once, to score and to learn.
BATCH, LEARN_BATCH = 512, 128
#: Ids are chosen in two steps, first a group of neighbouring ids and then its member; the end is a group of its own.
MEMBERS = 16
GROUPS = WORD_IDS // MEMBERS

Weights = dict[str, np.ndarray]
_SHAPES = {
    "embed": (WORD_IDS + 2, WIDTH),
    "place": (CONTEXT, WIDTH),
    "query": (WIDTH, WIDTH),
    "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "group": (WIDTH, GROUPS + 1),
    "group_bias": (1, GROUPS + 1),
    "member": (GROUPS * WIDTH, MEMBERS),
    "member_bias": (GROUPS, MEMBERS),
}
_PAST = np.tril(np.ones((CONTEXT, CONTEXT), np.float32))
#: Logits stay within this distance of zero, so that every share fits a 32-bit float.
LIMIT = np.float32(40)


def new_weights(seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)
    return {k: (random.normal(0, 0.0 if k.endswith("bias") else 0.3, s)).astype(np.float32) for k, s in _SHAPES.items()}


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in _SHAPES]).astype(np.float64)


def unflatten(values: np.ndarray) -> Weights:
    out, at = {}, 0
    for k, shape in _SHAPES.items():
        size = shape[0] * shape[1]
        out[k] = values[at : at + size].reshape(shape).astype(np.float32)
        at += size
    return out


def windows(ids: np.ndarray, offsets: np.ndarray, step: int = STEP, batch: int = BATCH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over each sequence: inputs, the positions in ``ids`` of their last ones, and which of these to score.

    Each window starts ``step`` ids after the one before it and scores only what
    that one did not reach, so every id is scored once.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - CONTEXT) // step)), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = np.concatenate([[START], ids[:-1]])
    before[offsets[:-1][sizes > 0]] = START
    for chosen, last in ((number == 0, CONTEXT), (number > 0, step)):
        owners, numbers = owner[chosen], number[chosen]
        for low in range(0, len(owners), batch):
            own, nth = owners[low : low + batch], numbers[low : low + batch]
            places = (offsets[own] + nth * step)[:, None] + np.arange(CONTEXT)
            scored = (places < offsets[own + 1][:, None])[:, -last:]
            places = np.minimum(places, len(ids) - 1)
            yield before[places], places[:, -last:], scored


def _shares(logits: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
    """Powers of the logits as shares of their sum along the last axis."""
    p = np.exp(np.clip(logits, -LIMIT, LIMIT, out=logits), out=logits)
    if mask is not None:
        p *= mask
    p /= p @ np.ones((p.shape[-1], 1), np.float32)
    return p


def _forward(w: Weights, inputs: np.ndarray, last: int = CONTEXT) -> tuple[np.ndarray, ...]:
    """Attention from the ``last`` positions of each window to all before them."""
    x = w["embed"][inputs] + w["place"]
    q, k, v = x[:, -last:] @ w["query"], x @ w["key"], x @ w["value"]
    a = _shares(q @ k.transpose(0, 2, 1) / np.float32(WIDTH**0.5), _PAST[-last:])
    return x, q, k, v, a, x[:, -last:] + a @ v


def _choose(logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each row's target, and the slope of its negative for every logit."""
    rows = np.arange(len(target))
    p = _shares(logits)
    likely = np.log(p[rows, target])
    p[rows, target] -= 1
    return likely, p


def _outputs(w: Weights, hidden: np.ndarray, target: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray, Weights]:
    """Log-probabilities of the targets; to ``learn``, also the slopes for ``hidden`` and for the weights."""
    group = (target // MEMBERS).astype(np.int16)
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(GROUPS + 1))
    h, member = hidden[order], target[order] % MEMBERS
    likely, p = _choose(h @ w["group"] + w["group_bias"], group[order])
    d, dh = {}, None
    if learn:
        d = {"group": h.T @ p, "group_bias": p.sum(axis=0, keepdims=True), "member": np.zeros_like(w["member"]), "member_bias": np.zeros_like(w["member_bias"])}
        dh = p @ w["group"].T
    for g in range(GROUPS):
        own, place = slice(bounds[g], bounds[g + 1]), slice(g * WIDTH, (g + 1) * WIDTH)
        if bounds[g] == bounds[g + 1]:
            continue
        within, p = _choose(h[own] @ w["member"][place] + w["member_bias"][g], member[own])
        likely[own] += within
        if learn:
            d["member"][place], d["member_bias"][g] = h[own].T @ p, p.sum(axis=0)
            dh[own] += p @ w["member"][place].T
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return likely[back], dh[back] if learn else hidden, d


def log_probabilities(w: Weights, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 of the probability of every id, given those before it in its sequence."""
    out = np.zeros(len(ids))
    for inputs, places, scored in windows(ids, offsets):
        at = places[scored]
        out[at] = _outputs(w, _forward(w, inputs, places.shape[1])[-1][scored], ids[at])[0] / np.log(10)
    return out


def flat(values: np.ndarray) -> np.ndarray:
    """All positions of all windows as rows."""
    return values.reshape(-1, values.shape[-1])


def _gradients(w: Weights, inputs: np.ndarray, target: np.ndarray, scored: np.ndarray) -> Weights:
    x, q, k, v, a, hidden = _forward(w, inputs)
    dh = np.zeros_like(hidden)
    _, slopes, d = _outputs(w, hidden[scored], target[scored], learn=True)
    size = np.float32(max(1, len(slopes)))
    d = {name: part / size for name, part in d.items()}
    dh[scored] = slopes / size
    da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
    ds = a * (da - (da * a).sum(axis=2, keepdims=True)) / np.float32(WIDTH**0.5)
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    for name, part in (("query", dq), ("key", dk), ("value", dv)):
        d[name] = flat(x).T @ flat(part)
    d["place"] = dx.sum(axis=0)
    which = inputs.ravel()
    order = np.argsort(which.astype(np.int16), kind="stable")
    kinds, first = np.unique(which[order], return_index=True)
    d["embed"] = np.zeros_like(w["embed"])
    d["embed"][kinds] = np.add.reduceat(flat(dx)[order], first, axis=0)
    return d


class Trainer:
    """Adam over batches of windows."""

    def __init__(self, weights: Weights, rate: float = 0.01):
        self.weights, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """One pass over all ids, in windows that do not overlap."""
        for inputs, places, scored in windows(ids, offsets, CONTEXT, LEARN_BATCH):
            self.steps += 1
            for k, g in _gradients(self.weights, inputs, ids[places], scored).items():
                self.mean[k] += 0.1 * (g - self.mean[k])
                self.square[k] += 0.01 * (g * g - self.square[k])
                m, s = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.99**self.steps)
                self.weights[k] -= self.rate * m / (np.sqrt(s) + 1e-8)
