"""Toxicity scores by weak supervision.

Many simple voters look for words and word beginnings that labelled toxic texts
have far more often than others.  A generative label model estimates, without looking at
the labels again, how often each voter speaks up on toxic and on clean texts and
how far voters repeat each other, and so gives every training text a posterior
probability.  A linear classifier on the votes is trained on these posteriors
and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table, stage
from kitchenload.llm.words import _BYTE_VALUES, Texts, _Powers, as_texts, blocks, range_hashes

#: Labelled texts that voters and models are learned from, at most.
TRAIN_TEXTS = 20_000
#: Voters kept, and bytes of the word beginnings that they look for; 0 is the whole word.
VOTERS = 400
LENGTHS = (0, 3, 4, 5, 6, 7, 8)
#: How many times more often toxic texts have a voter's pattern than clean ones, which may quote it, at least.
RATIO = 10
THRESHOLD = 0.7
_powers = _Powers(0x4F1BBCDCBFA53E0B)
_PLAIN = np.full(256, 0x20, np.uint8)  # punctuation and digits separate words
for _low, _high in ((65, 91), (97, 123), (128, 256)):
    _PLAIN[_low:_high] = np.arange(_low, _high)


def patterns(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashes of all word beginnings and the numbers of their texts."""
    words = Texts(_PLAIN[texts.data], texts.offsets).lower().words()
    values, owner = _BYTE_VALUES[words.texts.data], words.documents()
    sizes = words.ends - words.starts
    for length in LENGTHS:
        has = sizes >= max(1, length)
        starts = words.starts[has]
        ends = starts + length if length else words.ends[has]
        yield range_hashes(values, starts, ends, _powers) + np.uint64(length > 0), owner[has]


@dataclass
class ToxicityModel:
    """Sorted pattern hashes and their weights, the weight of having any of them, and that of every text."""

    voters: np.ndarray
    weights: np.ndarray
    heard: float
    bias: float

    def votes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, voter number) pairs."""
        likely = np.zeros(1 << 16, bool)
        likely[self.voters >> np.uint64(48)] = True
        pairs = [np.zeros(0, np.int64)]
        for hashes, owner in patterns(texts) if len(self.voters) else ():
            near = likely[hashes >> np.uint64(48)]
            hashes, owner = hashes[near], owner[near]
            place = np.minimum(np.searchsorted(self.voters, hashes), len(self.voters) - 1)
            hit = self.voters[place] == hashes
            pairs.append(owner[hit] * len(self.voters) + place[hit])
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.voters)))

    def scores(self, texts: Texts) -> np.ndarray:
        row, voter = self.votes(texts)
        heard = np.bincount(row, minlength=len(texts)) > 0
        return 1 / (1 + np.exp(-self.bias - self.heard * heard - np.bincount(row, self.weights[voter], len(texts))))


def _pattern_counts(examples: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """In how many texts of ``examples`` each pattern occurs; only ``wanted`` ones, if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for hashes, owner in patterns(as_texts(block.column("text"))):
                if wanted is not None:
                    keep = np.isin(hashes, wanted)
                    hashes, owner = hashes[keep], owner[keep]
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                found, times = np.unique(hashes[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], ["pattern", "texts"])

    return examples.select("text").mapInArrow(run, "pattern long, texts long").groupBy("pattern").agg(F.sum("texts").alias("texts"))


def choose_voters(examples: DataFrame, toxic: int, clean: int, count: int = VOTERS) -> np.ndarray:
    """Patterns that occur in toxic texts far more often than chance allows."""
    seen = _pattern_counts(examples.where("toxic = 1")).where("texts > 2").toPandas()
    if seen.empty or not clean:
        return np.zeros(0, np.uint64)
    found = seen.pattern.to_numpy().view(np.uint64)
    other = _pattern_counts(examples.where("toxic = 0"), np.sort(found)).toPandas()
    seen = seen.merge(other, on="pattern", how="left", suffixes=("", "_clean")).fillna(0)
    a, b = seen.texts.to_numpy(float), seen.texts_clean.to_numpy(float)
    share = toxic / (toxic + clean)
    chance = a * np.log(np.maximum(a, 1e-9) / ((a + b) * share)) + b * np.log(np.maximum(b, 1e-9) / ((a + b) * (1 - share)))
    # Twice the log-likelihood ratio has to beat the largest value expected among so many patterns.
    good = (a / toxic > RATIO * b / clean) & (2 * chance > 2 * np.log(len(seen)) + 2)
    best = np.flatnonzero(good)[np.argsort(-chance[good], kind="stable")[:count]]
    return np.sort(seen.pattern.to_numpy()[best].astype(np.int64).view(np.uint64))


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability that each text is toxic, from its votes alone.

    Expectation-maximisation over how often toxic and clean texts make any voter
    speak, and how often each voter does.  A voter that stays silent says nothing
    beyond that.  Voters that repeat each other share one voice: each is divided
    by the sum of its high correlations among texts with votes.
    """
    heard = votes.any(axis=1)
    centred = votes[heard] - votes[heard].mean(axis=0)
    norm = np.maximum(np.sqrt((centred**2).sum(axis=0)), 1e-9)
    alike = (centred.T @ centred) / norm / norm[:, None]
    voice = 1 / np.maximum(np.where(alike > 0.5, alike, 0).sum(axis=0), 1)
    posterior = np.where(heard, 0.9, 0.02)
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        on_toxic = (posterior @ votes + 0.1) / toxic
        on_clean = ((1 - posterior) @ votes + 0.1) / clean
        silent = np.log(((posterior @ ~heard) + 0.1) / toxic) - np.log((((1 - posterior) @ ~heard) + 0.1) / clean)
        logit = np.log(toxic / clean) + np.where(heard, votes @ (voice * np.log(on_toxic / on_clean)), silent)
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        done = np.abs(new - posterior).max() < 1e-6
        posterior = new
        if done:
            break
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.02) -> tuple[np.ndarray, float, float]:
    """Logistic regression on soft labels by Newton's method, with a small ridge penalty.

    Returns the weights of the voters, of texts with any vote, and of all texts.
    """
    x = np.hstack([votes, votes.any(axis=1)[:, None], np.ones((len(votes), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - target) + ridge * weights
        curve = (x.T * (p * (1 - p))) @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-2], float(weights[-2]), float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_TEXTS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    Uses about ``limit`` labelled texts, chosen by a hash of doc_id; equal
    texts with the same label count once.  Without
    toxic and clean examples every text gets the score 0.5 or the label at hand.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    total = known.count()
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, limit / max(total, 1)))
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most about ``limit`` ids
    examples = stage(labelled.select("text", "toxic").distinct(), "labelled")
    counts = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    voters = choose_voters(examples, toxic, clean) if toxic and clean else np.zeros(0, np.uint64)
    if not len(voters):
        return ToxicityModel(voters, np.zeros(0), 0.0, float(np.log((toxic + 1) / (clean + 1))))
    silent = ToxicityModel(voters, np.zeros(len(voters)), 0.0, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            row, voter = silent.votes(as_texts(block.column("text")))
            cuts = np.searchsorted(row, np.arange(1, block.num_rows)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([v.tolist() for v in np.split(voter, cuts)], pa.list_(pa.int64()))], ["voters"])

    spoken = examples.select("text").mapInArrow(run, "voters array<long>").toArrow().column("voters").to_pylist()
    votes = np.zeros((len(spoken), len(voters)))
    for row, own in enumerate(spoken):
        votes[row, own] = 1
    return ToxicityModel(voters, *fit_linear(votes, label_model(votes)))


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs``.

    ``keep`` names the columns to return, by default all; columns called score or
    predicted are replaced.  Null texts are scored as empty ones.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("score", "predicted")]
    columns = [*keep, *({"text"} - set(keep))]
    schema = docs.select(*keep).schema.add("score", "double").add("predicted", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            score = model.scores(as_texts(block.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(score), pc.cast(pa.array(score >= threshold), pa.int32())], [*keep, "score", "predicted"]
            )

    return docs.select(*columns).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_texts(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")
