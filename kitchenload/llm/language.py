"""Language identification with a string kernel and ridge regression.

The kernel compares which byte n-grams of one to three bytes occur in two texts,
whatever their number.  Nyström landmarks, texts drawn from every language, turn
it into a fixed number of features; one-versus-rest ridge regression on these is
solved once.  Scoring a batch of texts is then two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table
from kitchenload.llm.words import Texts, as_texts, blocks

#: Hashed n-grams, landmarks, and the strength of the regression's penalty.
FEATURES, LANDMARKS, RIDGE = 8192, 240, 1e-3
#: Training texts of each language, at most; the fit uses no more than these.
TRAIN_TEXTS = 400
#: Texts whose n-gram table is held at once.
ROWS = 256
UNDETERMINED = "und"


def presence(texts: Texts) -> np.ndarray:
    """Which hashed n-grams occur in each text, with A-Z in lower case."""
    data, offsets = texts.lower().data.astype(np.uint32), texts.offsets
    opens = offsets[:-1][np.diff(offsets) > 0]
    out = np.zeros((len(texts), FEATURES), bool)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets)) * FEATURES
    before = np.full(len(data), 0x20, np.uint32)
    before[1:] = data[:-1]
    before[opens] = 0x20
    earlier = np.full(len(data), 0x20, np.uint32)
    earlier[1:] = before[:-1]
    earlier[opens] = 0x20
    flat = out.reshape(-1)
    for size, gram in enumerate((data, data | before << 8, data | before << 8 | earlier << 16), 1):
        place = ((gram + np.uint32(size << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(19)
        flat[rows + place] = True
    return out


@dataclass
class LanguageModel:
    """Landmark texts as packed n-gram sets, and the weights of each language on them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, grams: np.ndarray) -> np.ndarray:
        return _kernel(grams, np.unpackbits(self.landmarks, axis=1).astype(bool)) @ self.weights


def _kernel(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both numbers."""
    sizes = np.sqrt(np.maximum(one.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(two.sum(axis=1), 1))
    return (one.astype(np.float32) @ two.astype(np.float32).T) / sizes


def fit(languages: list[str], grams: np.ndarray, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on n-gram sets and their languages; landmarks are taken from all languages in turn."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, FEATURES // 8), np.uint8), np.zeros((0, 0)))
    label = np.array([names.index(x) for x in languages])
    turn = np.zeros(len(label), np.int64)
    for i in range(len(names)):
        turn[label == i] = np.arange((label == i).sum())
    chosen = grams[np.lexsort((label, turn))[: max(landmarks, len(names))]]
    values, vectors = np.linalg.eigh(_kernel(chosen, chosen).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = _kernel(grams, chosen) @ root
    share = 1 / np.bincount(label)[label]  # every language counts alike
    gram = features.T @ (features * share[:, None])
    target = np.eye(len(names))[label]
    solved = np.linalg.solve(gram + RIDGE * np.eye(len(gram)), features.T @ (target * share[:, None]))
    return LanguageModel(names, np.packbits(chosen, axis=1), root @ solved)


def train(examples: DataFrame, per_language: int = TRAIN_TEXTS) -> LanguageModel:
    """Fit on ``examples`` (text, lang); rows where either is null are left out.

    Of each language about ``per_language`` different texts are used, chosen by hash.
    """
    known = examples.where("text is not null and lang is not null").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("count")).collect()}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.2 * per_language / n))]) if counts else None
    if share is None:
        return fit([], np.zeros((0, FEATURES), bool))
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    drawn = known.withColumn("order", order).where(F.col("order") < F.try_element_at(share, "lang") * (1 << 30)).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, rows in _tables(batches):
            packed = pa.array([x.tobytes() for x in np.packbits(grams, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("lang"), rows.column("order"), packed], ["lang", "order", "grams"])

    rows = drawn.mapInArrow(run, "lang string, order long, grams binary").toPandas().sort_values(["lang", "order", "grams"])
    rows = rows.groupby("lang").head(per_language)
    grams = np.unpackbits(np.frombuffer(b"".join(rows.grams), np.uint8).reshape(len(rows), -1), axis=1).astype(bool)
    return fit(rows.lang.tolist(), grams)


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    for block in blocks(batches):
        for low in range(0, block.num_rows, ROWS):
            part = block.slice(low, ROWS)
            yield presence(as_texts(part.column("text"))), part


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """lang_pred and score (0 to 1) of every text in ``docs`` (doc_id, text, any other columns).

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model has learned no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for grams, rows in _tables(batches):
            lettered = pc.fill_null(pc.match_substring_regex(rows.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(grams), len(names) - 1), np.zeros(len(grams))
            if model.languages:
                scores = model.scores(grams)
                best = np.where(lettered, scores.argmax(axis=1), best)
                score = np.where(lettered, np.clip(scores.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
