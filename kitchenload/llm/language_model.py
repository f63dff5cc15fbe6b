"""Log-probabilities of texts under a language model learned from the corpus.

Every word has a subword id, made from its first two bytes.  A causal
self-attention model predicts each id from the ids before it; the word itself
then follows from the corpus: how often it occurs among all training words with
that id.  So context decides what kind of word comes next, and counts over all
training texts decide which.

The network starts from a fit on a few texts.  Then every task goes on training
on its share of the corpus, and the results are averaged.  Word counts travel
between buckets of documents: each bucket reports its distinct words once and
gets their totals back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.llm.attention import END, WORD_IDS, Trainer, Weights, flatten, log_probabilities, new_weights, unflatten
from kitchenload.llm.storage import read_table, shuffle_partitions, stage
from kitchenload.llm.words import Texts, Words, as_texts, blocks

#: Texts of the first fit (about), and passes over them.
FIRST_TEXTS, FIRST_PASSES = 300, 6
#: The key that counts the ends of texts among the words.
END_KEY = -1
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, counts_score double, score double"
_first = np.arange(1 << 16)
_SUBWORD = ((_first * 40503 + (_first >> 8) * 1327) >> 4 & (WORD_IDS - 1)).astype(np.int64)


def subword_ids(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text's words and of its end, and the offsets between texts."""
    data = words.texts.data
    second = np.where(words.ends - words.starts > 1, data[np.minimum(words.starts + 1, max(0, len(data) - 1))] if len(data) else 0, 0)
    own = _SUBWORD[data[words.starts].astype(np.int64) | second.astype(np.int64) << 8]
    offsets = words.first + np.arange(len(words.first))
    out = np.full(offsets[-1], END)
    out[np.arange(len(own)) + words.documents()] = own
    return out, offsets


def _lower_words(column: pa.Array) -> Words:
    return as_texts(column).lower().words()


def fit_network(docs: DataFrame) -> Weights:
    """Train the attention model on the texts of ``docs``, all tasks side by side."""
    share = min(1.0, FIRST_TEXTS / max(1, docs.count()))
    few = [r["text"] or "" for r in docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("text").collect()]
    trainer = Trainer(new_weights())
    sample = subword_ids(_lower_words(pa.array(few, pa.string())))
    for _ in range(FIRST_PASSES if few else 0):
        trainer.learn(*sample)
    start = trainer.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Trainer(start, rate=0.003)
        for block in blocks(batches):
            own.learn(*subword_ids(_lower_words(block.column("text"))))
        if own.steps:
            values = flatten(own.weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * own.steps), pa.array(np.full(len(values), own.steps))], ["at", "value", "steps"])

    total = docs.select("text").mapInArrow(run, "at long, value double, steps long").groupBy("at").agg((F.sum("value") / F.sum("steps")).alias("value"))
    values = total.toPandas().sort_values("at").value.to_numpy()  # one row a weight
    return unflatten(values) if len(values) else start


def _bucket_words(key: tuple, docs: pa.Table) -> pa.Table:
    """The distinct words of one bucket, their ids, and how often its training texts have them."""
    parts = [(np.array([END_KEY]), np.array([END]), np.array([docs.num_rows - sum(docs.column("held_out").to_pylist())]))]
    for block in blocks(docs.select(["text", "held_out"]).to_batches()):
        words = _lower_words(block.column("text"))
        ids = np.delete(subword_ids(words)[0], words.first[1:] + np.arange(len(words.texts)))
        learn = ~block.column("held_out").to_numpy(zero_copy_only=False)[words.documents()]
        keys, first, which = np.unique(words.hashes().view(np.int64), return_index=True, return_inverse=True)
        parts.append((keys, ids[first], np.bincount(which, learn, len(keys)).astype(np.int64)))
    keys, ids, counts = (np.concatenate(x) for x in zip(*parts))
    keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.bincount(which, counts, len(keys)).astype(np.int64)
    return pa.table({"bucket": np.full(len(keys), key[0].as_py(), np.int32), "key": keys, "id": ids[first].astype(np.int32), "n": totals})


def _score(weights: Weights, id_totals: np.ndarray):
    """``id_totals``: log10 of the count mass of each id."""

    def run(key: tuple, docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("key")
        keys, totals = counts.column("key").to_numpy(), counts.column("total").to_numpy()
        ends = np.log10(totals[np.searchsorted(keys, END_KEY)] + 1) if len(keys) else 0.0
        out = []
        for block in blocks(docs.to_batches()):
            words = _lower_words(block.column("text"))
            seen = totals[np.searchsorted(keys, words.hashes().view(np.int64))]
            count = len(words.texts)
            owner = words.documents()
            base = np.bincount(owner, np.log10(seen + 1), count) + ends
            ids, offsets = subword_ids(words)
            likely = np.concatenate([[0.0], np.cumsum(log_probabilities(weights, ids, offsets) - id_totals[ids])])
            out.append(
                pa.table(
                    {
                        "doc_id": block.column("doc_id"),
                        "held_out": block.column("held_out"),
                        "n_tokens": np.diff(offsets),
                        "n_known": np.bincount(owner, seen > 0, count).astype(np.int64) + int(ends > 0),
                        "counts_score": base,
                        "score": base + likely[offsets[1:]] - likely[offsets[:-1]],
                    }
                )
            )
        return pa.concat_tables(out) if out else pa.Table.from_batches([], pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts_score", pa.float64()), ("score", pa.float64())]))

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Returns, beside doc_id and held_out: n_tokens (words and one end), n_known
    (tokens that training texts have), train_tokens, base_score (log10
    probability under smoothed word counts alone) and score (log10 probability
    under the model).  A-Z count as lower case; null texts as empty.
    """
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    weights = fit_network(docs.where("not held_out"))
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"), F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out"
    )
    by_key = Window.partitionBy("key")  # one row a bucket at most
    words = dealt.groupBy("bucket").applyInArrow(_bucket_words, "bucket int, key long, id int, n long")
    words = stage(
        words.select("bucket", "key", "id", F.sum("n").over(by_key).alias("total"), (F.min("bucket").over(by_key) == F.col("bucket")).alias("first")),
        "words",
    )
    mass = words.where("first and total > 0").groupBy("id").agg(F.sum("total").alias("tokens"), F.count("*").alias("kinds")).collect()
    tokens, kinds = (sum(r[c] for r in mass) for c in ("tokens", "kinds"))
    id_totals = np.zeros(WORD_IDS + 1)
    for row in mass:
        id_totals[row["id"]] = np.log10(row["tokens"] + row["kinds"] + (row["id"] != END))
    id_totals[END] = np.log10(max(1, next((r["tokens"] for r in mass if r["id"] == END), 0)) + 1)  # the end is the only token with its id
    scored = (
        dealt.groupBy("bucket")
        .cogroup(words.select("bucket", "key", "total").groupBy("bucket"))
        .applyInArrow(_score(weights, id_totals), RESULT)
    )
    base = F.col("counts_score") - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a seventh of them held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out))
