"""Removal of passages that already occurred in an earlier document.

A passage of ``window`` words is removed from a document when the same word
sequence also starts in a document with a smaller id.  The work runs in four
steps, each of which moves only what the next one needs:

1. *Confirm recurring phrases.*  Every document gives a sample of short word
   phrases, chosen by their hashes alone so that equal passages give equal
   phrases and every window holds one.  Phrases found in two documents recur.
2. *Locate them.*  Documents are dealt into buckets.  The recurring phrases of
   a bucket are compiled into Aho-Corasick automata of bounded size, and all
   documents of the bucket stream through them.
3. *Find first holders.*  Only windows around a located phrase can recur.  Each
   bucket reports such a window once, so a passage that a third of all documents
   share makes one row a bucket; the smallest document id of each is its first.
4. *Cut.*  The first holders return to the buckets, where every word covered by
   a window with an earlier holder is removed.

Windows are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table, shuffle_partitions
from kitchenload.llm.words import Texts, Words, as_texts, blocks, sequence_hashes

WINDOW = 50
PHRASE = 8
#: Characters of phrases in one automaton; about 60 bytes of memory each.
AUTOMATON_CHARS = 1_000_000
RESULT = ("doc_id", "text", "n_words", "n_removed", "kept_sha256")


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` over every run of ``width`` values."""
    out, done = values, 1
    while done < width:
        more = min(done, width - done)
        out = reduce(out[: len(out) - more], out[more:])
        done += more
    return out


def phrase_sample(hashes: np.ndarray, first: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the phrases that are smallest in some window of one document."""
    values, starts = sequence_hashes(hashes, first, phrase)
    lined = np.full(len(hashes), np.iinfo(np.uint64).max)
    lined[starts] = values
    width = window - phrase + 1
    if len(hashes) < window:
        return values[:0], starts[:0]
    least = sliding(np.minimum, lined, width)
    last = np.repeat(first[1:], np.diff(first))[: len(least)]
    least[np.arange(len(least)) + window > last] = 0
    around = np.zeros(len(hashes) + width - 1, np.uint64)
    around[width - 1 : width - 1 + len(least)] = least
    chosen = np.flatnonzero((sliding(np.maximum, around, width) == lined) & (lined > 0))
    chosen = chosen[np.isin(chosen, starts, assume_unique=True)]
    return lined[chosen], chosen


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _sampled_phrases(window: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = as_texts(block.column("text")).words()
            keys, starts = phrase_sample(words.hashes(), words.first, window, phrase)
            rows = pa.array(np.searchsorted(words.first, starts, side="right") - 1)
            yield pa.RecordBatch.from_arrays(
                [_signed(keys), block.column("bucket").take(rows), block.column("doc_id").take(rows)], ["key", "bucket", "doc_id"]
            )

    return run


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of all documents with one blank before each, a line feed after each document, and the place of each blank."""
    sizes = words.ends - words.starts + 1
    closing = np.zeros(len(sizes) + 1, np.int64)
    np.add.at(closing, words.first[1:], 2)  # documents end before these words
    places = np.cumsum(sizes) - sizes + np.cumsum(closing)[:-1]
    total = int(sizes.sum() + closing.sum())
    out = np.full(total, 0x20, np.uint8)
    inside = np.arange(int(sizes.sum() - len(sizes)))
    spans = sizes - 1
    shift = np.cumsum(spans) - spans
    out[inside + np.repeat(places + 1 - shift, spans)] = words.texts.data[inside + np.repeat(words.starts - shift, spans)]
    breaks = np.cumsum(closing)[words.first[1:]] + np.concatenate([[0], np.cumsum(sizes)])[words.first[1:]] - 1
    out[breaks] = 0x0A
    return out, places


def automata(phrases: list[str], limit: int = AUTOMATON_CHARS) -> Iterator[ahocorasick.Automaton]:
    """Automata over shards of the phrases, each of at most ``limit`` characters."""
    size, shard = 0, ahocorasick.Automaton()
    for text in phrases:
        if size and size + len(text) > limit:
            shard.make_automaton()
            yield shard
            size, shard = 0, ahocorasick.Automaton()
        shard.add_word(text, len(text))
        size += len(text)
    if size:
        shard.make_automaton()
        yield shard


def locate(words: Words, starts: np.ndarray, phrase: int) -> np.ndarray:
    """Every place where one of the phrases that begin at ``starts`` occurs, as word numbers."""
    raw, places = spaced(words)
    text = raw.tobytes().decode("latin-1")
    stops = places[starts + phrase - 1] + (words.ends - words.starts)[starts + phrase - 1] + 2
    phrases = list({text[a:b] for a, b in zip(places[starts].tolist(), stops.tolist())})
    found = [
        np.fromiter((end - size + 1 for end, size in shard.iter(text)), np.int64)
        for shard in automata(phrases)
    ]
    return np.searchsorted(places, np.concatenate([np.zeros(0, np.int64), *found]))


def _sorted_texts(docs: pa.Table) -> tuple[pa.Table, Texts, np.ndarray]:
    docs = docs.sort_by("doc_id").combine_chunks()
    column = docs.column("text")
    column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    return docs, as_texts(column), docs.column("doc_id").to_numpy()


def _candidate_windows(window: int, phrase: int):
    def run(key: tuple, docs: pa.Table, recurring: pa.Table) -> pa.Table:
        _, texts, ids = _sorted_texts(docs)
        words = texts.words()
        hashes = words.hashes()
        keys, starts = phrase_sample(hashes, words.first, window, phrase)
        known = np.isin(keys.view(np.int64), recurring.column("key").to_numpy())
        near = np.zeros(len(hashes) + 1, np.int64)
        if known.any():
            at = locate(words, starts[known], phrase)
            np.add.at(near, np.maximum(at - (window - phrase), 0), 1)
            np.add.at(near, at + 1, -1)
        values, begins = sequence_hashes(hashes, words.first, window)
        chosen = np.cumsum(near)[begins] > 0
        values, owners = values[chosen], np.searchsorted(words.first, begins[chosen], side="right") - 1
        order = np.argsort(values, kind="stable")  # documents stand in the order of their ids
        values, owners = values[order], owners[order]
        lead = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
        last = np.append(lead[1:], len(values))[: len(lead)] - 1
        bucket = np.full(len(lead), key[0].as_py(), np.int32)
        return pa.table({"key": _signed(values[lead]), "bucket": bucket, "lo": ids[owners[lead]], "hi": ids[owners[last]]})

    return run


def _cut(window: int):
    def run(key: tuple, docs: pa.Table, firsts: pa.Table) -> pa.Table:
        docs, texts, ids = _sorted_texts(docs)
        words = texts.words()
        values, begins = sequence_hashes(words.hashes(), words.first, window)
        owners = np.searchsorted(words.first, begins, side="right") - 1
        covered = np.zeros(len(words.starts) + 1, np.int64)
        if firsts.num_rows:
            firsts = firsts.sort_by("key")
            known = firsts.column("key").to_numpy()
            place = np.minimum(np.searchsorted(known, values.view(np.int64)), len(known) - 1)
            repeat = (known[place] == values.view(np.int64)) & (firsts.column("first").to_numpy()[place] < ids[owners])
            np.add.at(covered, begins[repeat], 1)
            np.add.at(covered, begins[repeat] + window, -1)
        kept = np.cumsum(covered)[:-1] == 0
        removed = np.concatenate([[0], np.cumsum(~kept)])
        digests, left = [], []
        raw = texts.data.tobytes()
        plain, places = spaced(words)
        plain = plain.tobytes()
        stops = places + words.ends - words.starts + 1
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            text = raw[texts.offsets[i] : texts.offsets[i + 1]]
            if removed[a] == removed[b]:
                digests.append(hashlib.sha256(plain[places[a] + 1 : stops[b - 1]] if b > a else b"").hexdigest())
                left.append(text)
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], kept[a:b], [False]]).astype(np.int8))) + a
            runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
            digests.append(hashlib.sha256(b" ".join(plain[places[p] + 1 : stops[q - 1]] for p, q in runs)).hexdigest())
            left.append(b"\n".join(raw[words.starts[p] : words.ends[q - 1]] for p, q in runs))
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "others": docs.column("others"),
                "text": pa.array(left, pa.binary()).cast(pa.string()),
                "n_words": words.counts(),
                "n_removed": removed[words.first[1:]] - removed[words.first[:-1]],
                "kept_sha256": pa.array(digests, pa.string()),
            }
        )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Cut passages of ``window`` words that also start in a document with a smaller id.

    Returns the columns of ``docs`` (doc_id, text, any others) with the text cut,
    and n_words, n_removed and kept_sha256 (of the kept words joined by blanks),
    which replace columns of these names.  A text that loses words consists of
    the kept runs of words, each on its own line; others stay as they are.  Null
    texts count as empty.  Rows that share an id do not cut each other, and rows
    without an id are cut, but cut nothing.
    """
    none = (1 << 63) - 1
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    others = [c for c in docs.columns if c not in RESULT]
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(none)).alias("doc_id"),
        "text",
        F.struct(F.lit(0).alias("_"), *(F.col(c) for c in others)).alias("others"),
    )
    by_key = Window.partitionBy("key")  # one row a bucket at most
    phrases = (
        dealt.mapInArrow(_sampled_phrases(window, phrase), "key long, bucket int, doc_id long")
        .groupBy("key", "bucket")
        .agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
        .select("key", "bucket", F.min("lo").over(by_key).alias("first"), F.max("hi").over(by_key).alias("last"))
        .where("first < last")
        .select("bucket", "key")
    )
    windows = (
        dealt.groupBy("bucket")
        .cogroup(phrases.groupBy("bucket"))
        .applyInArrow(_candidate_windows(window, phrase), "key long, bucket int, lo long, hi long")
    )
    firsts = (
        windows.select("key", "bucket", "hi", F.min("lo").over(by_key).alias("first"))
        .where("first < hi")
        .select("bucket", "key", "first")
    )
    schema = dealt.select("doc_id", "others", "text").schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string")):
        schema = schema.add(name, kind)
    cut = dealt.groupBy("bucket").cogroup(firsts.groupBy("bucket")).applyInArrow(_cut(window), schema)
    kept = [F.nullif("doc_id", F.lit(none)).alias("doc_id"), "text", *(F.col("others").getField(c).alias(c) for c in others)]
    return cut.select(*kept, "n_words", "n_removed", "kept_sha256")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
