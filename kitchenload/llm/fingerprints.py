"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into phrases of phrases, and so on.
Each cut depends only on a few neighbours: repeated deterministic coin tossing
replaces every symbol by the place and value of the lowest bit in which it
differs from the symbol before it, until few values are left, and phrases begin
at the local maxima of those.  Phrases are named by hashes of their contents.  So
equal substrings get equal names inside, wherever they stand in their texts.

The fingerprint keeps, for each of ``BINS`` ranges of hash values, the smallest
name of the upper levels.  The share of equal bins estimates how much of two
texts is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table, shuffle_partitions
from kitchenload.llm.words import _BYTE_VALUES, Texts, _Powers, as_texts, blocks, mix64, range_hashes

BINS = 64
#: The lowest level whose names count; a phrase of level 3 has about 30 characters.
LEVEL = 3
EMPTY = 0xFFFF
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)
_powers = _Powers(0x7A3D0F5B9C4E2B61)
_pair = np.arange(1 << 14)
_low = (_pair >> 7) ^ (_pair & 127)
_bit = np.bitwise_count((_low & -_low) - 1) * (_low > 0)
#: The next label for a label (low seven bits) after another (high seven bits).
_NEXT_LABEL = (2 * _bit + ((_pair & 127) >> _bit & 1)).astype(np.uint8)


def _labels(symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Few-valued labels that differ between neighbours; ``opens`` marks the first symbol of each text."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[opens] = ~symbols[opens]
    differ = symbols ^ before
    place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    label = (2 * place + ((symbols >> place.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)).astype(np.uint8)
    for _ in range(3):
        pair = label.astype(np.uint16)
        pair[1:] |= label[:-1].astype(np.uint16) << 7
        first = label[opens]
        pair[opens] = first.astype(np.uint16) | ((first ^ 1).astype(np.uint16) << 7)
        label = _NEXT_LABEL[pair]
    return label


def phrases(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: the names of the phrases, and the offsets between texts."""
    opens = offsets[:-1][np.diff(offsets) > 0]
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[opens] = True
    runs = np.flatnonzero(new)
    first = np.searchsorted(runs, opens)
    label = _labels(symbols[runs], first)
    top = np.zeros(len(runs), bool)
    top[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    top[first] = True
    after = first + 1  # the second run begins no phrase, and a text's last run none either
    top[after[after < len(runs)]] = False
    top[first[1:] - 1] = False
    top[-1] = False
    top[first] = True
    starts = runs[top]
    ends = np.append(starts[1:], len(symbols))
    return range_hashes(symbols, starts, ends, _powers), np.searchsorted(starts, offsets)


def sketch(texts: Texts) -> np.ndarray:
    """The fingerprint of each text as ``BINS`` 16-bit numbers."""
    count = len(texts)
    least = np.full(count * BINS, np.iinfo(np.uint64).max)
    names, offsets = _BYTE_VALUES[texts.data], texts.offsets
    level, done = 0, np.diff(offsets) == 0
    while not done.all():
        names, offsets = phrases(names, offsets)
        level += 1
        sizes = np.diff(offsets)
        # A text that is down to one name before the counted levels is known by that name.
        counted = np.repeat((level >= LEVEL) | (sizes == 1), sizes)
        owner = np.repeat(np.arange(count), sizes)[counted]
        value = mix64(names[counted])
        np.minimum.at(least, owner * BINS + (value >> np.uint64(58)).astype(np.int64), value)
        keep = sizes > 1
        names = names[np.repeat(keep, sizes)]
        offsets = np.concatenate([[0], np.cumsum(np.where(keep, sizes, 0))])
        done = ~keep
    folded = (mix64(least) % np.uint64(EMPTY)).astype(np.uint16)
    folded[least == np.iinfo(np.uint64).max] = EMPTY
    return folded.reshape(count, BINS)


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The share of equal bins among those that either fingerprint fills; two empty texts are alike."""
    filled = (one != EMPTY) | (two != EMPTY)
    same = ((one == two) & filled).sum(axis=1)
    total = filled.sum(axis=1)
    return np.where(total > 0, same / np.maximum(total, 1), 1.0)


def _as_hex(sketches: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in sketches.astype(">u2")], pa.string())


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of every text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            marks = _as_hex(sketch(as_texts(block.column("text"))))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), marks], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _edited(key: tuple, rows: pa.Table) -> pa.Table:
    """Compare the texts of one bucket with their edited versions and with the next text."""
    rows = rows.sort_by([("guest", "ascending"), ("doc_id", "descending"), ("text", "ascending")]).combine_chunks()
    own = pc.sum(pc.invert(rows.column("guest"))).as_py() or 0
    texts = pc.fill_null(rows.column("text"), "").to_pylist()[: own + 1]
    marks, edits, digests, edit_marks = [], [], [], []
    for i, text in enumerate(texts[:own]):
        cut = len(text) // 3
        edits.append(text[: len(text) - cut] + texts[i + 1][:cut])
        digests.append(hashlib.sha256(edits[-1].encode()).hexdigest())
    for column, out in ((texts, marks), (edits, edit_marks)):
        batch = pa.record_batch({"text": pa.array(column, pa.string())})
        out.extend(sketch(as_texts(block.column("text"))) for block in blocks([batch]))
    sketches = np.concatenate(marks or [np.zeros((0, BINS), np.uint16)])
    edited = np.concatenate(edit_marks or [np.zeros((0, BINS), np.uint16)])
    return pa.table(
        {
            "doc_id": rows.column("doc_id")[:own],
            "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
            "edited_sha256": pa.array(digests, pa.string()),
            "fingerprint": _as_hex(sketches[:own]),
            "edited_fingerprint": _as_hex(edited),
            "near_edited": likeness(sketches[:own], edited),
            "near_next": likeness(sketches[:own], sketches[1 : own + 1]),
        }
    )


def _rank_among(bounds: Column, count: int, value: Column) -> Column:
    """How many of the ``count`` falling ``bounds`` are not below ``value``, by binary search."""
    steps = [1 << k for k in reversed(range(count.bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when((at + step <= count) & (F.try_element_at(bounds, at + step) >= value), at + step).otherwise(at),
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version whose last third comes from the next document.

    Documents follow each other in falling order of doc_id, the last by the
    first; the end of a text is replaced by as many characters from the start of
    the next, or all it has.  Returns both fingerprints and how alike the text is
    to its edited version and to the next text.  Null texts count as empty; rows
    without an id come last; rows with equal ids are ordered by text.
    """
    none = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(none)).alias("doc_id"), "text")
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    shares = [k / buckets for k in range(1, buckets)]
    found = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", shares, 100 * buckets)).first()
    bounds = sorted({b for b in [found[0], *(found[1] or [])] if b is not None}, reverse=True) or [0]
    table = F.array(*[F.lit(b).cast("long") for b in bounds])
    # Every bound is a document and the first of its bucket; it also visits the bucket before, whose last text needs it.
    home = docs.withColumn("home", _rank_among(table, len(bounds), F.col("doc_id")))
    before = F.when(F.col("home") > 1, F.col("home") - 1).otherwise(F.lit(len(bounds)))
    visits = F.when(F.col("doc_id") == F.try_element_at(table, F.col("home")), before)
    dealt = home.withColumn("bucket", F.col("home")).withColumn("guest", F.lit(False))
    dealt = dealt.union(home.withColumn("bucket", visits).withColumn("guest", F.lit(True)).where("bucket is not null"))
    compared = dealt.select("bucket", "guest", "doc_id", "text").groupBy("bucket").applyInArrow(_edited, RESULT)
    return compared.withColumn("doc_id", F.nullif("doc_id", F.lit(none)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how well they withstand an edit of a third of the text."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
