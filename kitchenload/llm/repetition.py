"""Quality rules on how much of a text repeats itself.

A text that says the same again and again teaches a model little.  For several
phrase lengths, rolling hashes find every phrase that the same text already had,
and the characters they cover are measured; overlapping phrases count once.  Whole
lines are treated alike.  A text fails when any share exceeds its limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kitchenload.llm.storage import read_table, with_fields
from kitchenload.llm.words import _BYTE_VALUES, Words, _byte_powers, as_texts, blocks, list_column, mix64, range_hashes, sequence_hashes

#: Largest percentage of a text's characters inside repeated phrases, by words of the phrase (limits published for web corpora).
PHRASE_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
#: The same for repeated lines.
LINE_LIMIT = 20
MIN_WORDS = 50
#: Largest percentage of words in three-word phrases that occur twice.
REPEAT_WORDS_LIMIT = 50
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    ("n_words", "long"),
    ("word_chars", "long"),
    ("n_symbols", "long"),
    ("n_dup_lines", "long"),
    ("n_repeat_words", "long"),
    ("base_failed", "boolean"),
    ("kept", "boolean"),
    ("dup_line_chars", "long"),
    ("dup_phrase_chars", "array<long>"),
)
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def repeats(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier item of the same owner, and which are the first of several."""
    keys = hashes ^ mix64(owners.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    later, first = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same[:-1]
    first[order] = same[1:] & ~same[:-1]
    return later, first


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a phrase of ``size`` words that begins at ``starts``."""
    change = np.bincount(starts, minlength=count + 1) - np.bincount(starts + size, minlength=count + 1)
    return np.cumsum(change)[:count] > 0


def _lines(words: Words, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the lines with a word that repeat an earlier line, and the characters of their words."""
    data, offsets = words.texts.data, words.texts.offsets
    feeds = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    starts = starts[starts < len(data)]
    own = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, starts)], offsets[own + 1])
    edges = np.searchsorted(words.starts, np.append(starts, len(data)))
    filled = np.diff(edges) > 0
    later, _ = repeats(range_hashes(_BYTE_VALUES[data], starts[filled], ends[filled], _byte_powers), own[filled])
    size = _sums(chars, edges)[filled]
    count = len(words.texts)
    return np.bincount(own[filled][later], minlength=count), np.bincount(own[filled], later * size, count).astype(np.int64)


def measure(words: Words) -> dict[str, np.ndarray]:
    """All measures of each text; ``dup_phrase_chars`` has a column for each phrase length."""
    data, first, count = words.texts.data, words.first, len(words.starts)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a character
    chars = points[words.ends] - points[words.starts]
    hashes = words.hashes()
    found = {"n_words": words.counts(), "word_chars": _sums(chars, first), "n_symbols": _sums(_IS_SYMBOL[data], words.texts.offsets)}
    found["n_dup_lines"], found["dup_line_chars"] = _lines(words, chars)
    owners = words.documents()
    phrases = []
    for size in (3, *PHRASE_LIMITS):
        values, starts = sequence_hashes(hashes, first, size)
        later, earliest = repeats(values, owners[starts])
        if size == 3:
            found["n_repeat_words"] = _sums(_covered(starts[later | earliest], size, count), first)
        else:
            phrases.append(_sums(chars * _covered(starts[later], size, count), first))
    found["dup_phrase_chars"] = np.stack(phrases, axis=1)
    return found


def verdict(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the rules on words, and which pass all rules."""
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > REPEAT_WORDS_LIMIT * found["n_words"])
    chars = found["word_chars"]
    repeated = (100 * found["dup_phrase_chars"] > np.array(list(PHRASE_LIMITS.values())) * chars[:, None]).any(axis=1)
    return failed, ~failed & ~repeated & (100 * found["dup_line_chars"] <= LINE_LIMIT * chars)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measure the repetition in each text of ``docs`` (text, any others) and say whether to keep it.

    Returns the columns of ``docs`` and those of ``MEASURES``, which replace columns
    of these names.  ``n_repeat_words`` counts every occurrence of a repeated phrase;
    ``dup_line_chars`` and ``dup_phrase_chars`` (one number for each length in
    ``PHRASE_LIMITS``) count what comes after the first one, in characters of words.

    Null and empty texts have no words and are not kept.  A text of any length is
    measured whole.  Each row is judged alone, so repeated rows get equal results, and
    an empty table gives an empty table.
    """
    docs = docs.drop(*(name for name, _ in MEASURES))
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = measure(as_texts(block.column("text")).words())
            found["base_failed"], found["kept"] = verdict(found)
            phrases = found.pop("dup_phrase_chars")
            columns = {name: pa.array(values) for name, values in found.items()}
            columns["dup_phrase_chars"] = list_column(phrases.ravel(), np.arange(len(phrases) + 1) * phrases.shape[1], pa.int64())
            names = [name for name, _ in MEASURES]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *(columns[n] for n in names)], [*kept, *names])

    return docs.mapInArrow(run, with_fields(docs, MEASURES))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is fit for training."""
    return quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
