"""Fill-in-the-middle examples: a text is cut in three at line ends and its middle moves to the end.

Every line end of a text is a place where it may be cut.  A block of texts keeps
these places as a learned index from rank to offset: line segments, none of them
further from a true offset than ``ERROR``, and one small residual for each place.
A cut is predicted by its segment and corrected by its residual, so it is exact,
and the index takes a byte a line instead of eight.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table, with_fields
from kitchenload.llm.words import Texts, as_texts, blocks

#: The marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: The largest residual of the index; it fits a signed byte.
ERROR = 127
ADDED = (("n_lines", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"))


@dataclass
class RankIndex:
    """Rising offsets as line segments and residuals: ``index[rank]`` is the offset of that rank."""

    starts: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, opens: np.ndarray, error: int = ERROR) -> RankIndex:
        """Segments that start at the ranks ``opens`` at least, halved until none is off by more than ``error``."""
        starts = np.unique(opens)
        while True:
            ends = np.append(starts[1:], len(offsets)) - 1
            slopes = (offsets[ends] - offsets[starts]) / np.maximum(ends - starts, 1)
            index = cls(starts, offsets[starts], slopes, np.zeros(len(offsets), np.int8))
            off = offsets - index[np.arange(len(offsets))]
            wide = np.maximum.reduceat(np.abs(off), starts) > error if len(offsets) else np.zeros(0, bool)
            if not wide.any():
                index.residuals = off.astype(np.min_scalar_type(-error - 1))
                return index
            starts = np.sort(np.concatenate([starts, (starts + (ends - starts + 1) // 2)[wide]]))

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        part = np.searchsorted(self.starts, ranks, side="right") - 1
        predicted = self.bases[part] + np.rint(self.slopes[part] * (ranks - self.starts[part])).astype(np.int64)
        return predicted + self.residuals[ranks]


def line_index(texts: Texts) -> tuple[RankIndex, np.ndarray]:
    """The index of all places between lines, the two ends of each text included, and each text's first rank."""
    ends = np.flatnonzero(texts.data == 0x0A) + 1
    # A text's end counts once, whether or not it ends in a line feed.
    inner = ends[~np.isin(ends, texts.offsets, assume_unique=False)]
    filled = np.diff(texts.offsets) > 0
    places = np.concatenate([texts.offsets[:-1], inner, texts.offsets[1:][filled]])
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.offsets, inner, side="right") - 1, np.flatnonzero(filled)])
    order = np.lexsort((places, owner))
    first = np.searchsorted(owner[order], np.arange(len(texts) + 1))
    return RankIndex.fit(places[order], first[:-1]), first


def draws(doc_ids: list, seed: int) -> np.ndarray:
    """Four numbers for each document, fixed by its id and ``seed``."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def _rearranged(seed: int, rate: int, suffix_first: int, marks: tuple[str, str, str], kept: list[str]):
    p, s, m = (mark.encode() for mark in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = as_texts(block.column("text"))
            index, first = line_index(texts)
            lines = np.diff(first) - 1
            drawn = draws(block.column("doc_id").to_pylist(), seed)
            cuts = np.sort(drawn[:, :2] % (lines + 1)[:, None], axis=1) + first[:-1, None]
            cuts = index[cuts.ravel()].reshape(-1, 2).tolist()
            raw = texts.data.tobytes()
            out, forms, prefixes, middles = [], [], [], []
            for (a, b), (u, v), (_, _, chance, turn) in zip(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()), cuts, drawn.tolist()):
                text = raw[a:b]
                if not text or p in text or s in text or m in text or chance % 100 >= rate:
                    form, size = "plain", (None, None)
                else:
                    prefix, middle, suffix = raw[a:u], raw[u:v], raw[v:b]
                    size = len(prefix.decode()), len(middle.decode())
                    form = "spm" if turn % 100 < suffix_first else "psm"
                    text = s + suffix + p + prefix + m + middle if form == "spm" else p + prefix + s + suffix + m + middle
                out.append(text)
                forms.append(form)
                prefixes.append(size[0])
                middles.append(size[1])
            columns = [pa.array(out, pa.binary()).cast(pa.string()) if c == "text" else block.column(c) for c in kept]
            columns += [pa.array(lines), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *(name for name, _ in ADDED)])

    return run


def fill_in_middle(
    docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Rearrange the texts of ``docs`` (doc_id, text, any others) so that a model learns to fill gaps.

    Of all texts, ``rate`` percent are cut at two line ends drawn from ``seed`` and
    doc_id.  Of these, ``suffix_first`` percent take the form ``spm`` (suffix,
    prefix, middle), the others ``psm``; ``marks`` stand before the parts.  Returns
    the columns of ``docs`` with the new text, and n_lines, form, prefix_chars and
    middle_chars, which replace columns of these names.

    Texts that are empty or hold a mark stay as they are, with form ``plain`` and
    null sizes, and null texts become empty.  Any part may be empty.  Rows with equal
    ids are cut at the same draws, and so are all rows without an id.  A text of
    any length is one row, and an empty table gives an empty table.
    """
    docs = docs.drop(*(name for name, _ in ADDED))
    return docs.mapInArrow(_rearranged(seed, rate, suffix_first, marks, docs.columns), with_fields(docs, ADDED))


def restored(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    part = F.split(text, "|".join(map(re.escape, marks)))
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(text)
    )


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the new text and of the text rebuilt from it."""
    docs = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
