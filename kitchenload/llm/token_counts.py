"""Token counts of whole texts by a finite-state transducer.

The merge rules of a BPE model are compiled into a deterministic transducer
over characters.  Its state keeps, for each place where a piece could still be
under way, the piece that ends there and how many tokens lie between there and
here; a transition carries the change of the token count.  States are compiled
when a text first reaches them, and forgotten when they become too many.

Texts are cut into chunks that all run together, one character a step.  A
chunk maps the state before it to the state after it.  The start of a word
resets the state, so the map of a chunk that holds one is constant apart from
its head; the scan over the chunk maps then only has to run the heads, each
from the state that the chunk before it ends with.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kitchenload.llm.lookup import LazyTable
from kitchenload.llm.pieces import SPACE, Pieces
from kitchenload.llm.storage import read_table
from kitchenload.llm.words import blocks

CHUNK = 128
MAX_STATES = 250_000
MODEL_FILE = "piece_bpe_32k.model"
SCHEMA = "doc_id long, n_bytes long, n_tokens long"
_SPACE = ord(SPACE)


class CountingTransducer:
    """Counts the tokens that a BPE model with byte fallback gives for texts."""

    def __init__(self, pieces: Pieces, max_states: int = MAX_STATES):
        if not pieces.merges:
            raise ValueError("token counting needs a BPE model")
        self.pieces, self.max_states = pieces, max_states
        self._beginnings = {p[:i] for p in pieces.ids for i in range(len(p) + 1)}
        self._forget()

    def _forget(self) -> None:
        start = (("", None, 0),)
        self._states, self._numbers = [start], {start: 0}
        self._transitions = LazyTable(self._compile)

    def _compile(self, key: int) -> int:
        """The transition from state ``key >> 21`` by character ``key & 0x1FFFFF``: next state and count change."""
        state, char = self._states[key >> 21], chr(key & 0x1FFFFF)
        if char not in self.pieces.ids:  # byte pieces never merge, so what follows starts afresh
            return len(char.encode()) if self.pieces.byte_ids else 1
        for begun, before, tokens in state:
            piece = begun + char
            if piece in self.pieces.ids and (before is None or self.pieces.keeps(before, piece)):
                change = tokens + 1
                break
        after = tuple((b + char, p, t - change) for b, p, t in state if b + char in self._beginnings)
        after += (("", piece, 0),)
        if after not in self._numbers:
            self._numbers[after] = len(self._states)
            self._states.append(after)
        return (self._numbers[after] << 32) + change

    def _run(self, chars, resets, starts, ends, states) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over ``chars[start:end]`` of every lane; returns states and token counts."""
        order = np.argsort(starts - ends, kind="stable")
        at, length, state = starts[order], (ends - starts)[order], states[order]
        tokens = np.zeros(len(order), np.int64)
        running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        for step, lanes in enumerate(running.tolist()):
            place = at[:lanes] + step
            now = np.where(resets[place], 0, state[:lanes])
            result = self._transitions[(now.astype(np.uint64) << np.uint64(21)) | chars[place]]
            state[:lanes] = (result + (1 << 31)) >> 32
            tokens[:lanes] += result - (state[:lanes] << 32)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], tokens[back]

    def count(self, texts: list[str]) -> np.ndarray:
        """Token counts, as the model's library gives them without special tokens."""
        if len(self._states) > self.max_states:
            self._forget()
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        sizes = np.array([len(t) for t in marked], np.int64)
        if not sizes.sum():
            return np.zeros(len(texts), np.int64)
        chars = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
        opens = (np.cumsum(sizes) - sizes)[sizes > 0]
        resets = chars == _SPACE
        resets[1:] &= chars[:-1] != _SPACE
        resets[opens] = True
        starts = np.union1d(opens, np.arange(0, len(chars), CHUNK))
        ends = np.append(starts[1:], len(chars))
        places = np.flatnonzero(resets)
        first = np.append(places, len(chars))[np.searchsorted(places, starts)]
        heads = np.minimum(first, ends)
        state, tokens = self._run(chars, resets, heads, ends, np.zeros(len(starts), np.int64))
        known = heads < ends
        todo = np.flatnonzero(heads > starts)
        while len(todo):
            ready = known[todo - 1]
            lanes = todo[ready]
            after, more = self._run(chars, resets, starts[lanes], heads[lanes], state[lanes - 1])
            tokens[lanes] += more
            whole = heads[lanes] == ends[lanes]
            state[lanes[whole]], known[lanes[whole]] = after[whole], True
            todo = todo[~ready]
        owner = np.flatnonzero(sizes > 0)[np.searchsorted(opens, starts, side="right") - 1]
        return np.bincount(owner, tokens, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> CountingTransducer:
    """One transducer for each Python worker, kept between tasks."""
    return CountingTransducer(Pieces.load(model))


def token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Bytes and tokens of every text in ``docs`` (doc_id, text, any other columns).

    ``model`` is a serialised SentencePiece BPE model.  Null and empty texts
    have no tokens; repeated rows are counted one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text = pc.fill_null(block.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pc.binary_length(text).cast(pa.int64()),
                    pa.array(_transducer(model).count(text.to_pylist())),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, SCHEMA)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    counts = token_counts(read_table(spark, data_dir, "documents"), read_model())
    return counts.withColumn("over_limit", counts.n_tokens > limit)
