"""SentencePiece encoding and decoding of whole texts by a batched Viterbi search.

The distinct words of a block of texts are grouped by length, and all words of
one length advance together, one character a step.  At each end position the
hashes of the substrings that end there are looked up among the sorted hashes
of the pieces, and the best of them is stored as a backpointer.

For a unigram model the best piece has the highest score of the path up to its
end.  A BPE model has no path scores: among the pieces that end at a position,
merging leaves exactly the one that keeps its border with the piece before it,
so that one is the maximum.  Both give the ids that the model's library gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kitchenload.llm.lookup import LazyTable
from kitchenload.llm.pieces import SPACE, Pieces
from kitchenload.llm.storage import read_table
from kitchenload.llm.token_counts import read_model
from kitchenload.llm.words import _Powers, blocks, list_column, mix64, range_hashes

SCHEMA = "doc_id long, n_tokens long, ids array<int>, round_trip boolean"
#: What unigram models subtract from the lowest score for a character that is no piece.
UNKNOWN_PENALTY = 10.0
#: Larger blocks repeat more words, smaller ones need less memory.
BLOCK_BYTES = 1 << 20
#: Borders between pieces that a worker remembers before it starts afresh.
MAX_BORDERS = 500_000
_SPACE = ord(SPACE)
_powers = _Powers(0x369DEA0F31A53F85)


def ragged(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``rows`` of a ragged array one after another, and their new offsets."""
    sizes = np.diff(offsets)[rows]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(out[-1]) + np.repeat(offsets[rows] - out[:-1], sizes)], out


class Segmenter:
    """Encodes and decodes texts with the pieces of one model."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.names = list(pieces.ids)
        self.piece_ids = np.array([pieces.ids[n] for n in self.names], np.int64)
        self.scores = np.array([pieces.scores[n] for n in self.names])
        self.longest = max(map(len, self.names))
        chars = np.frombuffer("".join(self.names).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.cumsum([len(n) for n in self.names])
        hashes = range_hashes(mix64(chars), ends - [len(n) for n in self.names], ends, _powers)
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.likely = np.zeros(1 << 20, bool)  # by the highest bits of a hash, to spare most searches that find nothing
        self.likely[hashes >> np.uint64(44)] = True
        self.kept = self._borders()
        texts = {**{i: n.replace(SPACE, " ").encode() for n, i in pieces.ids.items()}, **{i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}}
        texts.setdefault(pieces.unknown_id, " ⁇ ".encode())
        table = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.text_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.text_offsets = np.concatenate([[0], np.cumsum([len(t) for t in table])])

    def _borders(self) -> LazyTable:
        """Whether merging keeps the border between two pieces."""
        return LazyTable(lambda k: self.pieces.keeps(self.names[k >> 32], self.names[k & 0xFFFFFFFF]))

    def _advance(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpointers for words of one length: the last piece at each end, and where it starts; -1 is no piece."""
        count, length = words.shape
        up, down = _powers(length + 1)
        sums = np.zeros((count, length + 1), np.uint64)
        np.cumsum(mix64(words.ravel()).reshape(words.shape) * up[:length], axis=1, out=sums[:, 1:])
        last = np.full((count, length + 1), -1, np.int64)
        start = np.zeros((count, length + 1), np.int64)
        best = np.zeros((count, length + 1))
        rows = np.arange(count)
        for end in range(1, length + 1):
            begins = np.arange(end - 1, max(-1, end - 1 - self.longest), -1)
            keys = mix64((sums[:, end, None] - sums[:, begins]) * down[begins] + (end - begins).astype(np.uint64))
            found, value = np.full(keys.shape, -1), np.full(keys.shape, -np.inf)
            there = self.likely[keys >> np.uint64(44)]
            wanted = keys[there]
            place = np.minimum(np.searchsorted(self.sorted, wanted), len(self.sorted) - 1)
            found[there] = np.where(self.sorted[place] == wanted, self.order[place], -1)
            there = found >= 0
            if self.pieces.merges:
                before = last[:, begins]
                free = there & (before < 0)
                border = there & ~free
                value[free] = 0.0
                pairs = (before[border] << 32) | found[border]
                value[border] = np.where(self.kept[pairs.astype(np.uint64)] > 0, 0.0, -np.inf)
                value[:, 0] = np.maximum(value[:, 0], np.where(there[:, 0], -np.inf, -1.0))
            else:
                value[there] = (best[:, begins] + self.scores[found])[there]
                unknown = best[:, end - 1] + self.scores.min() - UNKNOWN_PENALTY
                value[:, 0] = np.where(there[:, 0], value[:, 0], unknown)
            choice = np.argmax(value, axis=1)
            last[:, end], start[:, end], best[:, end] = found[rows, choice], begins[choice], value[rows, choice]
        return last, start

    def _segment(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words, one word after another, and their offsets."""
        owners, places, tokens = [], [], []
        for length in np.unique(sizes).tolist():
            group = np.flatnonzero(sizes == length)
            words = chars[starts[group, None] + np.arange(length)]
            last, start = self._advance(words)
            rows, end = np.arange(len(group)), np.full(len(group), length)
            while len(rows):
                piece = last[rows, end]
                start_at = start[rows, end]
                owners.append(group[rows])
                places.append(end)
                tokens.append(np.where(piece >= 0, self.piece_ids[piece], -words[rows, start_at].astype(np.int64) - 1))
                rows, end = rows[start_at > 0], start_at[start_at > 0]
        owner, place, token = map(np.concatenate, (owners, places, tokens))
        order = np.lexsort((place, owner))
        owner, token = owner[order], token[order]
        if (token < 0).any():
            owner, token = self._spell(owner, token)
        return token, np.searchsorted(owner, np.arange(len(sizes) + 1))

    def _spell(self, owner: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by their byte pieces, or the unknown id."""
        distinct, which = np.unique(token, return_inverse=True)
        spelt = [
            [t] if t >= 0 else [self.pieces.byte_ids[b] for b in chr(-t - 1).encode()] if self.pieces.byte_ids else [self.pieces.unknown_id]
            for t in distinct.tolist()
        ]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelt])])
        tokens, _ = ragged(np.array([i for s in spelt for i in s]), offsets, which)
        return np.repeat(owner, np.diff(offsets)[which]), tokens

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets between texts."""
        if self.kept.size > MAX_BORDERS:
            self.kept = self._borders()
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        sizes = np.array([len(t) for t in marked], np.int64)
        if not sizes.sum():
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        chars = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        opens = chars == _SPACE
        opens[1:] &= chars[:-1] != _SPACE
        opens[offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(chars))
        _, first, which = np.unique(range_hashes(mix64(chars), starts, ends, _powers), return_index=True, return_inverse=True)
        tokens, bounds = self._segment(chars, starts[first], (ends - starts)[first])
        ids, word_offsets = ragged(tokens, bounds, which)
        return ids, word_offsets[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of lists of ids; the blank that encoding puts first is taken off."""
        raw, at = ragged(self.text_bytes, self.text_offsets, ids)
        data, cuts = raw.tobytes(), at[offsets].tolist()
        return [data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def segmenter(model: bytes) -> Segmenter:
    """One segmenter for each Python worker, kept between tasks."""
    return Segmenter(Pieces.load(model))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every text in ``docs`` (doc_id, text, any other columns).

    ``round_trip`` tells whether decoding the ids gives the text again; the
    one character that cannot come back is the model's own blank mark U+2581.
    Null and empty texts have no ids; repeated rows are encoded one by one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model)
        for block in blocks(batches, limit=BLOCK_BYTES):
            texts = pc.fill_null(block.column("text"), "").to_pylist()
            ids, offsets = own.encode(texts)
            same = [a == b for a, b in zip(own.decode(ids, offsets), texts)]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(offsets)),
                    list_column(ids.astype(np.int32), offsets, pa.int32()),
                    pa.array(same, pa.bool_()),
                ],
                ["doc_id", "n_tokens", "ids", "round_trip"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, SCHEMA)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Turn ``ids`` of ``encoded`` (doc_id, ids) back into texts; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model)
        for batch in batches:
            lists = pc.fill_null(batch.column("ids"), []).to_pylist()
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int64)
            ids = np.array([i for x in lists for i in x], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(own.decode(ids, offsets), pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document under the default model."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_model())
