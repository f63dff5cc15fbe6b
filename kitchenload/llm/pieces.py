"""The pieces of a SentencePiece model and the merge rule of its BPE kind."""

from __future__ import annotations

from dataclasses import dataclass, field

SPACE = "▁"


@dataclass
class Pieces:
    """Normal pieces with their ids and scores, and the ids of the byte pieces.

    ``merges`` tells whether texts are encoded by merging (BPE) or by the
    highest sum of scores (unigram).
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    _kept: dict[tuple[str, str], bool] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        """Read the pieces of a serialised model; it needs identity normalisation and byte fallback or an unknown id."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts unnormalised are supported")
        if not proto.normalizer_spec.add_dummy_prefix or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that start each text with a blank are supported")
        kind = type(proto.pieces[0])
        if any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in proto.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL]
        if any(SPACE in p.piece.lstrip(SPACE) for _, p in normal):
            raise ValueError("pieces must not reach across the start of a word")
        return cls(
            ids={p.piece: i for i, p in normal},
            scores={p.piece: p.score for _, p in normal},
            byte_ids=[i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE],
            unknown_id=next(i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN),
            merges=proto.trainer_spec.model_type == proto.trainer_spec.BPE,
        )

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best-scored result first and leftmost among equals, until none is a piece."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def keeps(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with exactly these two pieces.

        A sequence of pieces is what merging gives for its text if and only if
        this holds for all neighbours: the first merge across a border between
        final pieces would also happen in the text of those two alone.
        """
        pair = (left, right)
        if pair not in self._kept:
            if len(self._kept) > 200_000:
                self._kept.clear()
            self._kept[pair] = self.merged(left + right) == [left, right]
        return self._kept[pair]
