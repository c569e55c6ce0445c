"""Parse SentencePiece model files and determine which pieces can be adjacent in a byte-pair encoding (BPE)."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from pathlib import Path

import numpy as np

from hearthmill.errors import InputError


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_leading_space: bool
    squeezes_spaces: bool

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        return {
            piece: index
            for index, piece in enumerate(self.pieces)
            if self.kinds[index] == piece_type
        }


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model with byte fallback. Raise `InputError` if its encoding cannot be reproduced exactly."""
    if not Path(path).is_file():
        raise InputError(f"Tokenizer model not found: {path}")
    # Field numbers come from sentencepiece_model.proto.
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    model = PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=[entry.get(3, PieceType.NORMAL.value) for entry in entries],
        is_bpe=trainer_spec.get(3, 1) == 2,
        adds_leading_space=bool(normalizer_spec.get(3, 1)),
        squeezes_spaces=bool(normalizer_spec.get(4, 1)),
    )
    unsupported = {
        "a type other than BPE and unigram": trainer_spec.get(3, 1) > 2,
        "a character map": normalizer_spec.get(2),
        "unescaped spaces": not normalizer_spec.get(5, 1),
        "no byte fallback": len(model.ids_of(PieceType.BYTE)) != 256,
        "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
        & set(model.kinds),
        "pieces that span words": any(
            "▁" in piece.lstrip("▁") for piece in model.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise InputError(f"{path} is not supported: it has {' and '.join(reasons)}.")
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[position : position + size]
            position += size


class MergeFilter:
    """An automaton that accepts exactly the piece sequences that BPE can produce.

    A sequence is a valid encoding if and only if every adjacent pair is (Berglund et al., 2024), so the state is just
    the previous piece. A table of all pairs would be too large, so each piece's merge sequence is recorded instead.
    A pair is allowed unless a merge across its boundary would be applied before both sequences finish.
    """

    def __init__(self, model: PieceModel):
        piece_ids = model.ids_of(PieceType.NORMAL)
        piece_scores = {
            piece: model.scores[index] for piece, index in piece_ids.items()
        }
        self.size = len(model.pieces)
        shape = self.size, max(map(len, piece_ids), default=1)
        self.next_score = np.full(shape, -np.inf, np.float32)
        self.first, self.last = np.full(
            (2, *shape), model.kinds.index(PieceType.UNKNOWN), np.int32
        )
        self.is_reachable = np.ones(self.size, bool)
        merges = {self.size**2: -math.inf}
        for piece, index in piece_ids.items():
            if not all(character in piece_ids for character in piece):
                raise InputError(
                    f"The piece {piece!r} has a character that is no piece itself."
                )
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    merges[
                        piece_ids[piece[:split]] * self.size + piece_ids[piece[split:]]
                    ] = piece_scores[piece]
            parts = list(piece)
            for step in range(len(piece)):
                self.first[index, step], self.last[index, step] = (
                    piece_ids[parts[0]],
                    piece_ids[parts[-1]],
                )
                scores = [
                    piece_scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                if (best_score := max(scores, default=-math.inf)) == -math.inf:
                    break
                best_index = scores.index(best_score)
                self.next_score[index, step] = best_score
                parts[best_index : best_index + 2] = [
                    parts[best_index] + parts[best_index + 1]
                ]
            self.is_reachable[index] = len(parts) == 1
        self.merge_keys = np.array(sorted(merges))
        self.merge_scores = np.array(
            [merges[key] for key in self.merge_keys.tolist()], np.float32
        )

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` piece can follow its `left` piece. Score ties go to the leftmost merge."""
        allowed = np.zeros(len(left), bool)
        pair_index, (left_step, right_step) = np.arange(len(left)), np.zeros(
            (2, len(left)), np.int64
        )
        while len(pair_index):
            keys = (
                self.last[left, left_step].astype(np.int64) * self.size
                + self.first[right, right_step]
            )
            merge_index = np.searchsorted(self.merge_keys, keys)
            boundary_score = np.where(
                self.merge_keys[merge_index] == keys,
                self.merge_scores[merge_index],
                -np.inf,
            )
            left_score = self.next_score[left, left_step]
            right_score = self.next_score[right, right_step]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            finished = np.maximum(left_score, right_score) == -np.inf
            allowed[pair_index] = ~merged
            active = ~(merged | finished)
            advance_left = left_score >= right_score
            left_step = (left_step + advance_left)[active]
            right_step = (right_step + ~advance_left)[active]
            pair_index = pair_index[active]
            left = left[active]
            right = right[active]
        return allowed
