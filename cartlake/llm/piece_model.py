"""Load a SentencePiece model file into arrays for vectorized lookups over batches of words."""

import struct
from collections import defaultdict
from itertools import pairwise

import numpy as np

from cartlake.llm.blocks import mix64

SPACE_MARKER = "▁"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_characters(code_points: np.ndarray) -> np.ndarray:
    """Hash each code point. The results are the coefficients of a string's polynomial hash in ``HASH_BASE``."""
    return mix64(code_points.astype(np.uint64) + 1)


class SentencePieceModel:
    """The pieces, scores and settings of a unigram or BPE model without user-defined or unused pieces."""

    def __init__(self, file: bytes):
        # Protobuf field numbers. Model: pieces 1, trainer_spec 2, normalizer_spec 3. Piece: piece 1, score 2, type 3.
        # Trainer: model_type 3. Normalizer: precompiled_charsmap 2, add_dummy_prefix 3, remove_extra_whitespaces 4.
        model = _parse_protobuf_fields(file)
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        trainer = _parse_protobuf_fields(b"".join(model[2]))
        normalizer = _parse_protobuf_fields(b"".join(model[3]))
        self.pieces = [entry[1][-1].decode() for entry in entries]
        self.kinds = np.array([entry.get(3, [NORMAL])[-1] for entry in entries])
        self.algorithm = trainer.get(3, [UNIGRAM])[-1]
        self.adds_space = bool(normalizer.get(3, [True])[-1])
        self.rewrites_text = bool(
            normalizer.get(2, [b""])[-1] or normalizer.get(4, [True])[-1]
        )
        if self.algorithm not in (UNIGRAM, BPE) or not set(self.kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )

        self.unknown = int((self.kinds == UNKNOWN).argmax())
        self.byte_ids = np.array(
            sorted(np.flatnonzero(self.kinds == BYTE), key=self.pieces.__getitem__),
            np.int32,
        )
        normal_ids = np.flatnonzero(self.kinds == NORMAL)
        # Append a sentinel score so that id -1 (out of vocabulary) scores -inf.
        self.scores = np.array(
            [struct.unpack("<f", entry.get(2, [bytes(4)])[-1])[0] for entry in entries]
            + [-np.inf]
        )
        self.scores[self.unknown] = self.scores[normal_ids].min() - 10

        self.longest = max(len(self.pieces[piece_id]) for piece_id in normal_ids)
        lengths = np.array([len(piece) for piece in self.pieces])
        code_points = (
            np.array(self.pieces, f"<U{self.longest}")
            .view("<u4")
            .reshape(-1, self.longest)
        )
        self._hashes = np.zeros(len(lengths), np.uint64)
        self._shifts = HASH_BASE ** lengths.astype(np.uint64)
        for position, char_hashes in enumerate(hash_characters(code_points).T):
            self._hashes = np.where(
                position < lengths, self._hashes * HASH_BASE + char_hashes, self._hashes
            )
        self._ids_by_key = normal_ids[np.argsort(self._hashes[normal_ids])]
        self._keys = self._hashes[self._ids_by_key]
        if self.algorithm == BPE:
            self._record_merges(
                {self.pieces[piece_id]: piece_id for piece_id in normal_ids.tolist()}
            )

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1 if not found."""
        indices = np.searchsorted(self._keys, hashes).clip(max=len(self._keys) - 1)
        return np.where(self._keys[indices] == hashes, self._ids_by_key[indices], -1)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the concatenated text of each pair back into the same two pieces.

        Replays the recorded merges of both pieces, highest score first with ties going to the leftmost. A pair is
        rejected if a merge across the boundary takes priority at any step.
        """
        pairs, inverse = np.unique(
            (left.astype(np.int64) << 32) + right, return_inverse=True
        )
        left = pairs >> 32
        right = pairs & 0xFFFFFFFF
        is_valid = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_step = np.zeros_like(pairs)
        right_step = np.zeros_like(pairs)
        while len(pending):
            left_tail = self._last_part[left, left_step]
            right_head = self._first_part[right, right_step]
            boundary_score = self.scores[
                self.probe(
                    self._hashes[left_tail] * self._shifts[right_head]
                    + self._hashes[right_head]
                )
            ]
            left_score = self._merge_scores[left, left_step]
            right_score = self._merge_scores[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[crosses_boundary]] = False
            state = (
                pending,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            is_active = ~crosses_boundary & np.isfinite(
                np.maximum(left_score, right_score)
            )
            pending, left, right, left_step, right_step = (
                column[is_active] for column in state
            )
        return is_valid[inverse]

    def _record_merges(self, piece_to_id: dict[str, int]) -> None:
        """Record the score and first and last subpieces at each BPE step that builds a piece from its characters."""
        shape = (len(self.pieces), self.longest)
        scores = self.scores.tolist()
        self._merge_scores = np.full(shape, -np.inf)
        self._first_part, self._last_part = np.full((2, *shape), self.unknown, np.int32)
        for text, piece_id in piece_to_id.items():
            parts = list(text)
            for step in range(len(text)):
                self._first_part[piece_id, step] = piece_to_id.get(
                    parts[0], self.unknown
                )
                self._last_part[piece_id, step] = piece_to_id.get(
                    parts[-1], self.unknown
                )
                pair_scores = [
                    scores[piece_to_id.get(first + second, -1)]
                    for first, second in pairwise(parts)
                ]
                self._merge_scores[piece_id, step] = best_score = max(
                    pair_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                merge_index = pair_scores.index(best_score)
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            if len(parts) > 1:
                self.scores[piece_id] = -np.inf


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: varints as ints, everything else as bytes."""
    fields, position = defaultdict(list), 0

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
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[position : position + size])
            position += size
    return fields
