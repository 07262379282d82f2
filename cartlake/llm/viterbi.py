"""Batched Viterbi segmentation of words into SentencePiece pieces."""

from functools import lru_cache

import numpy as np

from cartlake.llm.blocks import lengths_to_offsets
from cartlake.llm.piece_model import BPE, HASH_BASE, SentencePieceModel, hash_characters

# Longer words, such as a huge run of one character, are processed individually. In a batch they would keep running
# after all other words finish and pay the overhead of a full batch step per character.
LONG_WORD_CHARS = 2048


def find_best_paths(
    model: SentencePieceModel, code_points: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return, for each character of the concatenated words, the id of the best-path piece ending there, or -1."""
    starts = lengths_to_offsets(lengths)[:-1]
    char_hashes = hash_characters(code_points)
    # For each character, store the id and length of the last piece on the best path ending there.
    backpointers = np.zeros((2, len(code_points)), np.int32)
    is_long = lengths > LONG_WORD_CHARS
    _forward_pass_batch(
        model, char_hashes, starts[~is_long], lengths[~is_long], backpointers
    )
    for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
        backpointers[:, start:end] = _forward_pass_single(model, char_hashes[start:end])

    (piece_ids, piece_lengths), path, ends = (
        backpointers,
        np.full(len(code_points), -1, np.int32),
        starts + lengths - 1,
    )
    while len(ends):
        path[ends] = piece_ids[ends]
        ends = ends - piece_lengths[ends]
        ends, starts = ends[ends >= starts], starts[ends >= starts]
    return path


def _options(model: SentencePieceModel, suffix_hashes: np.ndarray) -> np.ndarray:
    """Look up candidate piece ids, where column k of ``suffix_hashes`` is the hash of the last k + 1 characters.

    Out-of-vocabulary single characters fall back to the unknown piece, so every row has a candidate.
    """
    candidates = model.probe(suffix_hashes)
    candidates[candidates[:, 0] < 0, 0] = model.unknown
    return candidates


def _forward_pass_batch(
    model: SentencePieceModel,
    char_hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    backpointers: np.ndarray,
) -> None:
    """Run the forward pass on all words at once, one character per step, filling ``backpointers`` in place.

    Words are sorted by descending length, so the active words are always at the front of the batch.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, (piece_ids, piece_lengths) = starts[order], backpointers
    # Column k of ``prefix_scores`` holds the best score of the prefix before a word's last k + 1 characters.
    suffix_hashes = np.zeros((len(starts), 0), np.uint64)
    prefix_scores = np.zeros((len(starts), 1))
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        positions = starts[:n_active] + step
        word_indices = np.arange(n_active)
        shifted_hashes = suffix_hashes[:n_active, : model.longest - 1] * HASH_BASE
        suffix_hashes = (
            np.column_stack([np.zeros(n_active, np.uint64), shifted_hashes])
            + char_hashes[positions, None]
        )
        candidates = _options(model, suffix_hashes)
        path_scores = prefix_scores[:n_active] + model.scores[candidates]
        if model.algorithm == BPE:
            rows, columns = np.nonzero(np.isfinite(path_scores[:, :step]))
            is_invalid = ~model.may_follow(
                piece_ids[positions[rows] - columns - 1], candidates[rows, columns]
            )
            path_scores[rows[is_invalid], columns[is_invalid]] = -np.inf
        # Break ties in favor of the longest piece.
        best = path_scores.shape[1] - 1 - path_scores[:, ::-1].argmax(axis=1)
        piece_ids[positions], piece_lengths[positions] = (
            candidates[word_indices, best],
            best + 1,
        )
        prefix_scores = np.column_stack(
            [
                path_scores[word_indices, best],
                prefix_scores[:n_active, : model.longest - 1],
            ]
        )


def _forward_pass_single(
    model: SentencePieceModel, char_hashes: np.ndarray
) -> tuple[list[int], list[int]]:
    """Run the forward pass on a single word, vectorizing the vocabulary lookups across positions."""

    @lru_cache(1 << 18)
    def may_follow(left: int, right: int) -> bool:
        return (
            model.algorithm != BPE
            or model.may_follow(np.array([left]), np.array([right]))[0]
        )

    piece_scores = model.scores.tolist()
    path_scores = [0.0]
    piece_ids = []
    piece_lengths = []
    # Substrings that overlap this padding never match the hash of a piece.
    padded = np.append(np.ones(model.longest - 1, np.uint64), char_hashes)
    reversed_windows = np.lib.stride_tricks.sliding_window_view(padded, model.longest)[
        :, ::-1
    ]
    powers = HASH_BASE ** np.arange(model.longest, dtype=np.uint64)
    for start in range(0, len(char_hashes), LONG_WORD_CHARS):
        for candidates in _options(
            model,
            (reversed_windows[start : start + LONG_WORD_CHARS] * powers).cumsum(axis=1),
        ).tolist():
            best_score, length, piece_id = max(
                (path_scores[-length] + piece_scores[piece_id], length, piece_id)
                for length, piece_id in enumerate(candidates, start=1)
                if piece_id >= 0
                and (
                    length > len(piece_ids) or may_follow(piece_ids[-length], piece_id)
                )
            )
            path_scores.append(best_score)
            piece_ids.append(piece_id)
            piece_lengths.append(length)
    return piece_ids, piece_lengths
