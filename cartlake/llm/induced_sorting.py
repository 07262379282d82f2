"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and the permuted LCP (PLCP) array."""

import numpy as np
import pyarrow.compute as pc

from cartlake.llm.blocks import from_byte_buffer, lengths_to_offsets, concat_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions, in lexicographic order, for an array of small non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array recursively. The input must end with a sentinel 0 that occurs nowhere else."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    # A suffix is S-type (smaller than the next suffix) if its first change of symbol is an increase.
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type = np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_ranks = _rank_lms_substrings(2 * symbols + is_s_type, lms_positions)
    lms_order = (
        np.argsort(lms_ranks)
        if lms_ranks.max() == len(lms_ranks) - 1
        else _sort_suffixes(lms_ranks)
    )
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def _rank_lms_substrings(
    typed_symbols: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the dense rank of the substring from each leftmost S-type (LMS) position to the next.

    Few LMS substrings are distinct, so sorting the distinct ones is cheaper than the paper's extra induced sort.
    """
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    substring_bytes = (
        typed_symbols[concat_ranges(lms_positions, lengths)].astype(">u4").tobytes()
    )
    substrings = from_byte_buffer(
        substring_bytes, 4 * lengths_to_offsets(lengths)
    ).dictionary_encode()
    return (
        pc.rank(substrings.dictionary)
        .take(substrings.indices)
        .to_numpy()
        .astype(np.int32)
        - 1
    )


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the L-type order from the sorted LMS suffixes, then the S-type order from that with a reverse scan."""
    l_suffixes = _scan(symbols, ~is_s_type, sorted_lms)
    is_inner_s_type = np.append(is_s_type[:-1], False)
    s_suffixes_desc = _scan(
        symbols.max() - symbols,
        is_inner_s_type,
        l_suffixes[is_inner_s_type[l_suffixes - 1]][::-1],
    )

    # Within each symbol's bucket, L-type suffixes precede S-type suffixes.
    bucket_sizes = np.bincount(2 * symbols + is_s_type)
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[~is_s_slot], suffix_array[is_s_slot] = l_suffixes, np.append(
        len(symbols) - 1, s_suffixes_desc[::-1]
    )
    return suffix_array


def _scan(symbols: np.ndarray, is_target: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions selected by ``is_target`` in the order induced by the sorted ``seeds``.

    Buckets are scanned in order. If a position's predecessor is a target, the predecessor is appended to its own
    bucket. All slots up to the first empty one are processed in a single vectorized step.
    """
    n_symbols = int(symbols.max()) + 1
    target_counts = np.bincount(symbols[is_target], minlength=n_symbols)
    next_free = lengths_to_offsets(
        target_counts + np.bincount(symbols[seeds], minlength=n_symbols)
    )
    n_slots = int(next_free[-1])
    slots = np.full(n_slots, -1)
    slots[np.arange(len(seeds)) + np.cumsum(target_counts)[symbols[seeds]]] = seeds
    indices = np.arange(n_slots)
    bucket_keys = symbols.astype(np.int64) << 32
    cursor = 0
    look_ahead = 64
    while cursor < n_slots:
        window = slots[cursor : cursor + look_ahead]
        n_ready = int((window < 0).argmax()) or len(window)
        cursor = cursor + n_ready
        look_ahead = 64 + look_ahead // 2 + 2 * n_ready
        predecessors = window[:n_ready] - 1
        predecessors = predecessors[is_target[predecessors]]
        # Pack (bucket, scan order) into one key: a plain sort of these is several times faster than a stable sort.
        scan_order = indices[: len(predecessors)]
        sort_keys = bucket_keys[predecessors] + scan_order
        sort_keys.sort()
        buckets = sort_keys >> 32
        slot_offsets = next_free[buckets] - buckets.searchsorted(buckets)
        slots[slot_offsets + scan_order] = predecessors[sort_keys & 0xFFFFFFFF]
        next_free[buckets] = slot_offsets + buckets.searchsorted(buckets, "right")
    return slots[is_target[slots]]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each suffix and its suffix array predecessor, in text order.

    Most values are one less than the previous value. Only the remaining, irreducible values are computed by direct
    comparison (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    padded = np.append(data, np.zeros(8, np.uint8))
    is_irreducible = (
        (predecessors == 0)
        | (predecessors == size)
        | (padded[predecessors - 1] != np.roll(data, 1))
    )
    is_irreducible[:1] = True
    is_irreducible[1:] |= predecessors[1:] != predecessors[:-1] + 1

    words = sliding_uint64_view(padded)
    match_ends = np.zeros(size, np.int64)
    starts = positions = np.flatnonzero(is_irreducible)
    prev_positions = predecessors[starts]
    while len(starts):
        diff_bits = words[positions] ^ words[prev_positions]
        n_equal = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8,
            size - np.maximum(positions, prev_positions),
        )
        match_ends[starts] = positions + n_equal
        full_match = n_equal == 8
        starts = starts[full_match]
        positions = positions[full_match] + 8
        prev_positions = prev_positions[full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of every eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
