"""Jaccard similarity join of two bounded lists of ordered sets: index one in a prefix tree and probe with the other."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cartlake.llm.blocks import lengths_to_offsets

# Maximum size in bytes of the membership matrix (distinct tree tokens x probes) for one traversal.
_MAX_CELLS = 1 << 24


class OrderedSet(NamedTuple):
    """A set of ``tokens`` in ascending order. ``size`` also counts tokens omitted because no other set has them."""

    tokens: np.ndarray
    size: int


class _Node(NamedTuple):
    """A trie node. A non-branching path is compressed into one ``edge``. A leaf stores its set's index in ``member``."""

    edge: np.ndarray
    children: list["_Node"]
    member: int
    most_remaining: int
    least_size: int


class PrefixTree:
    """A compressed trie in which sets with a common token prefix share a path."""

    def __init__(self, sets: Sequence[OrderedSet]):
        self._tokens = np.unique(
            np.concatenate([token_set.tokens for token_set in sets])
        )
        paths = [np.searchsorted(self._tokens, token_set.tokens) for token_set in sets]
        order = sorted(
            range(len(sets)),
            key=lambda set_index: paths[set_index].astype(">u4").tobytes(),
        )
        prefix_lengths = np.array(
            [
                _common_prefix_length(paths[first], paths[second])
                for first, second in pairwise(order)
            ]
        )
        lengths, sizes = np.array(
            [(len(paths[set_index]), sets[set_index].size) for set_index in order]
        ).T

        roots: list[_Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            depth = (
                prefix_lengths[low : high - 1].min() if high - low > 1 else lengths[low]
            )
            edge = paths[order[low]][parent_depth:depth]
            siblings.append(
                _Node(
                    edge,
                    [],
                    order[low],
                    lengths[low:high].max() - depth,
                    sizes[low:high].min(),
                )
            )
            if high - low > 1:
                split_points = (
                    low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
                )
                stack += [
                    (siblings[-1].children, *child_range, depth)
                    for child_range in pairwise([low, *split_points, high])
                ]
        self._root = roots[0]

    def similar(
        self, probes: Sequence[OrderedSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for matches with a Jaccard similarity of at least ``percent`` percent."""
        batch_size = max(1, _MAX_CELLS // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            for set_index, matches in self._walk(
                probes[start : start + batch_size], percent
            ):
                yield set_index, start + matches

    def _walk(
        self, probes: Sequence[OrderedSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with all probes at once, computing each edge's overlap once for its entire subtree."""
        tokens = np.concatenate([probe.tokens for probe in probes])
        sizes = np.array([probe.size for probe in probes])
        probe_ids = np.repeat(
            np.arange(len(probes)), [len(probe.tokens) for probe in probes]
        )
        ranks = np.searchsorted(self._tokens, tokens).clip(max=len(self._tokens) - 1)
        in_tree = self._tokens[ranks] == tokens
        probe_ids = probe_ids[in_tree]
        ranks = ranks[in_tree]
        membership = np.zeros((len(self._tokens), len(probes)), bool)
        membership[ranks, probe_ids] = True
        packed_keys = (probe_ids << 32) + ranks
        end_offsets = lengths_to_offsets(np.bincount(probe_ids, minlength=len(probes)))[
            1:
        ]

        stack = [
            (self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64), -1)
        ]
        while stack:
            node, active, overlaps, last_rank = stack.pop()
            if len(node.edge):
                overlaps, last_rank = (
                    overlaps
                    + membership[node.edge].sum(axis=0, dtype=np.int32)[active],
                    node.edge[-1],
                )
            max_overlaps = overlaps
            if node.most_remaining:
                remaining = end_offsets[active] - np.searchsorted(
                    packed_keys, (active << 32) + last_rank, "right"
                )
                max_overlaps = overlaps + np.minimum(remaining, node.most_remaining)
            can_match = (100 + percent) * max_overlaps >= percent * (
                sizes[active] + node.least_size
            )
            active, overlaps = active[can_match], overlaps[can_match]
            if len(active) and node.children:
                stack += [
                    (child, active, overlaps, last_rank) for child in node.children
                ]
            elif len(active):
                yield node.member, active


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
