"""A generalized suffix automaton (Blumer et al., 1987) over token ids, for matching many texts at once."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cartlake.llm.blocks import lengths_to_offsets, concat_ranges


class Matches(NamedTuple):
    """Maximal exact matches of ``length`` tokens, sorted by their exclusive ``end`` offset in the input tokens."""

    end: np.ndarray
    length: np.ndarray
    pattern: np.ndarray
    pattern_end: np.ndarray


class _PatternPosition(NamedTuple):
    """An end offset in a pattern, the next token (-2 at the end of the pattern), and the minimum match length."""

    pattern: int
    end: int
    following: int
    n_needed: int


class SuffixAutomaton:
    """Recognizes all substrings of the patterns. Reports matches of at least ``min_match`` tokens or a whole pattern."""

    def __init__(self, patterns: Sequence[Sequence[int]], min_match: int):
        builder = _AutomatonBuilder()
        for pattern in patterns:
            builder.add(pattern)
        transitions = [
            ((state << 32) + token, target)
            for state, edges in enumerate(builder.moves)
            for token, target in edges.items()
        ]
        self._move_keys, self._move_targets = np.array(sorted(transitions)).T.copy()
        self._links = np.array(builder.links)
        self._lengths = np.array(builder.lengths)

        positions_by_state = builder.places(patterns, min_match)
        self._place_offsets = lengths_to_offsets(
            [len(positions) for positions in positions_by_state]
        )
        self._places = np.array(
            [
                (*pos, n_shared)
                for positions in positions_by_state
                for pos, n_shared in positions.items()
            ]
        )
        self._least_needed = np.array(
            [
                min((pos.n_needed for pos in positions), default=np.inf)
                for positions in positions_by_state
            ]
        )

    def matching_statistics(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest pattern substring ending at each position.

        Token -1 never matches. A match cannot cross a bigram that occurs in no pattern, so the input is split at those
        points into independent segments, which are advanced through the automaton together in vectorized steps.
        """
        states = np.zeros(len(tokens), np.int64)
        valid_indices = np.flatnonzero(tokens >= 0)
        states[valid_indices] = self._move(
            states[valid_indices], tokens[valid_indices]
        ).clip(min=0)
        lengths = (states > 0).astype(np.int64)
        extends_match = np.zeros(len(tokens) + 1, bool)
        bigram_ends = np.flatnonzero(lengths[1:] & lengths[:-1]) + 1
        extends_match[bigram_ends] = (
            self._move(states[bigram_ends - 1], tokens[bigram_ends]) >= 0
        )

        cursors = np.flatnonzero(extends_match[1:] & ~extends_match[:-1]) + 1
        while len(cursors):
            state = states[cursors - 1]
            length = lengths[cursors - 1]
            next_state = self._move(state, tokens[cursors])
            while len(mismatches := np.flatnonzero(next_state < 0)):
                state[mismatches] = self._links[state[mismatches]]
                length[mismatches] = self._lengths[state[mismatches]]
                next_state[mismatches] = self._move(
                    state[mismatches], tokens[cursors[mismatches]]
                )
            states[cursors], lengths[cursors] = next_state, length + 1
            cursors = cursors[extends_match[cursors + 1]] + 1
        return states, lengths

    def matches(self, tokens: np.ndarray) -> Matches:
        states, lengths = self.matching_statistics(tokens)
        ends = np.flatnonzero(lengths >= self._least_needed[states])
        n_positions = np.diff(self._place_offsets)[states[ends]]
        positions = self._places[
            concat_ranges(self._place_offsets[states[ends]], n_positions)
        ]
        pattern, pattern_end, next_token, min_length, n_shared = positions.T
        ends = np.repeat(ends, n_positions)
        length = np.minimum(lengths[ends], n_shared)
        is_maximal = (length >= min_length) & (
            np.append(tokens, -1)[ends + 1] != next_token
        )
        return Matches(
            *(column[is_maximal] for column in (ends + 1, length, pattern, pattern_end))
        )

    def _move(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or -1 if there is no transition."""
        keys = (states << 32) + tokens
        indices = np.searchsorted(self._move_keys, keys).clip(
            max=len(self._move_keys) - 1
        )
        return np.where(
            self._move_keys[indices] == keys, self._move_targets[indices], -1
        )


class _AutomatonBuilder:
    """Builds the automaton online, tracking each state's transitions, suffix link and longest substring length."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def suffixes(self, state: int) -> Iterator[int]:
        while state >= 0:
            yield state
            state = self.links[state]

    def add(self, pattern: Sequence[int]) -> None:
        last_state = 0
        for token in pattern:
            if token in self.moves[last_state]:
                last_state = self._exact_target(last_state, token)
                continue
            new_state = self._state({}, 0, self.lengths[last_state] + 1)
            for suffix in self.suffixes(last_state):
                if token in self.moves[suffix]:
                    self.links[new_state] = self._exact_target(suffix, token)
                    break
                self.moves[suffix][token] = new_state
            last_state = new_state

    def places(
        self, patterns: Sequence[Sequence[int]], min_match: int
    ) -> list[dict[_PatternPosition, int]]:
        """For each state, map the pattern positions that share a long enough suffix with it to that suffix's length."""
        end_positions = defaultdict(list)
        for pattern_index, pattern in enumerate(patterns):
            state, min_length = 0, min(min_match, len(pattern))
            for end, (token, next_token) in enumerate(
                pairwise([*pattern, -2]), start=1
            ):
                state = self.moves[state][token]
                for suffix in self.suffixes(state):
                    if self.lengths[suffix] >= min_length:
                        end_positions[suffix].append(
                            _PatternPosition(pattern_index, end, next_token, min_length)
                        )
        suffix_chains = (
            reversed(list(self.suffixes(state))) for state in range(len(self.moves))
        )
        return [
            {
                pos: self.lengths[suffix]
                for suffix in chain
                for pos in end_positions[suffix]
            }
            for chain in suffix_chains
        ]

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        for suffix in self.suffixes(state):
            if self.moves[suffix][token] != target:
                break
            self.moves[suffix][token] = clone
        self.links[target] = clone
        return clone

    def _state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
