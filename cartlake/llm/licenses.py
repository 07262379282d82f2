"""License detection using a single suffix automaton built from all templates.

Texts are streamed through the automaton to find every long run of words they share with a template. Matches that occur
in the same order in both are chained, so detection tolerates changed names, inserted words and comment markers.
The cost per word is independent of the number of templates, and no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm.blocks import split_into_blocks, split_into_words
from cartlake.llm.corpus import select_id_and_text
from cartlake.llm.license_texts import TEMPLATES, LicenseTemplate
from cartlake.llm.suffix_automaton import SuffixAutomaton

# Templates with fewer words than this must match exactly: any single word of a short notice may identify the license.
SHORT_TEMPLATE_WORDS = 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "coverage": pa.float64(),
        "phrase": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "score": pa.float64(),
    }
)


class _MatchChain(NamedTuple):
    """Chained matches spanning words ``start`` to ``end`` of a text and covering ``n_covered`` words of a template."""

    n_covered: int
    start: int
    end: int
    template: int
    template_end: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words, offsets = split_into_words(
            pa.array([template.text for template in templates], pa.string()),
            _SEPARATORS,
        )
        self._sizes = np.diff(offsets).tolist()
        if not templates or not all(self._sizes):
            raise ValueError("there must be templates, and each must have a word")
        encoded_words = words.dictionary_encode()
        patterns = [
            pattern.tolist()
            for pattern in np.split(encoded_words.indices.to_numpy(), offsets[1:-1])
        ]
        self._vocabulary = encoded_words.dictionary
        self._automaton = SuffixAutomaton(patterns, min_match)
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            words, offsets = split_into_words(block["text"], _SEPARATORS)
            # Insert an out-of-vocabulary token after each text so matches cannot cross document boundaries.
            tokens = np.insert(
                pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy(),
                offsets[1:],
                -1,
            )
            starts = offsets + np.arange(len(offsets))
            matches = self._automaton.matches(tokens)
            rows = np.searchsorted(starts, matches.end) - 1
            match_records = np.column_stack(
                [rows, *matches._replace(end=matches.end - starts[rows])]
            ).tolist()

            spans = [()] * len(block)
            scores = np.zeros(len(block))
            for row, doc_matches in groupby(match_records, lambda match: match[0]):
                chains = self._chains(match[1:] for match in doc_matches)
                spans[row], scores[row] = self._spans(chains), max(
                    map(self._coverage, chains)
                )
            yield pa.record_batch(
                [block["doc_id"], np.diff(offsets), spans, scores],
                schema=_RESULT_SCHEMA,
            )

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.n_covered / self._sizes[chain.template]

    def _covers_enough(self, chain: _MatchChain) -> bool:
        template_size = self._sizes[chain.template]
        if (
            self._templates[chain.template].phrase
            or template_size < SHORT_TEMPLATE_WORDS
        ):
            return chain.n_covered == chain.end - chain.start == template_size
        return self._coverage(chain) >= self._min_coverage

    def _chains(self, matches: Iterable[Sequence[int]]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match, breaking ties by shortest span."""
        chains = defaultdict(list)
        for end, length, template, template_end in matches:
            best = (length, end - length)
            for prev_chain in reversed(chains[template]):
                if prev_chain.end < end - length - self._max_gap:
                    break
                gain = min(
                    length, end - prev_chain.end, template_end - prev_chain.template_end
                )
                if gain > 0:
                    best = max(best, (prev_chain.n_covered + gain, prev_chain.start))
            chains[template].append(_MatchChain(*best, end, template, template_end))
        return [
            chain for template_chains in chains.values() for chain in template_chains
        ]

    def _spans(self, chains: list[_MatchChain]) -> list[tuple]:
        """Return spans for all phrase matches and for other chains with sufficient coverage.

        Overlaps between non-phrase chains are resolved by the highest product of covered words and coverage.
        """
        spans, used_positions = [], set()
        for chain in sorted(
            chains,
            key=lambda c: (-c.n_covered * self._coverage(c), c.template, c.start),
        ):
            template = self._templates[chain.template]
            coverage = self._coverage(chain)
            positions = range(0) if template.phrase else range(chain.start, chain.end)
            if self._covers_enough(chain) and used_positions.isdisjoint(positions):
                used_positions.update(positions)
                spans.append(
                    (chain.start, chain.end, template.label, coverage, template.phrase)
                )
        return sorted(spans)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``spans`` and ``score`` for each row.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Matches of at least
    ``min_match`` words are chained across gaps of up to ``max_gap`` words. Each span has a ``start`` and exclusive
    ``end`` (zero-based word offsets), a ``label``, its template ``coverage`` and a ``phrase`` flag. Ties are broken by
    template order. ``score`` is the highest coverage of any template, even if below ``min_coverage``, or 0 if nothing
    matches.

    Null or empty texts have no words, and long texts are not truncated. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input returns no rows.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    return select_id_and_text(docs).mapInArrow(
        scanner.scan, from_arrow_schema(_RESULT_SCHEMA)
    )
