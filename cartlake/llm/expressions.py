"""Column expressions over the words and spans of a single text. They run in the JVM and need no shuffle."""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

CONTEXT_CHARS = 32


class SpanDetector(NamedTuple):
    """A regex-based detector for candidate spans of one kind.

    Matches that fail ``valid`` are dropped without a retry. ``hint`` is a cheaper prefilter regex that must match
    every text that ``pattern`` matches; texts that fail it are skipped.
    """

    kind: str
    pattern: str
    hint: str | None = None
    valid: Callable[[Column], Column] | None = None


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it for every element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array, by default its cumulative sum.

    Uses stride doubling (Hillis-Steele), because appending to an accumulator would take quadratic time.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(combine(totals[i - stride], x)),
        )

    def scan(arr: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step)

    return let(values, scan)


def find_spans(text: Column, detectors: Sequence[SpanDetector]) -> Column:
    """Find the leftmost non-overlapping matches of each detector, ordered by start and then by detector.

    Each span has ``start`` and ``end`` (0-based code points, end exclusive), the detector's index (``finder``) and
    ``kind``, the matched ``value``, and ``before`` and ``after`` context that stops at that detector's adjacent matches.
    """
    return sort_array(
        concat(
            *(
                _find_matches(text, detector, index)
                for index, detector in enumerate(detectors)
            )
        )
    )


def _find_matches(text: Column, detector: SpanDetector, detector_index: int) -> Column:
    def build_spans(values: Column, gaps: Column) -> Column:
        ends = running(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        spans = transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                lit(detector_index).alias("finder"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )
        return (
            F.filter(spans, lambda span: detector.valid(span["value"]))
            if detector.valid
            else spans
        )

    def spans_or_empty(values: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: build_spans(values, gaps)
        )
        return when(size(values) > 0, spans).otherwise(array())

    matches = regexp_extract_all(text, lit(detector.pattern), 0)
    return let(
        when(text.rlike(detector.hint), matches) if detector.hint else matches,
        spans_or_empty,
    )


def transform_with_prior_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(span, prior_max_end)`` to each span, passing the maximum end offset of the preceding spans."""
    max_ends = running(concat(array(lit(0)), spans["end"]), greatest)
    return zip_with(spans, F.slice(max_ends, 1, size(spans)), func)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Spans must be sorted by start; overlapping spans share a mask."""

    def apply_masks(utf32: Column) -> Column:
        # UTF-32 is fixed-width, so a slice costs only its own length. Decoding consumes the byte-order mark.
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(b"\0\0\xfe\xff"), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def render_segment(span: Column, prior_max_end: Column) -> Column:
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prior_max_end,
                concat(slice_text(prior_max_end, span["start"]), mask),
            )

        suffix = slice_text(array_max(spans["end"]), length(text))
        return concat(
            array_join(transform_with_prior_max_end(spans, render_segment), ""), suffix
        )

    return when(size(spans) > 0, let(encode(text, "UTF-32"), apply_masks)).otherwise(
        text
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, predicate)).cast("long")
