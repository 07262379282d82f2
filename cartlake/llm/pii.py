"""Finding and redacting personal data by boosting over candidates.

Loose patterns propose spans, which may overlap. Boosted trees score each span by its format and the words around
it, and a threshold per kind, calibrated on held-out examples, selects the redactions. Spans of the four ``CERTAIN``
kinds are always selected. Everything is one Spark SQL expression per document, so nothing is shuffled.
"""

from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    conv,
    exists,
    explode,
    forall,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.boosting import BoostedTrees, fit_trees
from cartlake.llm.corpus import text_or_empty, with_text
from cartlake.llm.expressions import (
    SpanDetector,
    find_spans,
    let,
    mask_spans,
    transform_with_prior_max_end,
)
from cartlake.llm.pii_examples import generate_labeled_sentences
from cartlake.operators.constants import literal_to_dataframe, to_array_literal

MAX_TRAINING_CANDIDATES = 50_000
_DEFAULT_SENTENCES = 6000


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9A-Za-z]"), 0)


def _passes_luhn(value: Column) -> Column:
    digits = _extract_alphanumerics(reverse(_extract_digits(value))).cast("array<long>")
    terms = transform(
        digits,
        lambda digit, i: when((i % 2 == 0) | (digit == 9), digit).otherwise(
            2 * digit % 9
        ),
    )
    return (
        aggregate(terms, lit(0).cast("long"), lambda total, term: total + term) % 10
        == 0
    )


def _passes_iban_check(value: Column) -> Column:
    rotated = _extract_alphanumerics(concat(substr(value, lit(5)), left(value, lit(4))))
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda remainder, n: (remainder * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
CERTAIN = (
    SpanDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    SpanDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _has_valid_octets,
    ),
    SpanDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        valid=lambda value: length(_extract_digits(value)).between(12, 19)
        & _passes_luhn(value),
    ),
    SpanDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)

_AT = r"\x20?[\[(]at[\])]\x20?"
_DOT = r"(?:\x20?[\[(]dot[\])]\x20?|\.)"
_STREET_SUFFIX = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Court|Boulevard|Blvd)\b"

CANDIDATE_DETECTORS = (
    SpanDetector(
        "national_id",
        r"(?<![0-9])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9])",
        r"[0-9][\x20-][0-9]{4}",
    ),
    SpanDetector(
        "local_phone",
        r"(?<![0-9])(?:(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}"
        r"|0[0-9](?:[\x20.][0-9]{2}){4}|0[0-9]{2,4}[\x20/-][0-9]{6,8})(?![0-9])",
        r"[0-9][\x20./-][0-9]{2}",
    ),
    SpanDetector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?\b",
        "[A-Z]{2}[0-9]{2}",
    ),
    SpanDetector(
        "account",
        r"[0-9]{8,}+|[0-9]{2,6}+(?:[\x20-][0-9]{1,6}+(?![0-9])){2,5}",
        "[0-9]{2}",
    ),
    SpanDetector(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "[0-9]{4}",
    ),
    SpanDetector(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){1,6}:\p{XDigit}{1,4}(?![\w:])",
        r":\p{XDigit}",
    ),
    SpanDetector(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        r"[\[(]at[\])]",
    ),
    SpanDetector(
        "address",
        rf"\b[0-9]{{1,5}}(?:\x20\p{{Lu}}\p{{L}}++){{1,3}}\x20{_STREET_SUFFIX}",
        r"[0-9]\x20\p{Lu}",
    ),
)

_DETECTORS = CERTAIN + CANDIDATE_DETECTORS

# Every detector match contains at least one of these characters.
_PREFILTER_PATTERN = r"[0-9@:(\[]"

# Keywords, in four languages, that precede a value and indicate PII, a birth date, or non-PII, respectively.
_CONTEXT_KEYWORDS = (
    "card|visa|account|iban|konto|carte|compte|tarjeta|cuenta|passport|ssn|social security|taxpayer|call|phone|tel"
    "|mobile|fax|téléphone|telefon|teléfono|mail|contact|write to|lives|address|home",
    "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "order|tracking|isbn|serial|invoice|timestamp|part|sku|ticket|total|model|version|released|updated|build|time"
    "|duration|bestellung|commande|pedido",
)
_UNITS = r"(?i)^\x20?(?:[%€$](?![%€$])|(?:bytes|[kmg]b|km|kg|ms|usd|eur)\b)"


class PiiModel(NamedTuple):
    """Boosted trees and, for each detector, the minimum probability required to select a span."""

    trees: BoostedTrees
    thresholds: list[float]


_default_models: WeakKeyDictionary[SparkSession, PiiModel] = WeakKeyDictionary()


def fit_model(
    labeled_df: DataFrame,
    precision: float = 0.97,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> PiiModel:
    """Train a model on rows with ``text`` and ground-truth ``spans`` (structs of ``kind``, ``start`` and ``end``).

    At most ``max_candidates`` candidate spans are sampled by hash and collected. Two thirds are used to fit the trees.
    The rest calibrate the probabilities and set each kind's threshold to the lowest value that reaches ``precision``.
    """
    span = col("span")
    candidates_df = labeled_df.select(
        "text", "spans", explode(_find_candidate_spans(text_or_empty())).alias("span")
    )
    fields = ("kind", "start", "end")
    is_positive = exists(
        "spans",
        lambda true_span: least(*(true_span[name] == span[name] for name in fields)),
    )
    examples_df = candidates_df.filter(span["finder"] >= len(CERTAIN)).select(
        xxhash64("text").alias("draw"),
        span["finder"],
        _extract_features(span),
        coalesce(is_positive, lit(False)),
    )
    rows = (
        examples_df.toDF("draw", "finder", "features", "label")
        .orderBy("draw", "finder")
        .take(max_candidates)
    )
    if len({row["label"] for row in rows}) < 2:
        raise ValueError("the labeled texts must give both true and false candidates")
    text_hashes, detector_ids, features, labels = map(np.array, zip(*rows))
    held_out = text_hashes % 3 == 0
    trees = fit_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    scores = trees.predict(features)
    detector_masks = [
        held_out & (detector_ids == detector_id)
        for detector_id in range(len(CERTAIN), len(_DETECTORS))
    ]
    return PiiModel(
        trees,
        [0.0] * len(CERTAIN)
        + [
            _find_threshold(scores[mask], labels[mask], precision)
            for mask in detector_masks
        ],
    )


def get_default_model(spark: SparkSession) -> PiiModel:
    """Return the model trained on the built-in labeled sentences, fitting it once per session."""
    if spark not in _default_models:
        schema = "text string, spans array<struct<kind string, start int, end int>>"
        sentences = to_array_literal(
            generate_labeled_sentences(_DEFAULT_SENTENCES), schema
        )
        _default_models[spark] = fit_model(literal_to_dataframe(spark, sentences))
    return _default_models[spark]


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """For every row its ``doc_id`` and the ``spans`` of its personal data, ordered by start and then by finder.

    A span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), whether it is ``certain``, and its
    ``probability``. A proposed span that lies within another selected one is left out. A null or empty text has no
    spans, and texts of any length are searched whole. Rows are handled one by one, so null and repeated ids pass
    through. Other columns are ignored, and an empty table gives no rows.
    """
    return docs.select(
        "doc_id",
        _select_spans(
            text_or_empty(), model or get_default_model(docs.sparkSession)
        ).alias("spans"),
    )


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace the spans detected by ``find_pii`` with ``[KIND]``. Null texts and other columns are unchanged."""
    spans = _select_spans(
        text_or_empty(), model or get_default_model(docs.sparkSession)
    )
    return with_text(
        docs, let(spans, lambda pii_spans: mask_spans(col("text"), pii_spans))
    )


def _find_candidate_spans(text: Column) -> Column:
    return when(text.rlike(_PREFILTER_PATTERN), find_spans(text, _DETECTORS)).otherwise(
        array()
    )


def _extract_features(span: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]
    format_features = [
        *(span["kind"] == detector.kind for detector in CANDIDATE_DETECTORS),
        length(value),
        length(_extract_digits(value)),
        *(
            regexp_count(value, lit(pattern))
            for pattern in (r"\x20", "[.-]", ":", "[A-Za-z]")
        ),
        value.rlike("^[0(]"),
        value.rlike("(?:Drive|Court)$"),
        (span["kind"] == "account") & _passes_luhn(value),
        (span["kind"] == "iban") & _passes_iban_check(value),
    ]
    context_features = [
        *(before.rlike(rf"(?iu)\b(?:{keywords})\b") for keywords in _CONTEXT_KEYWORDS),
        before.rlike(r"(?:[\w/=]|[0-9][.,-])\z"),
        after.rlike(r"^(?:[\w/]|[.,-][0-9])"),
        after.rlike(_UNITS),
    ]
    return array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _find_threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold in [0.5, 1] that reaches the target ``precision``, or 1 if none does."""
    thresholds = np.linspace(0.5, 1, 51)
    return float(
        next(
            (
                cutoff
                for cutoff in thresholds
                if labels[scores >= cutoff].sum()
                >= precision * (scores >= cutoff).sum()
            ),
            1,
        )
    )


def _select_spans(text: Column, model: PiiModel) -> Column:
    def score_span(span: Column) -> Column:
        is_high_confidence = span["finder"] < len(CERTAIN)
        probability = when(is_high_confidence, 1.0).otherwise(
            let(_extract_features(span), model.trees.probability)
        )
        fields = (span[name].alias(name) for name in ("finder", "end", "kind"))
        # This field order makes a span sort after every span that contains it.
        return struct(
            span["start"].alias("start"),
            -span["end"],
            *fields,
            probability.alias("probability"),
        )

    def null_if_contained(span: Column, prior_max_end: Column) -> Column:
        is_high_confidence = span["finder"] < len(CERTAIN)
        fields = (
            span[name].alias(name)
            for name in ("start", "finder", "end", "kind", "probability")
        )
        return when(
            is_high_confidence | (span["end"] > prior_max_end),
            struct(*fields, is_high_confidence.alias("certain")),
        )

    thresholds = lit(model.thresholds)
    scored_spans = transform(_find_candidate_spans(text), score_span)
    selected_spans = F.filter(
        scored_spans, lambda span: span["probability"] >= thresholds[span["finder"]]
    )
    outermost_spans = let(
        sort_array(selected_spans),
        lambda spans: transform_with_prior_max_end(spans, null_if_contained),
    )
    return transform(
        sort_array(array_compact(outermost_spans)),
        lambda span: span.dropFields("finder"),
    )
