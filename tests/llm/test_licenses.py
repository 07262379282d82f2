import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.license_texts import NOTICES, PHRASES, LICENSE_TEXTS, LicenseTemplate
from cartlake.llm.licenses import scan_licenses
from cartlake.llm.queries import license_labels
from cartlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_concatenations,
    assign_doc_ids,
    random_text,
    read_sample_texts,
    write_corpus,
)


def reference_phrase_stats(text: str | None) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.text.split(), phrase.label) for phrase in PHRASES]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase_words, label in phrases
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def collect_license_spans(spark, texts, **options) -> list[list[dict]]:
    results = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    )
    return [
        [span for span in results[doc_id]["spans"] if not span["phrase"]]
        for doc_id in range(len(results))
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=9), min_size=1, max_size=4
    ),
    st.lists(st.integers(-1, 3), max_size=30),
)
def test_automaton_finds_every_maximal_match(patterns, tokens):
    max_lengths, expected = [0] * len(tokens), []
    for pattern_index, pattern in enumerate(patterns):
        lengths = {}
        for end, token in enumerate(tokens, 1):
            for pattern_end in (
                position
                for position, pattern_token in enumerate(pattern, 1)
                if pattern_token == token
            ):
                lengths[end, pattern_end] = (
                    lengths.get((end - 1, pattern_end - 1), 0) + 1
                )
        for (end, pattern_end), length in lengths.items():
            max_lengths[end - 1] = max(max_lengths[end - 1], length)
            if (
                length >= min(3, len(pattern))
                and (end + 1, pattern_end + 1) not in lengths
            ):
                expected.append((end, length, pattern_index, pattern_end))
    automaton = SuffixAutomaton(patterns, 3)
    stream = np.array(tokens, np.int32)
    assert automaton.matching_statistics(stream)[1].tolist() == max_lengths
    assert sorted(zip(*automaton.matches(stream))) == sorted(expected)


def test_phrase_stats_match_reference(spark, sample_dir, tmp_path):
    fragments = [
        "CC-",
        "by ",
        "By_",
        "all rights ",
        "reserved.",
        "General\nPublic ",
        "license ",
        "é",
        "\x00",
    ]
    fragments += ["under ", "4.0 "]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        random_text(100_000, 1) + " cc by",
        "cc by " * 5000,
        *random_concatenations(fragments, 1000, 15),
    ]
    texts = read_sample_texts(sample_dir) | assign_doc_ids(synthetic_texts)
    results = collect_by_id(license_labels(spark, write_corpus(tmp_path, texts)))
    for row in results.values():
        labels = row.pop("labels")
        score = row.pop("score")
        assert {*row["base_labels"].split(",")} <= {
            "",
            *labels.split(","),
        } and 0 <= score <= 1
    assert results == {
        doc_id: reference_phrase_stats(text) for doc_id, text in texts.items()
    }


def test_distinguishes_similar_license_templates(spark):
    templates = NOTICES + LICENSE_TEXTS
    spans_by_doc = collect_license_spans(
        spark,
        [
            f"{random_text(10, 1)} {template.text} {random_text(10, 2)}"
            for template in templates
        ],
    )
    assert [
        [(span["label"], span["start"], span["coverage"]) for span in doc_spans]
        for doc_spans in spans_by_doc
    ] == [[(template.label, 10, 1.0)] for template in templates]


def test_matches_are_chained_in_order_across_small_gaps(spark):
    template_words = random_text(60, 1).split()
    first_half = " ".join(template_words[:30])
    second_half = " ".join(template_words[30:])
    texts = [
        f"{first_half} {random_text(5, 2)}\n * {second_half}",
        " ".join([*template_words[:20], "changed", *template_words[23:]]),
        f"{first_half} {random_text(50, 2)} {second_half}",
        f"{second_half} {first_half}",
        f"{first_half} {second_half} {first_half} {second_half}",
    ]
    spans_by_doc = collect_license_spans(
        spark, texts, templates=[LicenseTemplate("own", " ".join(template_words))]
    )
    spans = [
        [(span["start"], span["end"], span["coverage"]) for span in doc_spans]
        for doc_spans in spans_by_doc
    ]
    assert spans == [
        [(0, 65, 1.0)],
        [(0, 58, 0.95)],
        [],
        [],
        [(0, 60, 1.0), (60, 120, 1.0)],
    ]


def test_null_and_duplicate_ids_pass_through(spark):
    scanned_df = scan_licenses(
        make_documents_df(spark, [(None, "cc by"), (1, "a"), (1, "a")])
    ).select("doc_id", "n_words", "score")
    assert scanned_df.orderBy("doc_id").collect() == [
        (None, 2, 1.0),
        (1, 1, 0.0),
        (1, 1, 0.0),
    ]
