"""All personal data in these tests is made up."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartlake.llm import pii
from cartlake.llm.boosting import fit_trees
from cartlake.llm.pii_examples import generate_labeled_sentences
from cartlake.llm.queries import personal_data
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


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None, rules: dict) -> list[str]:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for _, _, span in matches]


def assert_spans_match_reference(
    reports: dict[int, dict], texts: dict[int, str | None], rules: dict
) -> None:
    assert reports.keys() == texts.keys()
    for doc_id, report in reports.items():
        expected_spans = reference_spans(texts[doc_id], rules)
        assert [
            span for span in report["spans"].split(",") if span.split(":")[0] in rules
        ] == expected_spans
        assert (
            report["base_sha256"]
            == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            report[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in rules
        )


def test_rule_based_spans_match_reference(spark, sample_dir, tmp_path):
    fragments = [
        "a",
        "@",
        ".",
        "_",
        "b.c",
        "+1",
        " ",
        "-",
        "(",
        "25",
        "256",
        "007.",
        "4111111111111111",
        "😀",
        "1.2.3.4",
    ]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "99999999999.1.1.1 1.1.1.0000000000001",
        *random_concatenations(fragments, 1500, 25),
    ]
    texts = read_sample_texts(sample_dir) | assign_doc_ids(synthetic_texts)
    assert_spans_match_reference(
        collect_by_id(personal_data(spark, write_corpus(tmp_path, texts))),
        texts,
        REFERENCE_RULES,
    )


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    texts = [
        "1 " * 100_000 + "1.1",
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é x@example.com " * 20_000,
    ]
    results = collect_by_id(pii.find_pii(make_documents_df(spark, enumerate(texts))))
    certain_spans = [
        [span for span in results[doc_id]["spans"] if span["certain"]]
        for doc_id in range(4)
    ]
    assert (
        list(map(len, certain_spans)) == [0, 0, 1, 20_000]
        and certain_spans[3][-1]["end"] == len(texts[3]) - 1
    )


def test_precision_and_recall_on_held_out_sentences(spark):
    records = generate_labeled_sentences(1500, seed=99)
    results = collect_by_id(
        pii.find_pii(
            make_documents_df(
                spark,
                ((doc_id, record["text"]) for doc_id, record in enumerate(records)),
            )
        )
    )
    outcomes = [
        (bool(results[doc_id]["spans"]), bool(record["spans"]))
        for doc_id, record in enumerate(records)
        if not any(span["certain"] for span in results[doc_id]["spans"])
    ]
    n_true_positives = outcomes.count((True, True))
    assert n_true_positives >= 0.95 * (n_true_positives + outcomes.count((True, False)))
    assert n_true_positives >= 0.95 * (n_true_positives + outcomes.count((False, True)))


def test_redaction_depends_on_format_and_context(spark):
    cases = {
        "﻿😀 write to jo@example.com﻿ é": "﻿😀 write to [EMAIL]﻿ é",
        "ring +1 (202) 555-0143 or 10.0.0.1": "ring [PHONE] or [IP]",
        "both +1 (202) 555-01 10.0.0.1 overlap": "both [PHONE] overlap",
        "they paid with 1234567812345678 there": "they paid with [ACCOUNT] there",
        "tracking number 1234567812345678 there": None,
        "she was born on 1984-03-12 in town": "she was born on [BIRTH_DATE] in town",
        "it rained on 1984-03-12 in town": None,
        "SSN 000-12-3456, IBAN DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID], IBAN [IBAN]",
        "mail jo [at] example [dot] com now": "mail [SPELLED_EMAIL] now",
        "from 2001:db8::8a2e:370 until": "from [IPV6] until",
        "we met at 10:30:15 under CC BY 4.0": None,
        random_text(200, 1): None,
    }
    redacted = collect_by_id(pii.redact_pii(make_documents_df(spark, enumerate(cases))))
    assert [redacted[doc_id]["text"] for doc_id in range(len(cases))] == [
        expected or original for original, expected in cases.items()
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["spans"] == "spans"
        for row in redacted.values()
    )


def test_redacts_all_long_numbers_in_sample(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    for doc_id, row in collect_by_id(
        pii.redact_pii(make_documents_df(spark, texts.items()))
    ).items():
        assert not re.search(r"\b[0-9]{16}\b|@", row["text"])
        assert row["text"] == texts[doc_id] or re.search("[0-9]{2}", texts[doc_id])


def test_redaction_preserves_null_empty_and_duplicate_rows(spark):
    rows = [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c"), (2, None), (3, "")]
    redacted = (
        pii.redact_pii(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    assert redacted == [
        (None, "[EMAIL]"),
        (1, "[EMAIL]"),
        (1, "[EMAIL]"),
        (2, None),
        (3, ""),
    ]


def test_fit_model_rejects_single_class_labels(spark):
    spans_expr = "array(named_struct('kind', 'account', 'start', 2, 'end', 10))"
    labeled_df = spark.sql(f"SELECT 'a 12345678' AS text, {spans_expr} AS spans")
    with pytest.raises(ValueError, match="both true and false"):
        pii.fit_model(labeled_df)


def test_trees_are_calibrated_and_sql_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (8000, 3)).astype(float)
    true_probabilities = np.where((features[:, 0] > 0) ^ (features[:, 1] > 2), 0.9, 0.2)
    labels = rng.random(len(true_probabilities)) < true_probabilities
    trees = fit_trees(features[:4000], labels[:4000], n_trees=4).calibrated(
        features[4000:], labels[4000:]
    )
    assert np.abs(trees.predict(features) - true_probabilities).mean() < 0.03
    features_df = spark.createDataFrame(
        [(row,) for row in features[:50].tolist()], "features array<double>"
    )
    sql_scores = [
        row[0]
        for row in features_df.select(trees.probability(col("features"))).collect()
    ]
    assert sql_scores == pytest.approx(trees.predict(features[:50]))
