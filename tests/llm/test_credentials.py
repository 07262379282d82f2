"""Tests for secret scanning. All credentials are fake."""

import re

from cartlake.llm.credentials import scan_secrets
from cartlake.llm.queries import secret_scan
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_concatenations,
    assign_doc_ids,
    read_sample_texts,
    write_corpus,
)
from tests.llm.test_pii import assert_spans_match_reference

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (
        ASSIGNMENT_PATTERN,
        lambda value: len(re.match(ASSIGNMENT_PATTERN, value)[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda value: len(value) >= 20),
    "hex": ("[0-9a-f]+", lambda value: len(value) >= 24),
}
COPIED = "q8Zr2LmX0vTn5bYw"
OWN = "Hc7pK1dS9eRu4gAj"


def collect_verdicts(spark, rows, **options) -> dict[int, list[tuple]]:
    return {
        doc_id: [
            (span["kind"], span["n_repositories"], span["n_owners"], span["verdict"])
            for span in row["spans"]
        ]
        for doc_id, row in collect_by_id(
            scan_secrets(make_documents_df(spark, rows), **options)
        ).items()
    }


def test_rule_based_spans_match_reference(spark, sample_dir, tmp_path):
    fragments = [
        "ToKen",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCD1234",
        " ",
        "😀",
    ]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        "f" * 300_000,
        "é token=abcdef " * 5000,
        *random_concatenations(fragments, 1500, 20),
    ]
    texts = read_sample_texts(sample_dir) | assign_doc_ids(synthetic_texts)
    assert_spans_match_reference(
        collect_by_id(secret_scan(spark, write_corpus(tmp_path, texts))),
        texts,
        REFERENCE_RULES,
    )


def test_example_verdict_depends_on_owner_count_not_repository_count(spark):
    multi_owner_rows = [
        (0, f"token = '{COPIED}'", "ann"),
        (1, f"SECRET:{COPIED}", "bo"),
        (2, f"passwd={COPIED}", None),
    ]
    single_owner_rows = [
        (doc_id, f"token={OWN} and token={OWN}", "cy") for doc_id in range(10, 60)
    ]
    verdicts = collect_verdicts(
        spark,
        [
            *multi_owner_rows,
            *single_owner_rows,
            (3, "password=aaaaaaaa", "di"),
            (4, "api_key=your_key_goes_here", "di"),
        ],
    )
    assert verdicts[0] == verdicts[1] == verdicts[2] == [("assign", 3, 3, "example")]
    assert verdicts[10] == [("assign", 50, 1, "live")] * 2
    assert (verdicts[3], verdicts[4]) == (
        [("assign", 1, 1, "weak")],
        [("assign", 1, 1, "example")],
    )


def test_extended_formats_are_reported_only_when_live(spark):
    multi_owner_rows = [
        (doc_id, f"use ghp_{COPIED * 2}", f"owner{doc_id}") for doc_id in range(3)
    ]
    verdicts = collect_verdicts(
        spark,
        [
            *multi_owner_rows,
            (5, f"use ghp_{OWN * 2} at https://me:{OWN}@example.com", "ann"),
        ],
    )
    assert verdicts[0] == [] and verdicts[5] == [
        ("service_token", 1, 1, "live"),
        ("url_password", 1, 1, "live"),
    ]


def test_repository_column_is_configurable(spark):
    rows = [(doc_id, f"token={OWN}", "ann") for doc_id in range(4)]
    assert collect_verdicts(spark, rows, repository="count")[0] == [
        ("assign", 1, 1, "live")
    ]
