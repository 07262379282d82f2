"""Contract tests for all operators: empty tables, null and duplicate IDs, and physical plan shape."""

from collections import Counter

import pytest

from cartlake.llm import (
    credentials,
    jaccard,
    licenses,
    packing,
    pieces,
    pii,
    quality,
    repeats,
    simhash,
)
from cartlake.llm.corpus import split_by_ids, get_tokenizer_path
from cartlake.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE
from tests.llm.documents import make_documents_df, random_text

ROW_WISE_OPERATORS = {
    "quality": quality.assess,
    "personal data": pii.find_pii,
    "licenses": licenses.scan_licenses,
    "pieces": lambda docs_df: pieces.encode_pieces(
        docs_df, get_tokenizer_path(PIECE_MODEL_FILE), verify=True
    ),
}
ID_KEYED_OPERATORS = {
    "secrets": credentials.scan_secrets,
    "fingerprints": simhash.fingerprints,
    "packing": lambda docs_df: packing.pack_documents(
        docs_df, get_tokenizer_path(BYTE_BPE_FILE)
    ).drop("sequence_id", "offset"),
    "jaccard": jaccard.similar_documents,
    "repeats": repeats.find_repeats,
}
OPERATORS = ROW_WISE_OPERATORS | ID_KEYED_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_returns_no_rows(spark, name):
    assert OPERATORS[name](make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_null_and_empty_texts_return_one_row_per_document(spark, name):
    assert sorted(
        row["doc_id"]
        for row in OPERATORS[name](
            make_documents_df(spark, [(1, None), (2, "")], 1)
        ).collect()
    ) == [1, 2]


@pytest.mark.parametrize("name", ID_KEYED_OPERATORS)
def test_deduplicates_by_id_keeping_max_text(spark, name):
    # The token is fake.
    text = f"token=abcdef12 {random_text(60, 1)}"
    clean_rows = [(1, text), (2, text)]
    dirty_rows = [*clean_rows, (1, text), (2, "a lesser text"), (2, None), (None, text)]
    actual, expected = (
        Counter(
            map(
                str,
                ID_KEYED_OPERATORS[name](make_documents_df(spark, rows, 1)).collect(),
            )
        )
        for rows in (dirty_rows, clean_rows)
    )
    assert actual == expected


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_do_not_shuffle(spark, sample_dir, name, capsys):
    ROW_WISE_OPERATORS[name](
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
    assert ("Arrow" in plan or "Python" in plan) == (name in ("licenses", "pieces"))


def test_bitmap_split_has_no_false_negatives_and_preserves_all_rows(spark):
    target_ids = [-(2**63), -1, 0, 63, 2**40, 2**63 - 1]
    docs_df = make_documents_df(
        spark, ((doc_id, "") for doc_id in {*target_ids, *range(100)})
    )
    split_dfs = split_by_ids(
        docs_df, make_documents_df(spark, ((doc_id, "") for doc_id in target_ids))
    )
    candidate_ids, other_ids = (
        [row["doc_id"] for row in df.collect()] for df in split_dfs
    )
    assert set(target_ids) <= set(candidate_ids) and len(candidate_ids) < 10
    assert sorted(candidate_ids + other_ids) == sorted({*target_ids, *range(100)})
