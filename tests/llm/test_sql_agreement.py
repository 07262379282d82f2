"""Check that reports with a SQL equivalent return the same schema and rows as DuckDB."""

import duckdb
import pytest

from cartlake.llm import queries, sql
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    read_sample_texts,
    write_corpus,
)


@pytest.mark.parametrize("report", ["near_copy_groups", "repeated_passages"])
def test_report_matches_duckdb(spark, sample_dir, tmp_path, report):
    corpus_dir = write_corpus(
        tmp_path,
        read_sample_texts(sample_dir)
        | assign_doc_ids(2 * [*EDGE_CASE_TEXTS, "é😀" * 20]),
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(getattr(sql, report.upper())).to_arrow_table()
    actual = getattr(queries, report)(spark, corpus_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
