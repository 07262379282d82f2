"""Tests for ingesting uploaded or stored CSV files into typed tables. All files and their defects are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from cartlake.functions.csv_text import NULL_MARKERS
from cartlake.plans.bronze import BronzeLayer, parse_files
from cartlake.plans.raw import land_uploads
from cartlake.quality.column_types import INFERRED_TYPES, infer_types
from cartlake.sinks.scratch import materialize
from cartlake.sinks.table import Table
from cartlake.sources import csv_files, uploads
from cartlake.sources.catalog import (
    CUSTOMERS,
    DECLARED_TYPES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SOURCES,
)
from cartlake.sources.documents import scan_collections
from cartlake.sources.exports import read_table
from cartlake.sources.uploads import get_latest_uploads, read_export_folder
from tests.comparing import assert_same_rows, collect_rows
from tests.plain_csv import (
    NUMBER_PATTERN,
    parse_uploads,
    sql_sum,
    expected_state_totals,
)
from tests.tables import read_export_rows, make_df

UPLOAD_SCHEMA = "upload_id bigint, file_name string, content string"


@pytest.fixture
def files(data_dir):
    return parse_uploads(read_export_rows(data_dir, "csv_uploads"))


@pytest.mark.parametrize("job", ["bronze_full_refresh"])
def test_bronze_contains_all_valid_records(result, files):
    expected = [
        (file.source.name, *map(row.get, DECLARED_TYPES))
        for file in files
        for row in file.loaded
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["bronze_rejected_records"])
def test_quarantine_contains_all_rejected_records(result, files):
    assert_same_rows(result, [row for file in files for row in file.rejected])


@pytest.mark.parametrize("job", ["csv_header_drift"])
def test_header_drift(result, files):
    expected = []
    for file in files:
        missing, extra = set(file.source.columns) - set(file.header), set(
            file.header
        ) - set(file.source.columns)
        column_lists = (",".join(sorted(names)) for names in (missing, extra))
        expected.append(
            (file.name, file.source.name, len(file.header), *column_lists, not missing)
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["medallion_end_to_end"])
def test_end_to_end_pipeline_from_csv_to_gold(result, files):
    expected = [(state, revenue) for state, _, revenue in expected_state_totals(files)]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["medallion_rerun_replaces"])
def test_rerun_fully_overwrites_previous_output(result, data_dir, files):
    earliest_files = parse_uploads(read_export_rows(data_dir, "csv_uploads"), pick=min)
    expected = [(1, *row) for row in expected_state_totals(earliest_files)] + [
        (2, *row) for row in expected_state_totals(files)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", ["stream_bronze_ingest"])
def test_streaming_ingestion_matches_full_load(result, files):
    expected = []
    for file in files:
        amount = sql_sum(
            row.get("price", row.get("payment_value")) for row in file.loaded
        )
        expected.append(
            (
                file.name,
                file.upload_id,
                file.source.name,
                len(file.loaded),
                len(file.rejected),
                amount,
            )
        )
    assert_same_rows(result, expected)


def infer_cell_type(cell: str) -> str:
    if re.fullmatch(r" *[+-]?[0-9]+ *", cell) and -(2**63) <= int(cell) < 2**63:
        return "integer"
    if NUMBER_PATTERN.fullmatch(cell):
        return "decimal"
    return "boolean" if cell.strip(" ").lower() in ("true", "false") else "text"


@pytest.mark.parametrize("job", ["csv_type_inference"])
def test_counts_values_by_inferred_type(result, files):
    records = [(file.source.name, cells) for file in files for cells in file.fitting]
    row_counts = Counter(table for table, _ in records)
    type_counts = Counter(
        (table, name, infer_cell_type(cell))
        for table, cells in records
        for name, cell in cells.items()
        if cell not in NULL_MARKERS
    )
    columns = {(file.source.name, name) for file in files for name in file.header}
    counts_by_column = {
        column: [type_counts[*column, cell_type] for cell_type in INFERRED_TYPES]
        for column in columns
    }
    expected = [
        (*column, row_counts[column[0]] - sum(counts), *counts)
        for column, counts in counts_by_column.items()
    ]
    assert_same_rows(result.drop_columns("inferred_type"), expected)


def test_single_value_widens_inferred_type():
    first_csv = "whole,huge,flag,mixed,blank,partly\n +007 ,9223372036854775808, TRUE,true,,1\n1,2,3,4,5,6,7\n"
    second_csv = "mixed,whole,huge\n1,-9223372036854775808,1\n"
    uploads_df = make_df(
        UPLOAD_SCHEMA,
        [
            (1, "a/orders.csv", first_csv),
            (2, "b/orders.csv", second_csv),
            (3, "products.csv", "unused\n"),
        ],
    )
    assert dict(
        infer_types(get_latest_uploads(uploads_df))
        .select("column_name", "inferred_type")
        .collect()
    ) == {
        "whole": "bigint",
        "huge": "double",
        "flag": "boolean",
        "mixed": "string",
        "blank": "double",
        "partly": "double",
        "unused": "string",
    }


def test_large_file_parsing_matches_small_file_parsing(spark, data_dir):
    latest_df = get_latest_uploads(read_table(spark, data_dir, "csv_uploads"))
    assert_same_rows(
        parse_files(latest_df, large_file_bytes=400), parse_files(latest_df)
    )


def test_landing_keeps_latest_upload_regardless_of_arrival_order(spark, tmp_path):
    raw = Table(spark, str(tmp_path))
    first_batch_df = make_df(
        UPLOAD_SCHEMA, [(2, "a/orders.csv", "\ufeffv2\r\n"), (3, "b/orders.csv", "v3")]
    )
    for batch_df in (
        first_batch_df,
        make_df(UPLOAD_SCHEMA, [(1, "a/orders.csv", "v1"), (4, "b/orders.csv", "")]),
        first_batch_df,
    ):
        land_uploads(raw, batch_df)
    stored_df = raw.read().select("object_name", "content")
    assert_same_rows(
        stored_df,
        [("bronze/a/orders.csv", "\ufeffv2\r\n"), ("bronze/b/orders.csv", "")],
    )


def test_refresh_preserves_undeclared_columns_and_truncates_tables_without_records(
    spark, tmp_path
):
    bronze = BronzeLayer(spark, str(tmp_path))
    bronze.refresh(
        get_latest_uploads(make_df(UPLOAD_SCHEMA, [(1, "orders.csv", "order_id\no1")]))
    )
    bronze.refresh(
        get_latest_uploads(
            make_df(
                UPLOAD_SCHEMA,
                [(2, "payments.csv", "kind,payment_value,order_id\ncard,5,o1\nx,free")],
            )
        )
    )
    assert bronze.table(PAYMENTS).collect() == [
        ("o1", 5.0, {"kind": "card"}, "payments.csv", 1)
    ]
    assert collect_rows(bronze.rejected().select("record_number", "cells")) == [
        (2, ["x", "free"])
    ]
    assert bronze.table(ORDERS).select(*ORDERS.columns).isEmpty()


def write_folder(folder, files: dict[str, str]) -> str:
    """Write the given files, defaulting to an empty CSV for each source table, and return the folder path."""
    for name, content in (
        {f"{source.name}.csv": "" for source in SOURCES} | files
    ).items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return f"{folder}/"


def load_bronze_from_folder(spark, folder, source) -> BronzeLayer:
    bronze = BronzeLayer(spark, str(folder / "_bronze"))
    bronze.refresh(csv_files.read_table_files(spark, {source.name: str(folder)}))
    return bronze


def test_file_names_are_relative_to_export_folder(spark, tmp_path):
    folder = write_folder(
        tmp_path, {"store 1/orders.csv": "\ufeffé\r\n", "notes.csv": "not a table"}
    )
    files_df = read_export_folder(spark, folder).select("file_name", "content")
    assert collect_rows(files_df) == [("store 1/orders.csv", "\ufeffé\r\n")]


def test_chunked_parsing_matches_whole_file_parsing(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    cells = ["7", "12.5", "free", "NA", "", "é", '5" nail', '"q"r']
    cells += ['"a,b"', '"x\ny"', '"\n\n""\r\n,\n\n\n\n\n\n"', '"\n"']
    headers = [
        "order_id,product_id,price",
        '\ufeff\n"two\nlines",price,order_id',
        "price",
    ]
    files = {}
    for i, line_ending in enumerate(["\n", "\r\n"] * 3):
        records = (
            ",".join(rng.choices(cells, k=rng.randint(0, 4))) for _ in range(150)
        )
        files[f"store +{i}/order_items.csv"] = line_ending.join(
            [headers[i % 3], *records]
        ) + line_ending * (i < 3)
    folder = write_folder(tmp_path, files)
    expected = collect_rows(parse_files(read_export_folder(spark, folder)))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    monkeypatch.setattr(uploads, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_files, "LINES_PER_PART", 3)
    parts_df = materialize(read_export_folder(session, folder))
    assert parts_df.filter("part >= 500").select("file_name").distinct().count() == len(
        files
    )
    assert_same_rows(parse_files(parts_df), expected)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    content = '\ufeffcustomer_city,extra,customer_id\r\n"a,""b""\nc",1,007\r\n\r\nN/A,2,c:\\\r\n x ,3,null'
    (tmp_path / "buyers.csv").write_bytes(content.encode())
    expected = [
        ("007", 'a,"b"\nc', None, "1"),
        ("c:\\", None, None, "2"),
        (None, " x ", None, "3"),
    ]
    customers_df = load_bronze_from_folder(spark, tmp_path, CUSTOMERS).table(CUSTOMERS)
    assert_same_rows(
        customers_df.select(*CUSTOMERS.columns, "undeclared.extra"), expected
    )


def test_direct_load_uses_per_file_headers_and_quarantines_invalid_records(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "order_id,product_id,price\no1,p1,free\no2,p2,12,50\no3,p3,3\n"
    )
    (tmp_path / "b.csv").write_text("price,order_id\n4,o4\n")
    bronze = load_bronze_from_folder(spark, tmp_path, ITEMS)
    assert_same_rows(bronze.tables().items, [("o3", "p3", 3.0), ("o4", None, 4.0)])
    assert_same_rows(
        bronze.rejected().select("record_number", "reason"),
        [(1, "bad_amount"), (2, "extra_cells")],
    )


def test_document_scan_resolves_fields_by_name_and_distinguishes_null_empty_and_nan(
    spark, tmp_path
):
    for source in SOURCES:
        (tmp_path / source.name).write_text(
            '{"price": "NaN", "tags": [{}], "order_id": ""}\n{}\n{"price": 1}\n'
        )
    tables = scan_collections(
        spark, "json", lambda source: {"path": str(tmp_path / source.name)}
    )
    assert_same_rows(
        tables.items, [("", None, math.nan), (None, None, None), (None, None, 1.0)]
    )
