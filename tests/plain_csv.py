"""Pure-Python reference implementation of the ingestion rules, using the ``csv`` module, to verify the Spark jobs."""

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass, field

from cartlake.functions.csv_text import NULL_MARKERS
from cartlake.sources.catalog import DECLARED_TYPES, SOURCES, Source

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


@dataclass
class ParsedFile:
    name: str
    upload_id: int
    source: Source
    header: list[str]
    fitting: list[dict] = field(default_factory=list)
    loaded: list[dict] = field(default_factory=list)
    rejected: list[tuple] = field(default_factory=list)


def parse_uploads(uploads: list[dict], pick=max) -> list[ParsedFile]:
    versions_by_name = defaultdict(list)
    for upload in uploads:
        versions_by_name[upload["file_name"]].append(
            (upload["upload_id"], upload["content"])
        )
    return [
        _parse(name, source, *pick(versions))
        for name, versions in versions_by_name.items()
        for source in SOURCES
        if name.split("/")[-1] == f"{source.name}.csv"
    ]


def _parse(name: str, source: Source, upload_id: int, content: str) -> ParsedFile:
    lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    file = ParsedFile(name, upload_id, source, header)
    file.fitting = [
        dict(zip(header, cells)) for cells in records if len(cells) <= len(header)
    ]
    amount_col = next(
        (column for column in source.columns if DECLARED_TYPES[column] == "double"),
        None,
    )
    for record_number, cells in enumerate(records, start=1):
        row = {
            key: cell
            for key, cell in zip(header, cells)
            if key in source.columns and cell not in NULL_MARKERS
        }
        if len(cells) > len(header):
            file.rejected.append(
                (name, record_number, source.name, "extra_cells", None)
            )
        elif amount_col in row and not NUMBER_PATTERN.fullmatch(row[amount_col]):
            file.rejected.append(
                (name, record_number, source.name, "bad_amount", row[amount_col])
            )
        else:
            file.loaded.append(
                {
                    key: float(cell) if key == amount_col else cell
                    for key, cell in row.items()
                }
            )
    return file


def sql_sum(values) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def expected_state_totals(files: list[ParsedFile]) -> list[tuple]:
    """Return the expected (state, fact row count, revenue) tuples for the parsed files."""
    rows_by_key = defaultdict(list)
    for file in files:
        for row in file.loaded:
            if file.source.key[0] in row:
                rows_by_key[file.source.name, row[file.source.key[0]]].append(row)
    payments_by_state = defaultdict(list)
    for order in [
        row for file in files if file.source.name == "orders" for row in file.loaded
    ]:
        payments = rows_by_key["payments", order.get("order_id")]
        for item in (
            rows_by_key["order_items", order.get("order_id")] if payments else []
        ):
            for _ in rows_by_key["products", item.get("product_id")]:
                for customer in rows_by_key["customers", order.get("customer_id")]:
                    payments_by_state[customer.get("customer_state")].append(
                        sql_sum(row.get("payment_value") for row in payments)
                    )
    return [
        (state, len(values), sql_sum(values))
        for state, values in payments_by_state.items()
    ]
