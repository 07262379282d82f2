"""Helpers for building small DataFrames and export directories from Python rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.exports import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

ts = datetime.fromisoformat


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). ``schema`` is DDL or an export name."""
    fields = dict(field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
        ),
    )


def make_df(schema: str, rows: Iterable[Sequence | Mapping]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def read_export_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_exports(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every export to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
