"""Raw layer: stores the latest upload of each source file unmodified."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.joins import union_all
from cartlake.sinks.table import Table
from cartlake.sources.catalog import TABLE_BY_FILE
from cartlake.sources.uploads import get_latest_uploads, read_export_folder

_OBJECT_NAME = "concat('bronze/', file_name) AS object_name"


def land_uploads(
    raw_table: Table,
    uploads: DataFrame,
    table_by_file: Mapping[str, str] = TABLE_BY_FILE,
) -> None:
    """Upsert uploaded files into the raw table, keyed by object name.

    Each object is stored as a table row, because millions of small files would make object store listings slow.
    Uploads that are already stored, or are older than the stored version, are skipped.
    """
    existing = raw_table.read_with_replaced() if raw_table.exists() else None
    files = get_latest_uploads(uploads, existing, table_by_file).selectExpr(
        _OBJECT_NAME, "*"
    )
    raw_table.replace_keys(
        files if existing is None else union_all([existing.limit(0), files]),
        ["object_name"],
    )


def land_folder(
    spark: SparkSession,
    raw_table: Table,
    path: str,
    table_by_file: Mapping[str, str] = TABLE_BY_FILE,
) -> None:
    """Overwrite the raw table with the files currently in an export folder, regardless of their timestamps."""
    raw_table.overwrite(
        read_export_folder(spark, path, table_by_file).selectExpr(_OBJECT_NAME, "*")
    )


def describe_objects(raw_table: Table) -> DataFrame:
    """Compute the size and checksum of each stored object, or of each of its parts, from the stored content."""
    return raw_table.read().selectExpr(
        "object_name",
        "table_name",
        "upload_id",
        "bigint(octet_length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )
