"""Load files from an uploads table or export directory as rows of ``upload_id``, ``file_name`` and ``content``."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    lit,
    octet_length,
    row_number,
    substring_index,
    try_element_at,
)

from cartlake.operators.joins import union_all
from cartlake.sinks.folder import Folder
from cartlake.sources.catalog import SOURCES, TABLE_BY_FILE
from cartlake.sources.csv_files import group_lines_into_parts, read_lines

LARGE_FILE_BYTES = 4 << 20

_CSV_FILES = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}


class MissingTableError(FileNotFoundError):
    """Raised when an export directory has no file for one of the source tables."""


def read_export_folder(
    spark: SparkSession, path: str, table_by_file: Mapping[str, str] = TABLE_BY_FILE
) -> DataFrame:
    """Recursively read the source table files under ``path`` into the output format of ``get_latest_uploads``.

    File names are relative to ``path``. Every table must have a file, even if it is empty. A small file yields one
    row; a large file is read in parallel and yields several rows, each with a ``part`` number. The modification time
    is used as ``upload_id``.
    """
    files_df = spark.read.load(path, format="binaryFile", **_CSV_FILES)
    found_tables = {
        table_by_file.get(unquote(uri.rpartition("/")[2]))
        for uri in files_df.inputFiles()
    }
    if missing_tables := [
        source.name for source in SOURCES if source.name not in found_tables
    ]:
        raise MissingTableError(f"{path} has no file for {', '.join(missing_tables)}")

    is_large = col("length") > LARGE_FILE_BYTES
    contents_df = files_df.filter(~is_large).selectExpr(
        "path", "modificationTime AS modified", "string(content) AS content"
    )
    if not files_df.select("length").filter(is_large).isEmpty():
        lines_df = read_lines(spark, path, **_CSV_FILES).filter(
            col("_metadata.file_size") > LARGE_FILE_BYTES
        )
        contents_df = union_all([contents_df, group_lines_into_parts(lines_df)])
    prefix = Folder(spark, path).qualified() + "/"
    uploads_df = contents_df.selectExpr(
        f"substr(path, {len(prefix) + 1}) AS file_name",
        "unix_micros(modified) AS upload_id",
        "*",
    )
    return _filter_source_uploads(uploads_df.drop("path", "modified"), table_by_file)


def _filter_source_uploads(
    uploads: DataFrame, table_by_file: Mapping[str, str]
) -> DataFrame:
    table_map = create_map(
        *(lit(name) for pair in table_by_file.items() for name in pair)
    )
    table_name = try_element_at(table_map, substring_index("file_name", "/", -1)).alias(
        "table_name"
    )
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    other_cols = uploads.drop("file_name", "upload_id").columns
    return uploads.select(
        "file_name", "upload_id", table_name, n_bytes, *other_cols
    ).filter("table_name IS NOT NULL")


def get_latest_uploads(
    uploads: DataFrame,
    existing_df: DataFrame | None = None,
    table_by_file: Mapping[str, str] = TABLE_BY_FILE,
) -> DataFrame:
    """Return the latest upload of each source table file, unless ``existing_df`` has the same or a later upload.

    The result has ``file_name``, ``upload_id``, ``table_name``, ``n_bytes`` and ``content``. Spark deduplicates by
    file name within each task before the shuffle, so frequently re-uploaded files do not cause skew.
    """
    files_df = _filter_source_uploads(
        uploads.selectExpr("file_name", "upload_id", "content", "true AS is_new"),
        table_by_file,
    )
    if existing_df is not None:
        files_df = union_all(
            [
                files_df,
                existing_df.selectExpr("file_name", "upload_id", "false AS is_new"),
            ]
        )
    latest_first_window = Window.partitionBy("file_name").orderBy(
        desc("upload_id"), "is_new"
    )
    ranked_df = files_df.withColumn("place", row_number().over(latest_first_window))
    return ranked_df.filter("place = 1 AND is_new").drop("place", "is_new")
