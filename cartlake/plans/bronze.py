"""Bronze layer: parse landed CSV files into five typed tables and a quarantine for rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, create_map, expr, lit, when

from cartlake.functions import csv_text, alias_columns, quoted
from cartlake.operators.joins import union_all
from cartlake.sinks.table import Table
from cartlake.sources.catalog import DECLARED_TYPES, SOURCES, Source, SourceTables
from cartlake.sources.csv_files import align_parts_to_records
from cartlake.sources.uploads import LARGE_FILE_BYTES, get_latest_uploads

_REJECTED_SECTION = "rejected"
_FILES_SECTION = "files"
_SECTIONS = (*(source.name for source in SOURCES), _REJECTED_SECTION, _FILES_SECTION)
_AMOUNT_COLUMNS = [name for name, dtype in DECLARED_TYPES.items() if dtype == "double"]

# Keep row groups small, since a task buffers one for each section it writes to.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(32 << 20)}


class BronzeLayer:
    """The five bronze tables, the rejected records and the manifest of loaded files.

    All are stored in one table partitioned by ``section``. Files are therefore parsed once and all sections are
    committed atomically, so silver never joins a refreshed table with a stale one. Parsed records are many times
    larger than the raw text, so tasks write each directly to its section's file instead of sorting by section.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = Table(
            spark,
            path,
            partition_by="section",
            options=_SMALL_ROW_GROUP_OPTIONS,
            n_partitions=len(_SECTIONS),
        )

    def refresh(self, files: DataFrame) -> None:
        """Overwrite all tables with the records parsed from the landed files."""
        self.stored.overwrite(parse_files(files))

    def ingest(self, uploads: DataFrame) -> None:
        """Load uploads that are newer than the loaded file of the same name, replacing that file's records."""
        manifest = (
            self.stored.read_with_replaced().filter(col("section") == _FILES_SECTION)
            if self.stored.exists()
            else None
        )
        self.stored.replace_keys(
            parse_files(get_latest_uploads(uploads, manifest)), ["file_name"]
        )

    def load(self, tables: SourceTables) -> None:
        """Overwrite all tables with rows that are already typed, such as those from a document database."""
        empty_files = tables.orders.limit(0).selectExpr(
            "'' AS file_name",
            "0L AS upload_id",
            "'' AS table_name",
            "0L AS n_bytes",
            "'' AS content",
        )
        self.stored.overwrite(
            union_all([parse_files(empty_files), *map(_to_section, SOURCES, tables)])
        )

    def table(self, source: Source) -> DataFrame:
        """Return a table's declared columns, an ``undeclared`` map of its extra columns, and lineage columns."""
        return self._section(source.name).select(
            *source.columns, "undeclared", "file_name", "record_number"
        )

    def tables(self) -> SourceTables:
        df = self.stored.read()
        return SourceTables(
            *(df.filter(col("section") == source.name) for source in SOURCES)
        ).declared()

    def rejected(self) -> DataFrame:
        columns = (
            "file_name",
            "record_number",
            "table_name",
            "reason",
            "bad_value",
            "cells",
        )
        return self._section(_REJECTED_SECTION).select(*columns)

    def load_report(self) -> DataFrame:
        """Return the loaded and rejected record counts and the total amount for each file."""
        return (
            self.stored.read()
            .groupBy("file_name", "upload_id", "table_name")
            .agg(
                count_if(col("section") == col("table_name")).alias("n_loaded"),
                count_if(col("section") == _REJECTED_SECTION).alias("n_rejected"),
                F.sum(coalesce(*_AMOUNT_COLUMNS)).alias("amount_total"),
            )
        )

    def _section(self, name: str) -> DataFrame:
        return self.stored.read().filter(col("section") == name)


def _to_section(source: Source, rows: DataFrame) -> DataFrame:
    extra_columns = [name for name in rows.columns if name not in source.columns]
    map_args = (
        arg
        for name in extra_columns
        for arg in (lit(name), col(quoted(name)).cast("string"))
    )
    metadata = {
        "table_name": lit(source.name),
        "section": lit(source.name),
        "undeclared": create_map(*map_args),
    }
    return rows.select(*source.columns, *alias_columns(metadata))


def get_declared_columns() -> Column:
    """Return an array of the column names declared for the row's ``table_name``."""
    cases = " ".join(
        f"WHEN '{source.name}' THEN array{source.columns}" for source in SOURCES
    )
    return expr(f"CASE table_name {cases} END")


def split_records(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Split files into one row per record, with ``record_number``, ``cells`` and the file's header layout.

    Each file also yields one manifest row with null ``cells``. Small files and the parts of multipart files are split
    in the task that reads them. Records of a large file stored as a single value are rebalanced first to avoid skew.
    """
    lineage_columns = ("file_name", "upload_id", "table_name")
    whole_files = files.filter("part IS NULL") if "part" in files.columns else files
    split_df = _split_csv_texts(
        whole_files.selectExpr(*lineage_columns, "n_bytes", "content", "0L AS n_before")
    )
    is_large = col("n_bytes") > large_file_bytes
    records = (
        split_df.filter(~is_large)
        .union(split_df.filter(is_large).hint("rebalance"))
        .drop("n_bytes")
    )
    if "part" in files.columns:
        parts = files.filter("part IS NOT NULL").select(
            *lineage_columns, "part", "content"
        )
        records = records.unionByName(_split_csv_texts(align_parts_to_records(parts)))
    # The header row, or the single null row of an empty file, gets null cells and becomes the file's manifest row.
    return records.withColumn(
        "cells", csv_text.cells("IF(record_number > 0, record, NULL)")
    )


def _split_csv_texts(texts: DataFrame) -> DataFrame:
    """Explode CSV texts into numbered records, skipping the header that continuation parts repeat."""
    exploded = _with_header_layout(texts).selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
    )
    record_number_expr = "place + greatest(n_before - 1, 0) AS record_number"
    return exploded.filter("n_before = 0 OR place > 0").selectExpr(
        "* EXCEPT (place, n_before)", record_number_expr
    )


def parse_files(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse files into one row per record, routed by ``section`` to its table or the quarantine.

    Each file also yields one manifest row. Columns are mapped by name using each file's own header. A record is
    rejected if it has more cells than the header, or an amount that is present but not numeric. The same rules apply
    regardless of file size.
    """
    mapped = split_records(files, large_file_bytes).withColumns(
        {
            name: csv_text.nullify_missing(f"get(cells, places.{name})")
            for name in DECLARED_TYPES
        }
        | {"other_values": csv_text.extract_cell_values("cells", "other_places")}
    )

    amount = f"coalesce({', '.join(_AMOUNT_COLUMNS)})"
    reject_reason = when(expr("size(cells) > width"), "extra_cells").when(
        ~csv_text.is_number(amount), "bad_amount"
    )
    section = f"CASE WHEN cells IS NULL THEN '{_FILES_SECTION}' WHEN reason IS NULL THEN table_name ELSE '{_REJECTED_SECTION}' END"
    return mapped.withColumn("reason", reject_reason).selectExpr(
        "file_name",
        "upload_id",
        "table_name",
        "record_number",
        *(
            f"CAST(IF(reason IS NULL, {name}, NULL) AS {dtype}) AS {name}"
            for name, dtype in DECLARED_TYPES.items()
        ),
        "IF(cells IS NULL, NULL, map_from_arrays(other_names, other_values)) AS undeclared",
        "reason",
        f"IF(reason = 'bad_amount', {amount}, NULL) AS bad_value",
        "IF(reason IS NULL, NULL, cells) AS cells",
        f"{section} AS section",
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add each file's ``records``, ``header``, column count (``width``) and zero-based column indexes."""
    with_records = files.withColumn("records", csv_text.records("content"))
    with_header = with_records.withColumns(
        {
            "header": csv_text.cells("get(records, 0)"),
            "declared": get_declared_columns(),
        }
    )
    column_indexes = ", ".join(
        f"IF(array_contains(declared, '{name}'), int(array_position(header, '{name}')) - 1, -1) AS {name}"
        for name in DECLARED_TYPES
    )
    return with_header.selectExpr(
        "* EXCEPT (content, declared)",
        "size(header) AS width",
        f"struct({column_indexes}) AS places",
        "array_except(header, declared) AS other_names",
        "transform(array_except(header, declared), name -> int(array_position(header, name)) - 1) AS other_places",
    )
