"""Split CSV files of any size into parts that can be parsed in parallel with the same semantics as a small file.

Spark's CSV reader applies one header to all files, drops extra fields, and cannot split files with multiline
quoted fields. Files are therefore read as text lines, which are splittable, and grouped into *parts*. A lightweight
scan then finds parts that start mid-record and moves the leading fragment to the part where that record starts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, last, lit

from cartlake.functions import csv_text
from cartlake.operators.joins import lookup_join, union_all
from cartlake.sinks.scratch import materialize

LINES_PER_PART = 4096

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_ID_BITS = 33


def read_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    return spark.read.text(path, lineSep="\n", **options)


def group_lines_into_parts(lines_df: DataFrame) -> DataFrame:
    """Group each file's lines into rows of ``path``, ``modified`` time, ``part`` number and ``content``.

    Concatenating the parts in ascending order reproduces the file, with any BOM removed and the last line terminated.
    """
    indexed_df = lines_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified",
        "_metadata.file_block_start",
        f"monotonically_increasing_id() % {1 << _ROW_ID_BITS} AS place",
        "value || '\\n' AS content",
    )
    # A task produces fewer parts than a split has bytes, so part numbers increase monotonically within a file.
    part_col = expr(f"file_block_start + place DIV {LINES_PER_PART} AS part")
    grouped_lines = indexed_df.groupBy("file_path", "modified", part_col)
    return grouped_lines.agg(_concat_content_by("place")).selectExpr(
        "url_decode(replace(file_path, '+', '%2B')) AS path",
        "modified",
        "part",
        "content",
    )


def read_table_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read a CSV file or directory per table into the input format of ``Bronze.refresh``. Files may be compressed."""
    table_dfs = (
        group_lines_into_parts(read_lines(spark, path)).withColumn(
            "table_name", lit(name)
        )
        for name, path in paths.items()
    )
    metadata_exprs = (
        "path AS file_name",
        "unix_micros(modified) AS upload_id",
        "bigint(octet_length(content)) AS n_bytes",
    )
    return materialize(
        union_all(table_dfs).selectExpr(
            *metadata_exprs, "table_name", "part", "content"
        )
    )


def align_parts_to_records(parts: DataFrame) -> DataFrame:
    """Align stored parts to record boundaries so each is a standalone CSV: the file's header, then complete records.

    ``n_before`` is the number of records, including the header, in earlier parts of the same ``file_name``.
    """
    boundaries_df = materialize(_resolve_record_boundaries(parts))
    join_keys = ["file_name", "part"]
    passthrough_cols = [
        name for name in parts.columns if name not in ("part", "content")
    ]
    aligned_df = parts.join(
        boundaries_df.filter("NOT (inside OR open) AND n_started > 0"), join_keys
    )

    remainder_expr = "struct(n_before, substr(content, n_lead + 1) AS content, n_started > 0 AS wanted)"
    leading_fragment_expr = (
        "struct(owner AS n_before, left(content, n_lead) AS content, inside AS wanted)"
    )
    unaligned_df = parts.join(boundaries_df.filter("inside OR open"), join_keys)
    fragments_df = unaligned_df.selectExpr(
        *passthrough_cols,
        "part",
        f"inline(array({remainder_expr}, {leading_fragment_expr}))",
    )
    realigned_df = (
        fragments_df.filter("wanted")
        .groupBy(*passthrough_cols, "n_before")
        .agg(_concat_content_by("part"))
    )

    all_parts_df = aligned_df.select(*realigned_df.columns).union(realigned_df)
    header_col = csv_text.extract_header("content").alias("header")
    headers_df = materialize(
        all_parts_df.filter("n_before = 0").select("file_name", header_col)
    )
    content_with_header = expr(
        "IF(n_before = 0, content, header || '\\r\\n' || content)"
    )
    return (
        lookup_join(all_parts_df, headers_df, "file_name", "inner")
        .withColumn("content", content_with_header)
        .drop("header")
    )


def _concat_content_by(order_col: str) -> Column:
    return expr(
        f"array_join(sort_array(collect_list(struct({order_col}, content))).content, '') AS content"
    )


def _resolve_record_boundaries(parts: DataFrame) -> DataFrame:
    """Compute each part's record offsets and whether it starts ``inside`` a quoted field or ends with one ``open``.

    Each part is parsed speculatively from both initial quote states. Its end state is either independent of the
    initial state, equal to it, or its inverse. The actual state therefore follows from the last part with an
    independent end state and the parity of the flips since then.
    """
    summaries_df = parts.select(
        "file_name",
        "part",
        csv_text.summarize_records("content").alias("fresh"),
        csv_text.summarize_records("""'"' || content""").alias("continued"),
    )
    file_window = Window.partitionBy("file_name").orderBy("part")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flip_counts_df = summaries_df.withColumn(
        "flips",
        count_if(expr("fresh.open AND NOT continued.open")).over(preceding_window),
    )
    last_known_state = last(
        expr("IF(fresh.open = continued.open, int(fresh.open) + flips, NULL)"), True
    ).over(preceding_window)
    resolved_df = flip_counts_df.withColumn(
        "inside", (coalesce(last_known_state, lit(0)) + col("flips")) % 2 == 1
    ).selectExpr(
        "file_name",
        "part",
        "inside",
        "IF(inside, continued.open, fresh.open) AS open",
        "IF(inside, continued.first_length - 1, 0) AS n_lead",
        "IF(inside, continued.n_records - 1, fresh.n_records) AS n_started",
    )
    offsets_df = resolved_df.withColumn(
        "n_before", coalesce(F.sum("n_started").over(preceding_window), lit(0))
    )
    return offsets_df.withColumn(
        "owner", F.max(expr("IF(n_started > 0, n_before, NULL)")).over(preceding_window)
    )
