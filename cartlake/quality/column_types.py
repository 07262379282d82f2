"""Column type inference for uploaded CSV files, based on all values rather than a sample."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from cartlake.functions import csv_text
from cartlake.operators.joins import lookup_join
from cartlake.plans.bronze import split_records
from cartlake.sinks.scratch import materialize

INFERRED_TYPES = ("integer", "decimal", "boolean", "text")


def infer_types(files: DataFrame) -> DataFrame:
    """Count missing values and values of each type per table and column, and infer the narrowest common type.

    A value is missing if its field is a null marker, its record is too short, or its file lacks the column. Records
    with more fields than their header are ignored. As in pandas, missing values promote integer columns to double.
    """
    records = split_records(files).where("cells IS NULL OR size(cells) <= width")
    # Prepend a null column name to count each table's records. Header rows have no cells and only contribute names.
    explode_header_expr = (
        "posexplode(array_prepend(nvl(header, array()), NULL)) AS (place, column_name)"
    )
    values = records.selectExpr("table_name", "cells", explode_header_expr)
    values = values.withColumn(
        "value", csv_text.nullify_missing("get(cells, place - 1)")
    )
    value_type = (
        when(isnull("value"), None)
        .when(
            expr(
                r"value RLIKE r'^ *+[+-]?[0-9]++ *+\z' AND try_cast(value AS bigint) IS NOT NULL"
            ),
            "integer",
        )
        .when(csv_text.is_number("value"), "decimal")
        .when(col("value").rlike(r"(?i)^ *+(?:true|false) *+\z"), "boolean")
        .otherwise("text")
    )
    count_exprs = [
        count_if(col("kind") == name).alias(f"n_{name}") for name in INFERRED_TYPES
    ]
    grouped = values.withColumn("kind", value_type).groupBy("table_name", "column_name")
    type_counts = materialize(
        grouped.agg(count("cells").alias("n_records"), *count_exprs)
    )

    record_counts = type_counts.where("column_name IS NULL").select(
        "table_name", "n_records"
    )
    return lookup_join(
        type_counts.where("column_name IS NOT NULL").drop("n_records"),
        record_counts,
        "table_name",
    ).selectExpr(
        "table_name",
        "column_name",
        "n_records - n_integer - n_decimal - n_boolean - n_text AS n_missing",
        *(f"n_{name}" for name in INFERRED_TYPES),
        """CASE
            WHEN n_records = 0 THEN 'string'
            WHEN n_integer = n_records THEN 'bigint'
            WHEN n_boolean + n_text = 0 THEN 'double'
            WHEN n_integer + n_decimal + n_text = 0 THEN 'boolean'
            ELSE 'string'
        END AS inferred_type""",
    )
