"""Small tables embedded in the query plan as literals, so that every task can use them without a join.

Each table is serialized to one JSON string that Spark constant-folds into an array. This takes a single JVM call for
any number of values, whereas individual literals take one call each and ``createDataFrame`` starts Python workers.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, struct, to_json
from pyspark.sql.types import ArrayType


def to_array_literal(records: Iterable[Mapping], schema: str) -> Column:
    """Convert the records to a literal array of structs."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def collect_as_literal(df: DataFrame, max_rows: int) -> Column:
    """Collect the rows, in order, into a literal array of structs. Raise ``ValueError`` if they exceed ``max_rows``."""
    json_rows = [row[0] for row in df.select(to_json(struct("*"))).take(max_rows + 1)]
    if len(json_rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {df.columns}")
    return from_json(lit(f"[{','.join(json_rows)}]"), ArrayType(df.schema))


def literal_to_dataframe(spark: SparkSession, array_literal: Column) -> DataFrame:
    """Expand a literal array of structs into a DataFrame with one row per struct."""
    return spark.range(0, 1, numPartitions=1).select(inline(array_literal))
