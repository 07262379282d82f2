"""Column expressions. All of them run inside the JVM; none is a Python UDF."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Escape and backtick-quote an external column name, such as a CSV header, so it can be referenced safely."""
    return "`" + name.replace("`", "``") + "`"
