"""Source tables stored as collections of schemaless documents."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from cartlake.session import run_concurrently
from cartlake.sinks.table import Table
from cartlake.sources.catalog import SOURCES, Source, SourceTables

# Spark's default JSON timestamp formats truncate to millisecond precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class DocumentStore:
    """A store with one collection of JSON documents per source table.

    Documents retain all their fields. The narrower declared schemas are applied on read: fields are matched
    by name, undeclared fields are ignored and missing fields are null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._collections = [
            Table(
                spark,
                f"{root}/{source.name}",
                file_format="json",
                options=_TIME_FORMATS,
            )
            for source in SOURCES
        ]

    def replace(self, tables: SourceTables) -> None:
        run_concurrently(
            self._spark,
            [partial(c.overwrite, df) for c, df in zip(self._collections, tables)],
        )

    def scan(self) -> SourceTables:
        return SourceTables(
            *(c.read(source.schema) for c, source in zip(self._collections, SOURCES))
        )


def scan_collections(
    spark: SparkSession,
    connector: str,
    get_options: Callable[[Source], Mapping[str, str]],
) -> SourceTables:
    """Read the five source tables through any Spark data source, such as a document database connector.

    ``get_options`` returns the reader options for a table. The declared schema is passed to the data source, so it
    neither samples documents for schema inference nor fetches undeclared fields.
    """
    return SourceTables(
        *(
            spark.read.load(format=connector, schema=s.schema, **get_options(s))
            for s in SOURCES
        )
    )
