"""A versioned, file-based table with atomic commits.

Spark's ``overwrite`` mode clears the directory before writing, so a failed job leaves nothing to read. Here each
write goes to a new directory, ``_versions/table_version=N``, and is committed by creating its ``_commit.json``,
which lists the versions that make up the current snapshot. Version directories are immutable, so readers are
isolated from writers and an update writes only the affected rows. Concurrent writers are not supported.

Parquet readers ignore ``_versions``, so reading the table path directly fails instead of returning the union of
all versions. Use ``Dataset`` for tables that external tools must read.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from cartlake.operators.joins import lookup_join
from cartlake.session import with_defaults
from cartlake.sinks.folder import Folder

_VERSION_COLUMN = "table_version"
_TOMBSTONE_COLUMN = "table_key_removed"
_COMMIT_FILE = "_commit.json"


class Batch(NamedTuple):
    """A batch ID for idempotent writes. A table tracks the last committed batch number per feed and skips replays."""

    feed: str
    number: int


class Table:
    """A versioned table. Readers need only the path and format. ``sort_by`` sorts each file to enable page skipping.

    For partitioned writes, each task sorts all its rows first. If ``n_partitions`` is small and known, the task
    instead keeps one open writer per partition and skips that sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        n_partitions: int | None = None,
    ):
        self.path = path.rstrip("/")
        self._spark = spark
        self._base = f"{self.path}/_versions"
        self._folder = Folder(spark, self._base)
        self._latest = 0
        self._sort_by = sort_by
        self._partition_by = partition_by
        self._format = file_format
        self._options = dict(options or {})
        # Spark falls back to sorting as soon as the limit is reached, so it must exceed the number of open files.
        self._settings = (
            {"spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 1)}
            if n_partitions
            else {}
        )

    def exists(self) -> bool:
        return self._last_commit() is not None

    def read(self, schema: str | None = None, keys: Column | None = None) -> DataFrame:
        """Read the current snapshot with the stored schema or the given one. Later writes don't affect the result.

        ``keys`` is a predicate on the upsert key columns. It is pushed down to the scans before updates are merged.
        """
        commit = self._current()
        read_schema = (
            StructType.fromDDL(schema)
            if schema
            else StructType.fromJson(commit["schema"])
        )
        parts = commit["parts"]
        df = self._scan(parts, read_schema, keys)
        for part in parts[1:]:
            if part["partitions"]:
                in_replaced_partition = coalesce(
                    col(commit["partition_by"]).isin(part["partitions"]), lit(False)
                )
                df = df.filter(
                    ~in_replaced_partition | (col(_VERSION_COLUMN) >= part["version"])
                )
        if upsert_parts := [part for part in parts[1:] if part["key"]]:
            key = upsert_parts[0]["key"]
            latest_versions_df = (
                self._scan(upsert_parts, read_schema, keys)
                .groupBy(*key)
                .agg(F.max(_VERSION_COLUMN).alias("_newest"))
            )
            df = lookup_join(df, latest_versions_df, key, match_nulls=True).filter(
                f"_newest IS NULL OR {_VERSION_COLUMN} >= _newest"
            )
        if any(part["key"] for part in parts):
            df = df.filter(f"{_TOMBSTONE_COLUMN} IS NULL")
        return df.select(*read_schema.names)

    def read_with_replaced(self) -> DataFrame:
        """Read both current and superseded rows. This avoids a join and is sufficient for finding a latest value."""
        return self._as_written(slice(None))

    def last_appended(self) -> DataFrame:
        """Read only the rows of the latest write, which must have been an ``append``."""
        return self._as_written(slice(-1, None))

    def appended_earlier(self) -> DataFrame | None:
        """Read an append-only table without its ``last_appended`` rows. Return None if it has only one write."""
        return (
            self._as_written(slice(-1)) if len(self._current()["parts"]) > 1 else None
        )

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Create the table or replace all its rows. ``df`` may be derived from the table itself."""
        self._write(df, batch, keep_earlier=False)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._write(df, batch)

    def replace_keys(
        self,
        df: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Upsert by ``key``: delete all existing rows whose key appears in ``df`` or ``clear``, and insert ``df``."""
        if clear is not None:
            tombstones_df = clear.select(*key, lit(True).alias(_TOMBSTONE_COLUMN))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(df, batch, key=key)

    def merge(self, df: DataFrame, key: Sequence[str], delete_flag_col: str) -> None:
        """Upsert like ``replace_keys`` in a single pass. Rows flagged in ``delete_flag_col`` become tombstones."""
        changes_df = df.withColumn(_TOMBSTONE_COLUMN, when(col(delete_flag_col), True))
        self._write(changes_df.drop(delete_flag_col), None, key=key)

    def replace_partitions(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite the given partitions with the matching rows of ``df``, emptying any that have no matching rows."""
        partition_filter = col(self._current()["partition_by"]).isin(list(partitions))
        self._write(df.filter(partition_filter), None, partitions=partitions)

    def compact(self) -> None:
        """Rewrite the table as a single version to speed up reads after many small updates."""
        self.overwrite(self.read())

    def expired_folders(self) -> list[str]:
        """List the directories of superseded versions and failed writes. Cleanup is left to the storage owner."""
        active_versions = {part["version"] for part in self._current()["parts"]}
        return [
            self._location(v)
            for v in sorted(self._versions())
            if v not in active_versions and v < max(active_versions)
        ]

    def _write(
        self,
        df: DataFrame,
        batch: Batch | None,
        keep_earlier: bool = True,
        key: Sequence[str] = (),
        partitions: Sequence[str] = (),
    ) -> None:
        previous_commit = self._last_commit() or {
            "parts": [],
            "feeds": {},
            "partition_by": None,
        }
        if batch and batch.number <= previous_commit["feeds"].get(batch.feed, -1):
            return
        schema = StructType(
            [field for field in df.schema if field.name != _TOMBSTONE_COLUMN]
        )
        partition_by = self._partition_by or previous_commit["partition_by"]
        retained_parts = previous_commit["parts"] if keep_earlier else []
        if retained_parts:
            self._check_fit(previous_commit, schema, partition_by, list(key))
        version = self._latest + 1
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        with with_defaults(df.sparkSession, self._settings):
            df.write.save(
                self._location(version),
                self._format,
                partitionBy=partition_by,
                **self._options,
            )
        commit = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "parts": [
                *retained_parts,
                {"version": version, "key": list(key), "partitions": list(partitions)},
            ],
            "feeds": previous_commit["feeds"]
            | ({batch.feed: batch.number} if batch else {}),
        }
        self._folder.create_json(f"{_VERSION_COLUMN}={version}/{_COMMIT_FILE}", commit)

    def _check_fit(
        self, commit: dict, schema: StructType, partition_by: str | None, key: list[str]
    ) -> None:
        stored_schema = StructType.fromJson(commit["schema"]).simpleString()
        if schema.simpleString() != stored_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {schema.simpleString()}"
            )
        if partition_by != commit["partition_by"]:
            raise ValueError(f"{self.path} is not partitioned by {partition_by}")
        if key and any(part["key"] not in ([], key) for part in commit["parts"]):
            raise ValueError(
                f"{self.path} was updated by another key than {key}; compact it first"
            )

    def _as_written(self, part_slice: slice) -> DataFrame:
        commit = self._current()
        read_schema = StructType.fromJson(commit["schema"])
        return (
            self._scan(commit["parts"][part_slice], read_schema)
            .filter(f"{_TOMBSTONE_COLUMN} IS NULL")
            .select(*read_schema.names)
        )

    def _scan(
        self, parts: list[dict], read_schema: StructType, keys: Column | None = None
    ) -> DataFrame:
        scan_schema = (
            StructType(list(read_schema))
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "integer")
        )
        paths = [self._location(part["version"]) for part in parts]
        df = self._spark.read.load(
            paths, self._format, scan_schema, basePath=self._base
        )
        return df if keys is None else df.filter(keys)

    def _location(self, version: int) -> str:
        return f"{self._base}/{_VERSION_COLUMN}={version}"

    def _versions(self) -> list[int]:
        return [
            int(name.split("=")[1])
            for name in self._folder.names()
            if name.startswith(f"{_VERSION_COLUMN}=")
        ]

    def _last_commit(self) -> dict | None:
        """Return the latest commit, or None if there is none.

        Version numbers are contiguous, so the directory is listed only when the cached version has no commit file.
        """
        if not self._folder.holds(f"{_VERSION_COLUMN}={self._latest}/{_COMMIT_FILE}"):
            self._latest = max(self._versions(), default=0)
        while self._folder.holds(f"{_VERSION_COLUMN}={self._latest + 1}"):
            self._latest += 1
        commit_files = (
            f"{_VERSION_COLUMN}={version}/{_COMMIT_FILE}"
            for version in range(self._latest, 0, -1)
        )
        return next(
            (
                self._folder.read_json(name)
                for name in commit_files
                if self._folder.holds(name)
            ),
            None,
        )

    def _current(self) -> dict:
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return commit
