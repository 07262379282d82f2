"""A plain Parquet table at a fixed path that any tool can read. Only full overwrites are supported."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sinks.folder import Folder
from cartlake.sinks.scratch import delete_scratch

_SCHEMA_FILE = "_schema.json"


class Dataset:
    """A Parquet dataset that is written to a staging directory and swapped into place once the write completes.

    Unlike Spark's ``overwrite`` mode, a failed job leaves existing data intact, and new data may be derived from it.
    The library never deletes from user storage: replaced data is moved to a sibling ``_retired`` directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._folder = Folder(spark, self.path)
        parent, _, name = self._folder.qualified().rpartition("/")
        self._retired = f"{parent}/_retired/{name}"

    def exists(self) -> bool:
        return self._folder.holds(_SCHEMA_FILE)

    def read(self) -> DataFrame:
        """Read the last completed write. The DataFrame is only valid until the next overwrite."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been completely written at {self.path}"
            )
        return self._spark.read.schema(
            StructType.fromJson(self._folder.read_json(_SCHEMA_FILE))
        ).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        path_prefix = f"{self._retired}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
        df.write.parquet(f"{path_prefix}-unfinished")
        if self._folder.exists() and not delete_scratch(self._spark, self.path):
            self._folder.move_to(f"{path_prefix}-replaced")
        Folder(self._spark, f"{path_prefix}-unfinished").move_to(self.path)
        # Object stores rename file by file, so the schema file is written last as the success marker.
        self._folder.create_json(_SCHEMA_FILE, df.schema.jsonValue())

    def expired_folders(self) -> list[str]:
        """List the directories of replaced data and incomplete writes. Cleanup is left to the storage owner."""
        return [
            f"{self._retired}/{name}"
            for name in sorted(Folder(self._spark, self._retired).names())
        ]
