"""JDBC table sink with transactional overwrites."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cartlake.sinks.scratch import materialize


class DatabaseTable:
    """A JDBC table with the same read/overwrite interface as ``Table``, so the gold layer can be published to either.

    ``options`` are Spark's JDBC options, such as ``user``, ``password``, ``numPartitions`` and
    ``createTableColumnTypes``. ``name`` is interpolated into SQL unescaped, like Spark's ``dbtable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self._spark = spark
        self._url = url
        self._options = dict(options or {})

    def read(self) -> DataFrame:
        return self._spark.read.jdbc(self._url, self.name, properties=self._options)

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace the table's rows, creating the table if needed. A failure leaves existing rows intact.

        Spark's JDBC writer commits per task, so executors write to a staging table, which is then copied to the
        target in a single transaction. The target is never dropped, which preserves its grants and indexes.
        """
        staging_table = f"{self.name}_{uuid4().hex[:8]}"
        staging_df = materialize(
            df.selectExpr("*", "monotonically_increasing_id() AS stage_row")
        )
        self._append(df.limit(0), self.name)
        self._append(staging_df.limit(0), staging_table)
        try:
            self._append(staging_df, staging_table)
            self._publish(staging_table, df.columns)
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self._url, table, "append", self._options)

    def _publish(self, staging_table: str, columns: list[str]) -> None:
        """Replace the target's rows with the staged rows.

        A task lost after its commit is retried and writes duplicates; DISTINCT over the row IDs removes them.
        """
        column_list = ", ".join(
            self._dialect().quoteIdentifier(column) for column in columns
        )
        with self._transaction() as statement:
            statement.executeUpdate(f"DELETE FROM {self.name}")
            statement.executeUpdate(
                f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
            )

    def _dialect(self) -> JavaObject:
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        properties = self._spark._jvm.java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = self._spark._jvm.java.sql.DriverManager.getConnection(
            self._url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
