"""Base class for streaming jobs: incremental reads of exports, checkpoint recovery and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.batches import split_into_batches
from cartlake.session import run_concurrently, stream_session
from cartlake.sinks.folder import Folder
from cartlake.sinks.table import Batch, Table
from cartlake.sources.exports import (
    ARRIVAL_TIME_COLUMNS,
    export_path,
    read_stream,
    read_table,
)

_EXPORT_BYTES_PER_STATE_STORE = 32 << 20


class StreamJob(ABC):
    """Applies micro-batches to tables under the lake's ``root``, which also holds the job's checkpoint.

    These jobs accept arbitrarily late data, so they set no watermark. On restart, Spark reprocesses the uncommitted
    batch, so ``apply`` must be idempotent: it either upserts by key or passes ``batch`` to the write.
    """

    name: ClassVar[str]
    # Maps each export that the job reads as a stream to its required columns.
    inputs: ClassVar[Mapping[str, Sequence[str]]]
    output_mode: ClassVar[str] = "append"
    # Compaction interval in batches. Every batch adds a directory to each table it updates.
    compact_every = 500

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._home = f"{root}/streams/{self.name}"

    def events(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose batches are passed to ``apply``. Override to combine inputs or add stateful steps."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the tables. After a stateful step, all rows must be consumed to commit the state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def updated_tables(self) -> Sequence[Table]:
        """Return the tables that need periodic compaction because every batch makes them slower to read."""
        return ()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Without a trigger interval such as ``"1 minute"``, stop once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.events(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._home}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, data_dir: str, every: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Stream the exports in place, processing the files added since the last run."""
        session = stream_session(self._spark)
        streams = (
            read_stream(session, data_dir, name, files_per_batch).select(*columns)
            for name, columns in self.inputs.items()
        )
        return self.start(*streams, every=every)

    def backfill(self, data_dir: str, n_batches: int = 3) -> DataFrame:
        """Replay complete exports regardless of file layout, ordered by arrival time where available.

        Spark opens one state store per shuffle partition in every batch and never coalesces small ones. The input
        size is known here, so it is used to cap the number of partitions.
        """
        input_batches = []
        for name, columns in self.inputs.items():
            batches = split_into_batches(
                read_table(self._spark, data_dir, name),
                n_batches,
                ARRIVAL_TIME_COLUMNS.get(name),
            )
            input_batches.append([batch.select(*columns) for batch in batches])
        n_bytes = sum(
            Folder(self._spark, export_path(data_dir, name)).n_bytes()
            for name in self.inputs
        )
        n_state_stores = max(
            n_bytes // _EXPORT_BYTES_PER_STATE_STORE,
            self._spark.sparkContext.defaultParallelism,
        )
        return self.replay(*input_batches, max_partitions=n_state_stores)

    def replay(
        self, *input_batches: Sequence[DataFrame], max_partitions: int | None = None
    ) -> DataFrame:
        """Stage each input's next batch as files and run until caught up. Repeat for all batches; return the result."""
        session = stream_session(self._spark, max_partitions)
        staging_dirs = [f"{self._home}/inbox/{name}" for name in self.inputs]
        for batch_dfs in zip(*input_batches, strict=True):
            writes = list(zip(batch_dfs, staging_dirs, strict=True))
            run_concurrently(
                self._spark,
                [partial(df.write.parquet, path, "append") for df, path in writes],
            )
            streams = (
                session.readStream.schema(df.schema).parquet(path)
                for df, path in writes
            )
            self.start(*streams).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it survives restarts and changes whenever batch ids reset.
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.apply(batch_df, Batch(query_id, batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            for table in self.updated_tables():
                table.compact()
