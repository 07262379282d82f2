"""Spark session configuration and concurrent execution of independent Spark actions.

These settings only affect performance and memory usage; results are the same in any session.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Runtime settings that can be applied to an existing session.
TUNING_CONF = {
    # Split skewed join partitions aggressively, even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Arrow batches are held off-heap, with several copies in both the JVM and Python. The default limit is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
}

# Settings for the cloned session that runs the library's streaming queries.
STREAMING_CONF = {
    # The streams accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns several processes per file.
LOCAL_STREAMING_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Static settings that must be set when the session is created.
STARTUP_CONF = {
    # A single iterative job generates more than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For local-mode sessions created by the library, where shuffles are cheap and idle cores are the main cost.
LOCAL_MODE_CONF = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("cartlake").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_tuning(spark)
    if is_local(spark):
        _set_defaults(spark, LOCAL_MODE_CONF)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def apply_tuning(spark: SparkSession) -> None:
    """Apply the ``TUNING_CONF`` settings that are not already set on the session."""
    _set_defaults(spark, TUNING_CONF)


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = _set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tuned(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so that the session passed as its first argument is tuned before it runs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_tuning(spark)
        return job(spark, *args, **kwargs)

    return wrapper


def stream_session(
    spark: SparkSession, max_partitions: int | None = None
) -> SparkSession:
    """Clone the session and tune the clone for the library's streams, leaving other streams' state unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Spark rejects settings that can only be set at application startup.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    if max_partitions and max_partitions < int(
        session.conf.get("spark.sql.shuffle.partitions")
    ):
        session.conf.set("spark.sql.shuffle.partitions", max_partitions)
    _set_defaults(
        session,
        TUNING_CONF
        | STREAMING_CONF
        | (LOCAL_STREAMING_CONF if is_local(spark) else {}),
    )
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
