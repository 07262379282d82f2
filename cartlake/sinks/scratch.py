"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import is_local, with_defaults
from cartlake.sinks.folder import Folder

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
type Store = Callable[[DataFrame], DataFrame]

# Maps each checkpoint directory in use to the subdirectory this application created in it.
_app_scratch_dirs: dict[str, str] = {}

_ROWS_PER_BUCKET = 1_000_000

# Lets joins reuse the sort order of ``materialize_bucketed`` tables. By default Spark re-sorts each bucket in memory.
SORTED_BUCKETS_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

# Shuffle files are not read again after a table is written. By default Spark keeps them until the next GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory that is cleaned up on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark).rstrip("/")
    if checkpoint_dir not in _app_scratch_dirs:
        app_dir = f"{checkpoint_dir}/cartlake-{uuid4().hex}"
        Folder(spark, app_dir).create_until_exit()
        _app_scratch_dirs.setdefault(checkpoint_dir, app_dir)
    return f"{_app_scratch_dirs[checkpoint_dir]}/{prefix}-{uuid4().hex}"


def delete_scratch(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` only if it is inside one of this application's scratch directories, and return whether it is."""
    is_scratch = any(
        path.startswith(f"{app_dir}/") and ".." not in path.removeprefix(app_dir)
        for app_dir in _app_scratch_dirs.values()
    )
    if is_scratch:
        Folder(spark, path).remove()
    return is_scratch


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    Use this to truncate lineage in iterative jobs and to avoid recomputing reused results. Unlike a cache or an
    RDD checkpoint, the table gives Spark accurate size statistics for join planning and supports column pruning.
    """
    return _store(df.sparkSession, df, new_scratch_path(df.sparkSession, "rows"))


def materialize_bucketed(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Like ``materialize``, but bucketed and sorted by ``key`` so that joins on it do not shuffle this side.

    Every scan runs one task per bucket, so the bucket count is sized from the approximate row count ``n_rows``.
    """
    spark = df.sparkSession
    table_name = f"cartlake_{uuid4().hex}"
    limit_conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    target_buckets = max(
        n_rows // _ROWS_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    n_buckets = min(
        target_buckets, *(int(spark.conf.get(conf_key)) for conf_key in limit_conf_keys)
    )
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The DataFrame retains the bucket spec, and the files survive the drop.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    Jobs should use it for intermediate results and call ``materialize`` only on the final result.
    """
    path = new_scratch_path(spark, "steps")
    try:
        yield lambda df: _store(spark, df, f"{path}/{uuid4().hex}")
    finally:
        delete_scratch(spark, path)


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back through ``spark``.

    ``df`` may belong to another session, such as a streaming query's, where adaptive query execution is disabled.
    """
    with with_defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
