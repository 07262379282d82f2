"""Tests for atomic writes to file-based and database tables."""

from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException

from cartlake.plans.gold import validate_and_get_top_states
from cartlake.sinks.database import DatabaseTable
from cartlake.sinks.dataset import Dataset
from cartlake.sinks.folder import Folder
from cartlake.sinks.scratch import (
    delete_scratch,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    workspace,
)
from cartlake.sinks.table import Batch, Table
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import make_df

GOLD_SCHEMA = "customer_state string, total_revenue double"


def make_key_value_df(*rows):
    return make_df("key string, value int", rows).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my table"))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_replaces_all_rows_with_snapshot_isolation(table):
    table.overwrite(make_key_value_df(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    table.overwrite(make_key_value_df())
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()


def test_failed_write_preserves_existing_rows(spark, table):
    table.overwrite(make_key_value_df(("a", 1)))
    failing_df = spark.range(0, 4, 1, 2).selectExpr(
        "'b' AS key", "IF(id < 3, 0, raise_error('broken')) AS value"
    )
    with pytest.raises(SparkRuntimeException, match="broken"):
        table.overwrite(failing_df)
    assert collect_rows(table.read()) == [("a", 1)]
    table.append(make_key_value_df(("c", 3)))
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])
    assert table.expired_folders() == [f"{table.path}/_versions/table_version=2"]


def test_replace_keys_updates_and_deletes_persist_after_compaction(table):
    table.overwrite(
        make_key_value_df(("a", 1), ("a", 1), ("b", 1), ("c", 1), ("c", 1), (None, 1))
    )
    table.replace_keys(
        make_key_value_df(("a", 2), (None, 2), ("d", 2)),
        ["key"],
        clear=make_key_value_df(("b", 0), ("a", 0)),
    )
    table.append(make_key_value_df(("a", 3), ("b", 3)))
    table.replace_keys(make_key_value_df(("d", 4), ("d", 5)), ["key"])
    expected = [
        ("a", 2),
        ("a", 3),
        ("b", 3),
        ("c", 1),
        ("c", 1),
        ("d", 4),
        ("d", 5),
        (None, 2),
    ]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert len(table.expired_folders()) == 4


def test_merge_upserts_and_deletes_in_one_write(table):
    table.overwrite(make_key_value_df(("a", 1), ("b", 1), ("c", 1)))
    table.merge(
        make_key_value_df(("a", 2), ("b", 0), ("d", 0)).selectExpr(
            "*", "value = 0 AS gone"
        ),
        ["key"],
        "gone",
    )
    assert_same_rows(table.read(), [("a", 2), ("c", 1)])


def test_replayed_batches_are_ignored_per_feed(table):
    for value, batch in enumerate(
        [Batch("x", 0), Batch("x", 1), Batch("y", 0), Batch("x", 1), Batch("x", 0)]
    ):
        table.append(make_key_value_df((batch.feed, value)), batch)
    assert_same_rows(table.read(), [("x", 0), ("x", 1), ("y", 2)])


def test_replace_partitions_does_not_rewrite_existing_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.overwrite(make_key_value_df(("01", 1), ("02", 1), ("03", 1), (None, 1)))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    Table(spark, str(tmp_path)).replace_partitions(
        make_key_value_df(("01", 2), ("02", 2)), ["02", "03"]
    )
    assert_same_rows(table.read(), [("01", 1), ("02", 2), (None, 1)])
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_write_rejects_schema_or_key_mismatch(table):
    table.replace_keys(make_key_value_df(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="holds"):
        table.append(make_key_value_df().drop("value"))
    with pytest.raises(ValueError, match="another key"):
        table.replace_keys(make_key_value_df(), ["value"])


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table):
    for value in (1, 2):
        table.overwrite(make_key_value_df(("a", value)))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_read_reflects_writes_from_other_instances(spark, table):
    for value in range(3):
        Table(spark, table.path).overwrite(make_key_value_df(("a", value)))
        assert collect_rows(table.read()) == [("a", value)]


def test_dataset_remains_single_parquet_copy_after_reruns_and_failures(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "my facts"))
    assert not dataset.exists()
    dataset.overwrite(make_key_value_df(("a", 1)))
    dataset.overwrite(dataset.read().selectExpr("key", "value + 1 AS value"))
    with pytest.raises(SparkRuntimeException, match="broken"):
        dataset.overwrite(
            dataset.read().selectExpr(
                "key", "IF(value = 0, 0, raise_error('broken')) AS value"
            )
        )
    assert (
        collect_rows(spark.read.parquet(dataset.path))
        == collect_rows(pq.read_table(dataset.path))
        == [("a", 2)]
    )
    [replaced_path] = [
        folder for folder in dataset.expired_folders() if folder.endswith("replaced")
    ]
    assert collect_rows(spark.read.parquet(replaced_path)) == [("a", 1)]


def test_cleanup_deletes_only_managed_scratch_directories(spark, tmp_path):
    with workspace(spark) as store:
        (file_uri,) = store(make_key_value_df(("a", 1))).inputFiles()
    assert not Path(file_uri.removeprefix("file://")).exists()
    assert not delete_scratch(spark, str(tmp_path)) and not delete_scratch(
        spark, new_scratch_path(spark, "x") + "/../.."
    )


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("note.json", {"n": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("note.json", {"n": 2})
    assert folder.read_json("note.json") == {"n": 1}


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(make_key_value_df(("a", 1))).inputFiles()
    assert Path(file_uri.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_gold_validation_rejects_unexpected_columns(table):
    table.overwrite(make_key_value_df())
    with pytest.raises(ValueError, match="expected"):
        validate_and_get_top_states(table)


@pytest.fixture
def database_url():
    """Return an in-memory Derby URL. Derby ships with Spark and runs embedded in its JVM, with no server or port."""
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def make_database_table(spark, url, varchar_length):
    return DatabaseTable(
        spark,
        url,
        "revenue",
        {"createTableColumnTypes": f"customer_state VARCHAR({varchar_length})"},
    )


def test_database_overwrite_creates_table_then_replaces_rows(spark, database_url):
    gold_table = make_database_table(spark, database_url, 2)
    gold_table.overwrite(make_df(GOLD_SCHEMA, [("AA", 1.0), ("BB", 2.0)]))
    gold_table.overwrite(make_df(GOLD_SCHEMA, [("CC", 3.0), ("CC", 3.0), ("BB", 4.0)]))
    assert collect_rows(validate_and_get_top_states(gold_table)) == [
        ("BB", 4.0),
        ("CC", 3.0),
        ("CC", 3.0),
    ]


def test_database_overwrite_rolls_back_on_failure_after_delete(spark, database_url):
    gold_table = make_database_table(spark, database_url, 2)
    gold_table.overwrite(make_df(GOLD_SCHEMA, [("AA", 1.0)]))
    with pytest.raises(Py4JJavaError, match="truncation"):
        make_database_table(spark, database_url, 20).overwrite(
            make_df(GOLD_SCHEMA, [("fits only the stage", 2.0)])
        )
    assert collect_rows(gold_table.read()) == [("AA", 1.0)]
    user_tables_df = (
        spark.read.jdbc(database_url, "sys.systables")
        .filter("tabletype = 'T'")
        .select("tablename")
    )
    assert collect_rows(user_tables_df) == [("REVENUE",)]


def test_database_overwrite_does_not_duplicate_rows_on_task_retry(
    spark, database_url, monkeypatch
):
    gold_table = make_database_table(spark, database_url, 2)
    original_append = gold_table._append
    monkeypatch.setattr(
        gold_table,
        "_append",
        lambda df, table_name: original_append(df.union(df), table_name),
    )
    gold_table.overwrite(make_df(GOLD_SCHEMA, [("AA", 1.0)]))
    assert collect_rows(gold_table.read()) == [("AA", 1.0)]
