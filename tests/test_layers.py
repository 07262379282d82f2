"""Tests for the silver and gold layers on known inputs, their incremental updates, and pipeline orchestration."""

import math
import os

import pytest
from pyspark.sql.functions import spark_partition_id

from cartlake.cli import main
from cartlake.jobs import JOBS
from cartlake.plans.changes import OrdersTable, merge_into_silver
from cartlake.plans.gold import merge_late_payments, revenue_by_state
from cartlake.plans.lake import STEPS, DataLake
from cartlake.plans.silver import (
    fact_orders,
    fill_missing_payments_with_nan,
    build_order_facts,
)
from cartlake.plans.steps import RunJournal, StepFailedError, run_steps
from cartlake.quality.explore import preview_raw_join, join_raw_tables
from cartlake.sinks.table import Batch, Table
from cartlake.sources.catalog import PAYMENTS, PRODUCTS, SOURCES, SourceTables
from cartlake.sources.exports import read_sources
from cartlake.streaming.orders import OrderState
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import ts, make_df

CSV_FILES = {
    "orders": "order_id,customer_id,order_purchase_timestamp\no1,c1,2024-01-01\n",
    "order_items": "order_id,product_id,price\no1,p1,10\no1,p1,20\n",
    "products": "product_id,product_category_name\np1,toys\n",
    "customers": "customer_id,customer_city,customer_state\nc1,north,AA\n",
    "payments": "order_id,payment_value\no1,25\no1,5\n",
}


def make_source_tables(*table_rows) -> SourceTables:
    return SourceTables(
        *(
            make_df(source.schema, rows)
            for source, rows in zip(SOURCES, table_rows, strict=True)
        )
    )


@pytest.fixture
def shop():
    first_order_items = [("o1", "p1", 10.0), ("o1", "p2", 20.0), ("o1", "p9", 1.0)]
    return make_source_tables(
        [
            ("o1", "c1", "2024-10-02 10:56:33"),
            ("o2", "c2", "soon"),
            ("o3", "c2", None),
            ("o4", "c3", None),
        ],
        [*first_order_items, ("o2", "p1", 10.0), ("o3", "p1", 5.0), ("o4", "p1", 1.0)],
        [("p1", "toys"), ("p2", None)],
        [("c1", "north", "AA"), ("c2", "south", "BB"), ("c3", None, None)],
        [("o1", 25.0), ("o1", 5.0), ("o2", 10.0), ("o3", None)],
    )


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in CSV_FILES.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content)
    return tmp_path / "in"


def make_changes_df(*rows):
    """Build CDC events from (change ID, order ID, change type, customer ID, day of January 2025) tuples."""
    return make_df(
        "order_changes",
        [(*row, "created", None, ts(f"2025-01-{day:02}"), None) for *row, day in rows],
    )


def test_fact_rows_repeat_the_order_total_on_each_item(shop):
    expected = [
        (
            "o1",
            "c1",
            "p1",
            10.0,
            "toys",
            "north",
            "AA",
            30.0,
            ts("2024-10-02 10:56:33"),
        ),
        ("o1", "c1", "p2", 20.0, None, "north", "AA", 30.0, ts("2024-10-02 10:56:33")),
        ("o2", "c2", "p1", 10.0, "toys", "south", "BB", 10.0, None),
        ("o3", "c2", "p1", 5.0, "toys", "south", "BB", None, None),
    ]
    assert_same_rows(fact_orders(shop), expected)
    assert_same_rows(revenue_by_state(fact_orders(shop)), [("AA", 60.0), ("BB", 10.0)])


def test_order_fact_weights_match_fact_row_counts(spark, data_dir):
    tables = read_sources(spark, data_dir)
    order_facts_df = build_order_facts(tables)
    columns = order_facts_df.drop("fact_rows").columns
    assert_same_rows(
        order_facts_df.groupBy(*columns).sum("fact_rows"),
        fact_orders(tables).groupBy(*columns).count(),
    )


def test_nan_payment_propagates_to_state_revenue(shop):
    nan_tables = shop._replace(payments=fill_missing_payments_with_nan(shop.payments))
    assert_same_rows(
        revenue_by_state(fact_orders(nan_tables)), [("AA", 60.0), ("BB", math.nan)]
    )


def test_null_keys_match_in_raw_join_but_not_in_silver():
    null_key_tables = make_source_tables(
        [(None,) * 3],
        [(None,) * 3] * 2,
        [(None,) * 2],
        [(None,) * 3],
        [(None, 1.0)] * 3,
    )
    assert (
        join_raw_tables(null_key_tables).count(),
        fact_orders(null_key_tables).count(),
    ) == (6, 0)


def test_raw_join_distributes_skewed_null_key_evenly_across_partitions():
    items = [(None, "p", 1.0)] * 400
    payments = [(None, 1.0)] * 200
    null_key_tables = make_source_tables(
        [(None, "c", None)], items, [("p", None)], [("c", None, None)], payments
    )
    partition_counts_df = (
        join_raw_tables(null_key_tables).groupBy(spark_partition_id()).count()
    )
    assert [row["count"] for row in partition_counts_df.collect()] == [10_000] * 8


def test_preview_returns_first_rows_without_materializing_full_join(spark):
    null_key_df = spark.range(100_000).selectExpr(
        "string(NULL) AS order_id", "double(id) AS number"
    )
    tables = make_source_tables(
        [("z", "c", None)],
        [("z", "p", 5.0)],
        [("p", None)],
        [("c", None, None)],
        [("z", 7.0)],
    )
    null_key_tables = tables._replace(
        orders=tables.orders.union(
            null_key_df.selectExpr("order_id", "'c'", "string(number)")
        ),
        items=tables.items.union(null_key_df.selectExpr("order_id", "'p'", "number")),
        payments=tables.payments.union(null_key_df),
    )
    preview_df = preview_raw_join(null_key_tables, 3).select(
        "order_id", "order_purchase_timestamp", "price", "payment_value"
    )
    assert collect_rows(preview_df) == [
        ("z", None, 5.0, 7.0),
        (None, "0.0", 0.0, 0.0),
        (None, "0.0", 0.0, 1.0),
    ]


def test_late_payment_merge_inserts_new_states_and_is_idempotent(spark, tmp_path, shop):
    gold = Table(spark, str(tmp_path))
    gold.overwrite(revenue_by_state(fact_orders(shop)))
    for _ in range(2):
        merge_late_payments(
            gold,
            shop,
            make_df(PAYMENTS.schema, [("o1", -5.0), ("o4", None)]),
            Batch("late", 7),
        )
        assert_same_rows(gold.read(), [("AA", 50.0), ("BB", 10.0), (None, None)])


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(spark, tmp_path):
    orders_table = OrdersTable(Table(spark, str(tmp_path)))
    orders_table.load(
        make_df(
            "shop_orders",
            [
                {"order_id": order_id}
                for order_id in ("o1", "o1", "o2", "o3", "o3", None)
            ],
        )
    )
    newer_df = make_changes_df(
        (1, "o1", "upsert", "new", 9), (2, "o2", "delete", None, 9)
    )
    for batch_df in (
        newer_df,
        make_changes_df((3, "o1", "upsert", "old", 8), (0, "o2", "upsert", "old", 9)),
        newer_df,
    ):
        orders_table.merge(batch_df)
    expected = [("o1", "new"), ("o3", None), ("o3", None), (None, None)]
    assert_same_rows(orders_table.current().select("order_id", "customer_id"), expected)


def test_replayed_and_stale_changes_leave_silver_unchanged(spark, tmp_path, shop):
    silver = Table(spark, str(tmp_path / "silver"))
    orders_table = OrdersTable(Table(spark, str(tmp_path / "book")))
    silver.overwrite(fact_orders(shop))
    newer_df = make_changes_df(
        (1, "o1", "delete", None, 9), (2, "o2", "upsert", "c1", 9)
    )
    for batch_df in (
        newer_df,
        newer_df.union(make_changes_df((3, "o1", "upsert", "c2", 8))).filter(
            "change_id > 1"
        ),
    ):
        merge_into_silver(silver, orders_table, shop, batch_df)
        assert_same_rows(
            silver.read().select("order_id", "customer_state"),
            [("o2", "AA"), ("o3", "BB")],
        )


def test_retries_step_after_transient_failure(spark, tmp_path):
    divisors = iter([0, 1])
    journal = RunJournal(spark, str(tmp_path))
    run_steps({"flaky": lambda: 1 / next(divisors), "after": lambda: None}, journal)
    assert (
        journal.attempts("flaky"),
        journal.attempts("after"),
        journal.succeeded("after"),
    ) == (2, 1, True)


def test_run_resumes_from_failed_step(spark, tmp_path, csv_folder, monkeypatch):
    uploads_dir = str(csv_folder)
    lake = DataLake(spark, str(tmp_path / "lake"))
    with monkeypatch.context() as patch, pytest.raises(
        StepFailedError, match="transform_silver"
    ):
        patch.setattr(
            "cartlake.plans.lake.fact_orders",
            lambda tables: tables.items.selectExpr("1 / (price - 20) AS x"),
        )
        lake.run(uploads_dir, "night")
    assert [lake.journal("night").attempts(step) for step in STEPS] == [1, 1, 2, 0]
    assert not lake.silver.exists() and not lake.gold.exists()

    resumed_lake = DataLake(spark, str(tmp_path / "lake"))
    resumed_lake.run(uploads_dir, "night")
    expected = [(1, 1, 5, None), (2, 1, 7, None), (3, 3, 2, 60.0), (4, 1, 1, 60.0)]
    assert_same_rows(resumed_lake.run_report("night").drop("step"), expected)


def test_rerun_loads_current_folder_contents_without_duplicating_silver(
    spark, tmp_path, csv_folder
):
    lake = DataLake(spark, str(tmp_path / "lake"))
    (csv_folder / "closed").mkdir()
    (csv_folder / "closed" / "payments.csv").write_text(
        "order_id,payment_value\no1,1000\n"
    )
    lake.run(str(csv_folder))
    (csv_folder / "closed" / "payments.csv").write_text("")
    (csv_folder / "payments.csv").write_text("order_id,payment_value\no1,99\n")
    os.utime(csv_folder / "payments.csv", (1, 1))
    lake.run(str(csv_folder))
    assert collect_rows(lake.sizes()) == [(6, 2, 1, 198.0)]


def test_run_fails_on_missing_file_but_accepts_empty_file(spark, tmp_path, csv_folder):
    lake = DataLake(spark, str(tmp_path / "lake"))
    lake.run(str(csv_folder))
    (csv_folder / "payments.csv").rename(csv_folder / "order_payments.csv")
    with pytest.raises(StepFailedError, match="no file for payments"):
        lake.run(str(csv_folder))
    assert collect_rows(lake.sizes()) == [(7, 2, 1, 60.0)]
    (csv_folder / "payments.csv").touch()
    lake.run(str(csv_folder))
    assert collect_rows(lake.sizes()) == [(5, 0, 0, None)]


def test_loads_bronze_from_typed_tables(spark, tmp_path, shop):
    lake = DataLake(spark, str(tmp_path))
    lake.bronze.load(shop)
    assert_same_rows(lake.bronze.tables().stacked(), shop.stacked())


def test_cli_loads_bronze_directly_from_files(spark, tmp_path, csv_folder):
    (csv_folder / "products.csv").write_text("size.`cm`,product_id\n7,p1\n")
    root = str(tmp_path / "lake")
    main(
        [
            "load",
            "--root",
            root,
            *(
                f"--{name.replace('_', '-')}={csv_folder / name}.csv"
                for name in CSV_FILES
            ),
        ]
    )
    main(
        [
            "refresh",
            "--root",
            root,
            "--step",
            "transform_silver",
            "--step",
            "aggregate_gold",
        ]
    )
    lake = DataLake(spark, root)
    source_uri = f"file:{csv_folder}/products.csv"
    assert lake.bronze.table(PRODUCTS).collect() == [
        ("p1", None, {"size.`cm`": "7"}, source_uri, 1)
    ]
    assert (
        collect_rows(lake.gold.read()) == [("AA", 60.0)]
        and lake.bronze.rejected().isEmpty()
    )


def test_cli_runs_steps_separately_and_accepts_custom_file_names(
    tmp_path, csv_folder, capsys
):
    (csv_folder / "refunds.csv").write_text("order_id,payment_value\no1,-10\n")
    refresh_args = ["refresh", "--root", str(tmp_path / "lake")]
    main(
        [
            *refresh_args,
            "--csv-folder",
            str(csv_folder),
            "--file",
            "refunds.csv=payments",
            "--step",
            "ingest_datalake",
        ]
    )
    main([*refresh_args, *(f"--step={step}" for step in reversed(STEPS[1:]))])
    assert "|AA|40.0|" in capsys.readouterr().out.replace(" ", "")


def test_cli_publishes_gold_over_jdbc(spark, tmp_path, csv_folder):
    """Derby runs embedded in the session's JVM, so no server or port is needed."""
    url = "jdbc:derby:memory:published;create=true"
    db_args = [
        "--db-url",
        url,
        "--db-option",
        "createTableColumnTypes=customer_state VARCHAR(2)",
    ]
    main(
        [
            "refresh",
            "--root",
            str(tmp_path / "lake"),
            "--csv-folder",
            str(csv_folder),
            *db_args,
        ]
    )
    assert collect_rows(spark.read.jdbc(url, "revenue_by_state")) == [("AA", 60.0)]


def test_cli_lists_and_runs_jobs(spark, tmp_path, sample_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(
        [
            "run",
            "preview_orders",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_cli_stream_processes_new_files_after_compaction(spark, tmp_path, capsys):
    stream_args = [
        "stream",
        "order_state",
        "--data",
        str(tmp_path),
        "--root",
        str(tmp_path / "lake"),
    ]
    job = OrderState(spark, str(tmp_path / "lake"))
    changes_path = str(tmp_path / "order_changes.parquet")
    make_changes_df(
        (1, "o1", "upsert", "first", 1), (2, "o2", "delete", None, 9)
    ).write.parquet(changes_path)
    main(stream_args)
    main(["compact", job.states.path])
    assert capsys.readouterr().out.split() == [
        f"{job.states.path}/_versions/table_version=1"
    ]
    make_changes_df(
        (3, "o1", "upsert", "second", 2), (4, "o2", "upsert", "stale", 8)
    ).write.parquet(changes_path, "append")
    main(stream_args)
    assert collect_rows(job.result().select("order_id", "customer_id")) == [
        ("o1", "second")
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        "run preview_orders --data x --root y",
        "refresh --root x",
        "refresh --root x --uploads y --file a.csv=nothing",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
