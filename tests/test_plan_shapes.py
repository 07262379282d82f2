"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import re

import pytest

from cartlake.operators.joins import lookup_join
from cartlake.plans.bronze import BronzeLayer
from cartlake.plans.entities import deduplicate_by_key
from cartlake.plans.gold import revenue_by_state
from cartlake.plans.silver import fact_orders
from cartlake.reports.products import top_by_state
from cartlake.session import apply_tuning
from cartlake.sinks.scratch import materialize_bucketed
from cartlake.sinks.table import Batch, Table
from cartlake.sources.catalog import SOURCES, SourceTables
from cartlake.sources.exports import read_sources
from cartlake.streaming.layers import GoldRevenue
from cartlake.streaming.payments import PaymentMatch
from cartlake.streaming.touched import (
    build_slot_key_filter,
    build_key_filter,
    filter_by_batch_keys,
)
from tests.stages import stages_of
from tests.tables import make_df


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and using a 10 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    apply_tuning(session)
    return session


def skewed_key_expr(name):
    return f"string(IF(id % 3 = 0, 1, id)) AS {name}"


def test_lookup_join_handles_skew_between_aggregations(as_if_large, plan_of):
    range_df = as_if_large.range(0, 30_000, 1, 4)
    skewed_df = range_df.selectExpr(skewed_key_expr("key"), "rand(1) AS x")
    lookup_df = range_df.selectExpr("string(id) AS key", "id")
    assert "skew=true" in plan_of(
        lookup_join(skewed_df, deduplicate_by_key(lookup_df, "key"), "key")
        .groupBy("key")
        .sum("x", "id")
    )


def test_every_silver_join_handles_skew(as_if_large, plan_of):
    range_df = as_if_large.range(0, 30_000, 1, 4)
    purchase_time = "string(timestamp_micros(abs(xxhash64(id)) DIV 10000)) AS order_purchase_timestamp"
    tables = SourceTables(
        range_df.selectExpr(
            "string(IF(id % 3 = 1, 3, id)) AS order_id",
            skewed_key_expr("customer_id"),
            purchase_time,
        ),
        range_df.selectExpr(
            "string(IF(id % 3 = 2, 2, id)) AS order_id",
            skewed_key_expr("product_id"),
            "rand(1) AS price",
        ),
        range_df.selectExpr(
            "string(id) AS product_id", "'toys' AS product_category_name"
        ),
        range_df.selectExpr(
            "string(id) AS customer_id",
            "'north' AS customer_city",
            "'AA' AS customer_state",
        ),
        range_df.selectExpr("string(id) AS order_id", "rand(2) AS payment_value"),
    )
    assert plan_of(fact_orders(tables)).count("skew=true") == 4


def test_gold_prunes_silver_columns_and_partially_aggregates_before_shuffle(
    spark, sample_dir, tmp_path, plan_of
):
    silver = Table(spark, str(tmp_path))
    silver.overwrite(fact_orders(read_sources(spark, sample_dir)))
    plan = plan_of(revenue_by_state(silver.read()))
    assert "ReadSchema: struct<customer_state:string,payment_value:double>" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan and "Join" not in plan


def test_top_products_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(top_by_state(fact_orders(read_sources(spark, sample_dir))))
    assert re.search(r"WindowGroupLimit .* Partial", plan) and "Python" not in plan


def count_scanned_rows(df) -> int:
    """Return the number of rows decoded by the scan. The plan must have a single scan and no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_batch_with_late_arriving_row_skips_most_of_history(spark, tmp_path):
    df = spark.range(0, 2_000_000, 1, 2).selectExpr(
        "id DIV 100000 AS slot", "'o' || id AS order_id"
    )
    history = Table(spark, str(tmp_path), sort_by=["slot", "order_id"])
    history.overwrite(df)
    batch_keys = df.filter("order_id = 'o7' OR (slot = 19 AND order_id >= 'o199')")
    matched_df = history.read(keys=build_slot_key_filter(batch_keys, "order_id"))
    assert matched_df.count() == 100_001 and count_scanned_rows(matched_df) <= 140_000


def test_bucketed_side_is_not_shuffled_and_small_batch_prunes_buckets(
    as_if_large, plan_of
):
    orders = as_if_large.range(0, 50_000, 1, 4).selectExpr(
        "string(id) AS order_id", "id AS amount"
    )
    bucketed_df = materialize_bucketed(orders, "order_id", n_rows=10**9)
    large_batch_plan = plan_of(
        filter_by_batch_keys(bucketed_df, orders.filter("amount < 9000"), "order_id")
    )
    assert (
        large_batch_plan.count("Exchange") == 1 and "Bucketed: true" in large_batch_plan
    )
    assert "SelectedBucketsCount: 1 out of 8" in plan_of(
        filter_by_batch_keys(bucketed_df, orders.filter("amount = 1"), "order_id")
    )
    assert not as_if_large.catalog.listTables()


def test_key_filter_includes_keys_after_long_run_of_duplicates(spark):
    batch_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "CASE WHEN id < 49998 THEN '0' WHEN id = 49998 THEN '7' END AS key"
    )
    stored_df = spark.range(10).selectExpr("string(id) AS key")
    assert stored_df.filter(build_key_filter(batch_df, "key")).collect() == [
        ("0",),
        ("7",),
    ]


def test_payment_batch_shuffles_only_its_own_aggregates(as_if_large, tmp_path):
    as_if_large.conf.set(
        "spark.sql.shuffle.partitions", 2 * as_if_large.sparkContext.defaultParallelism
    )
    id_exprs = (
        f"string(id) AS {name}" for name in ("order_id", "customer_id", "product_id")
    )
    df = as_if_large.range(0, 50_000, 1, 2).selectExpr(
        "id", *id_exprs, "'AA' AS customer_state", "1D AS payment_value"
    )
    job = GoldRevenue(as_if_large, str(tmp_path), SourceTables(*[df] * len(SOURCES)))
    payments = as_if_large.range(0, 9000, 1, 2).selectExpr(
        skewed_key_expr("order_id"), "1D AS payment_value"
    )
    with stages_of(as_if_large) as stages:
        job.apply(payments, Batch("payments", 0))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 13_000
    assert job.result().collect() == [("AA", 9000.0)]


def test_payment_match_reads_stored_events_once(as_if_large, tmp_path):
    job = PaymentMatch(as_if_large, str(tmp_path))
    event_time = "TIMESTAMP_NTZ '1970-01-01' AS at"

    def count_rows_read(batch_id, paid):
        events = as_if_large.range(10_000).selectExpr(
            "string(id) AS order_id", event_time, f"{paid} AS paid", "0L AS slot"
        )
        with stages_of(as_if_large) as stages:
            job.apply(events, Batch("events", batch_id))
        return sum(stage.inputRecords() for stage in stages)

    # Reads the batch and its materialized copy.
    assert count_rows_read(0, paid=False) <= 20_000
    # Also reads the earlier events, plus three passes to list, count and join the batch's (slot, key) pairs.
    assert count_rows_read(1, paid=True) <= 60_000
    assert job.result().groupBy("status").count().collect() == [("paid", 10_000)]


def test_task_writing_every_bronze_partition_does_not_buffer_records(spark, tmp_path):
    content = "order_id,note\no1,one,cell too many\n" + "o2,fine\n" * 5000
    files = make_df(
        "file_name string, upload_id bigint, table_name string, n_bytes bigint, content string",
        [
            (f"{source.name}.csv", 1, source.name, len(content), content)
            for source in SOURCES
        ],
    )
    bronze = BronzeLayer(spark, str(tmp_path))
    with stages_of(spark) as stages:
        bronze.refresh(files.coalesce(1))
    assert max(stage.peakExecutionMemory() for stage in stages) < len(content)
    assert bronze.load_report().select("n_loaded", "n_rejected").collect() == [
        (5000, 1)
    ] * len(SOURCES)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
