"""Tests that streaming export directories in place, one file per micro-batch, gives the same results as a backfill."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from cartlake.jobs import build_stream
from cartlake.plans import sql as plans_sql
from cartlake.session import run_concurrently
from cartlake.sources.exports import SCHEMAS
from cartlake.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    "silver_append": plans_sql.SILVER_FACT_ORDERS,
    "gold_revenue": plans_sql.GOLD_REVENUE_BY_STATE,
    "hourly_payments": streaming_sql.HOURLY_PAYMENTS,
    "payment_match": streaming_sql.ORDER_PAYMENT_MATCH,
    "order_state": streaming_sql.ORDER_STATE,
    "stalled_orders": streaming_sql.STALLED_ORDERS,
    "customer_sessions": streaming_sql.CUSTOMER_SESSIONS,
}


@pytest.fixture(scope="module")
def whole_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def results(spark, whole_dir, tmp_path_factory):
    """Run each stream on tables split round-robin into three files, compacting stored tables after the second batch."""
    folder = tmp_path_factory.mktemp("following")
    for name in SCHEMAS:
        table = pq.read_table(f"{whole_dir}/{name}.parquet")
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], folder / f"{name}.parquet" / f"{part}.parquet"
            )

    def run_stream(name):
        job = build_stream(name, spark, str(folder), str(folder / "lake"))
        job.compact_every = 2
        job.follow(str(folder), files_per_batch=1).awaitTermination()
        return job.result()

    return dict(
        zip(
            REFERENCE_SQL,
            run_concurrently(
                spark, [partial(run_stream, name) for name in REFERENCE_SQL]
            ),
        )
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_file_stream_matches_reference_sql(results, whole_dir, name):
    assert_matches_sql(results[name], REFERENCE_SQL[name], whole_dir)
