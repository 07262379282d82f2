"""Tests for late data and mid-batch crash recovery. Full-table results are checked against SQL separately."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.sinks.table import Table
from cartlake.sources.catalog import ITEMS, ORDERS, PAYMENTS, SOURCES, SourceTables
from cartlake.streaming.layers import GoldRevenue, SilverAppend
from cartlake.streaming.orders import CustomerSessions, StalledOrders
from cartlake.streaming.payments import HourlyPayments, PaymentMatch
from tests.comparing import assert_same_rows
from tests.tables import ts, make_df

NOON = ts("2025-01-01 12:00")


def after_noon(**offset):
    return NOON + timedelta(**offset)


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Return a helper that crashes a job right after its first commit, then resumes with a new instance."""

    def run(job_factory, *batches):
        original_write = Table._write

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            job_factory().replay(*([batch] for batch in batches))
        return job_factory().replay(*([batch.limit(0)] for batch in batches))

    return run


@pytest.fixture
def shop():
    source_rows = (
        [("o1", "c1", None)],
        [("o1", "p1", 1.0)] * 2,
        [("p1", "toys")],
        [("c1", "north", "AA")],
        [("o1", 30.0)],
    )
    return SourceTables(
        *(make_df(source.schema, rows) for source, rows in zip(SOURCES, source_rows))
    )


def test_silver_keeps_duplicate_items_but_skips_replayed_batch(
    spark, tmp_path, shop, crash_then_resume
):
    items_df = make_df(ITEMS.schema, [("o1", "p1", 5.0)] * 2)
    facts_df = crash_then_resume(
        lambda: SilverAppend(spark, str(tmp_path), shop), items_df
    )
    assert_same_rows(facts_df.select("price", "payment_value"), [(5.0, 30.0)] * 2)


def test_gold_counts_replayed_batch_once(spark, tmp_path, shop, crash_then_resume):
    initial_df = GoldRevenue(spark, str(tmp_path), shop).replay(
        [make_df(PAYMENTS.schema, [("o1", 25.0)])]
    )
    resumed_df = crash_then_resume(
        lambda: GoldRevenue(spark, str(tmp_path), shop),
        make_df(PAYMENTS.schema, [("o1", 5.0)]),
    )
    assert_same_rows(initial_df.union(resumed_df), [("AA", 50.0), ("AA", 60.0)])


@pytest.mark.parametrize("n_unknown", [0, 5000])
def test_gold_fans_out_on_duplicate_join_keys_and_never_matches_null_keys(
    spark, tmp_path, n_unknown
):
    order_customers = [
        ("o1", "c1"),
        ("o1", "c1"),
        ("o1", "c2"),
        ("o2", "c3"),
        ("o3", "c4"),
        ("unpaid", "c5"),
        (None, "c1"),
    ]
    customer_states = [
        ("c1", "AA"),
        ("c2", None),
        ("c3", "BB"),
        ("c4", "CC"),
        ("c5", "DD"),
        (None, "EE"),
    ]
    source_rows = (
        [(order_id, customer_id, None) for order_id, customer_id in order_customers],
        [
            (order_id, product_id, 1.0)
            for order_id in ("o1", "o2", "o3", "unpaid", None)
            for product_id in ("p1", None)
        ],
        [("p1", "toys"), ("p1", "games"), (None, "toys")],
        [(customer_id, None, state) for customer_id, state in customer_states],
        [],
    )
    tables = SourceTables(
        *(make_df(source.schema, rows) for source, rows in zip(SOURCES, source_rows))
    )
    unmatched_payments = [(f"unknown {i}", 1.0) for i in range(n_unknown)]
    batches = [
        [("o1", 5.0), ("o1", 5.0), (None, 7.0), ("o2", None), *unmatched_payments],
        [],
        [("o1", 1.0), ("o3", math.nan)],
    ]
    gold_df = GoldRevenue(spark, str(tmp_path), tables).replay(
        [make_df(PAYMENTS.schema, batch) for batch in batches]
    )
    assert_same_rows(
        gold_df, [("AA", 44.0), (None, 22.0), ("BB", None), ("CC", math.nan)]
    )


def make_payment(sequence_number, value, paid_at, loaded_at=None):
    return "o1", sequence_number, " Card", None, value, paid_at, loaded_at


def test_hourly_totals_deduplicate_payments_and_include_late_arrivals(
    spark, tmp_path, crash_then_resume
):
    HourlyPayments(spark, str(tmp_path)).replay(
        [make_df("order_payments", [make_payment(1, 10.0, NOON, NOON)])]
    )
    one_year_later = after_noon(days=365)
    batch_df = make_df(
        "order_payments",
        [
            make_payment(1, 10.0, NOON, one_year_later),
            make_payment(2, 5.0, after_noon(minutes=59), one_year_later),
        ],
    )
    assert_same_rows(
        crash_then_resume(lambda: HourlyPayments(spark, str(tmp_path)), batch_df),
        [(NOON, "card", 2, 15.0)],
    )


def test_payment_matches_orders_regardless_of_arrival_order(
    spark, tmp_path, crash_then_resume
):
    def make_orders_df(*timestamps):
        return make_df(
            ORDERS.schema, [("o1", None, str(timestamp)) for timestamp in timestamps]
        )

    paid_at = after_noon(hours=72)
    unpaid_df = PaymentMatch(spark, str(tmp_path)).replay(
        [make_orders_df(NOON)], [make_df("order_payments", [])]
    )
    assert_same_rows(unpaid_df, [("o1", NOON, None, "unpaid")])
    out_of_window_times = [
        after_noon(microseconds=-1),
        after_noon(hours=72, microseconds=1),
    ]
    payments_df = make_df(
        "order_payments", [make_payment(1, 9.0, paid_at), make_payment(2, -9.0, NOON)]
    )
    matches_df = crash_then_resume(
        lambda: PaymentMatch(spark, str(tmp_path)),
        make_orders_df(paid_at, *out_of_window_times),
        payments_df,
    )
    expected = [("o1", timestamp, paid_at, "paid") for timestamp in (NOON, paid_at)]
    assert_same_rows(
        matches_df,
        expected
        + [("o1", timestamp, None, "unpaid") for timestamp in out_of_window_times],
    )


def test_payment_match_ignores_null_malformed_and_duplicate_rows_across_batches(
    spark, tmp_path
):
    order_times = [
        NOON,
        after_noon(seconds=10),
        after_noon(seconds=20),
        after_noon(minutes=9),
    ]
    order_rows = [("o1", None, str(timestamp)) for timestamp in order_times] + [
        (None, None, str(NOON)),
        ("o2", None, "soon"),
    ]
    orders_df = make_df(ORDERS.schema, order_rows * 2 + [("o3", None, None)])
    payment_rows = [
        make_payment(1, 9.0, order_times[1]),
        make_payment(2, 9.0, after_noon(minutes=5)),
        make_payment(3, 9.0, None),
        make_payment(4, None, NOON),
    ]
    payments_df = make_df(
        "order_payments", payment_rows * 2 + [{"payment_value": 9.0, "paid_at": NOON}]
    )
    feeds = ([df.limit(0), df, df] for df in (orders_df, payments_df))
    outcomes = [
        (order_times[1], "paid"),
        (order_times[1], "paid"),
        (after_noon(minutes=5), "paid"),
        (None, "unpaid"),
    ]
    expected = [
        ("o1", timestamp, *outcome) for timestamp, outcome in zip(order_times, outcomes)
    ]
    assert_same_rows(PaymentMatch(spark, str(tmp_path)).replay(*feeds), expected)


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_change(
    spark, tmp_path, crash_then_resume
):
    def make_change_df(change_id, order_id, status, hours):
        return make_df(
            "order_changes",
            [
                (
                    change_id,
                    order_id,
                    "upsert",
                    None,
                    status,
                    None,
                    after_noon(hours=hours),
                    NOON,
                )
            ],
        )

    job = StalledOrders(spark, str(tmp_path))
    assert job.replay(
        [
            make_change_df(1, "quiet", "created", 0).union(
                make_change_df(2, "busy", "delivered", 120)
            )
        ]
    ).isEmpty()
    alerts_df = crash_then_resume(
        lambda: StalledOrders(spark, str(tmp_path)),
        make_change_df(3, "busy", "returned", 121),
    )
    assert_same_rows(alerts_df, [(1, "quiet", "created", after_noon(hours=120), None)])
    assert job.replay([make_change_df(4, "quiet", "delivered", 120)]).isEmpty()


def test_compaction_preserves_state_for_later_batches(spark, tmp_path):
    job = PaymentMatch(spark, str(tmp_path))
    job.compact_every = 1
    orders_df = make_df(ORDERS.schema, [("o1", None, str(NOON))])
    payments_df = make_df("order_payments", [make_payment(1, 9.0, NOON)])
    assert_same_rows(
        job.replay(
            [orders_df, orders_df.limit(0)], [payments_df.limit(0), payments_df]
        ),
        [("o1", NOON, NOON, "paid")],
    )
    assert len(job.matches.expired_folders()) == 3


def test_late_order_merges_two_sessions(spark, tmp_path, crash_then_resume):
    def make_orders_df(*minutes):
        return make_df(
            ORDERS.schema,
            [
                (f"o{minute}", "c1", str(after_noon(minutes=minute)))
                for minute in minutes
            ],
        )

    assert (
        CustomerSessions(spark, str(tmp_path))
        .replay([make_orders_df(0, 60, 91)])
        .count()
        == 3
    )
    sessions_df = crash_then_resume(
        lambda: CustomerSessions(spark, str(tmp_path)), make_orders_df(30, 60)
    )
    assert_same_rows(
        sessions_df,
        [
            ("c1", NOON, after_noon(minutes=60), 3),
            ("c1", after_noon(minutes=91), after_noon(minutes=91), 1),
        ],
    )
