"""Tests for reports against hand-computed expected results."""

from datetime import date

from cartlake.plans.changes import build_status_history
from cartlake.quality.keys import compute_join_funnel
from cartlake.reports.customers import cohort_value
from cartlake.reports.delivery import status_durations
from cartlake.reports.products import seller_concentration
from tests.comparing import assert_same_rows
from tests.tables import ts, make_df
from tests.test_layers import make_source_tables


def test_cohort_value_deduplicates_orders_and_divides_by_cohort_size():
    facts = [("ann", "o1", "2024-01-05", 30.0)] * 2 + [("bo", "o2", "2024-01-31", 10.0)]
    facts += [("ann", "o3", "2024-03-01", 20.0), ("cy", "o4", "2024-03-09", 7.0)]
    schema = "customer_id string, order_id string, order_date timestamp_ntz, payment_value double"
    result = cohort_value(
        make_df(
            schema,
            [
                (customer_id, order_id, ts(day), amount)
                for customer_id, order_id, day, amount in facts
            ],
        )
    )
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert_same_rows(
        result,
        [
            (january, 0, 2, 40.0, 20.0),
            (january, 2, 2, 20.0, 30.0),
            (march, 0, 1, 7.0, 7.0),
        ],
    )


def test_seller_concentration_with_unequal_and_equal_shares():
    sales = [("p1", "s1", 1.0), ("p1", "s2", 2.0), ("p1", "s2", 1.0), ("p1", None, 9.0)]
    sales += [("p2", "s4", 5.0), ("p2", "s3", 5.0)]
    items = make_df("product_id string, seller_id string, price double", sales)
    products = make_df(
        "product_id string, product_category_name string",
        [("p1", "toys")] * 2 + [("p2", "tools")],
    )
    expected = [("toys", 2, 400, "s2", 0.75, 0.625), ("tools", 2, 1000, "s3", 0.5, 0.5)]
    assert_same_rows(seller_concentration(items, products), expected)


def test_status_durations_merge_repeated_statuses_and_skip_open_periods():
    events = [
        ("o1", "created", 0),
        ("o1", "created", 1),
        ("o1", "shipped", 2),
        ("o2", "created", 0),
        ("o2", "shipped", 6),
    ]
    events.append(("o2", "delivered", 7))
    changes = [
        (
            seq,
            order_id,
            "upsert",
            None,
            status,
            None,
            ts(f"2025-01-01 0{hour}:00"),
            None,
        )
        for seq, (order_id, status, hour) in enumerate(events)
    ]
    durations = status_durations(
        build_status_history(make_df("order_changes", changes))
    )
    assert_same_rows(
        durations, [("created", 2, 4.0, 2.0, 6.0), ("shipped", 1, 1.0, 1.0, 1.0)]
    )


def test_join_funnel_counts_dropped_rows_and_duplicate_key_fan_out():
    tables = make_source_tables(
        [("paid", "c", None), ("unpaid", "c", None), ("stranger", "x", None)],
        [
            ("paid", "twice", 1.0),
            ("x", "p", 1.0),
            ("paid", "x", 1.0),
            ("stranger", "p", 1.0),
            ("unpaid", "p", 1.0),
        ],
        [("p", None), ("twice", None), ("twice", None)],
        [("c", None, None)],
        [("paid", 1.0), ("paid", 2.0)],
    )
    expected = [(0, 5, 0, 0), (1, 4, 1, 0), (2, 4, 2, 1), (3, 3, 3, 1), (4, 2, 4, 1)]
    assert_same_rows(compute_join_funnel(tables).drop("table_name"), expected)
