"""Tests for load monitoring and spelling checks against known expected results."""

from datetime import date, timedelta

from cartlake.quality.monitoring import (
    compute_arrival_lags,
    find_changed_orders,
    detect_volume_anomalies,
)
from cartlake.quality.spelling import find_misspelled_cities
from tests.comparing import assert_same_rows
from tests.tables import ts, make_df


def test_arrival_lag_uses_first_load_of_duplicate_payment():
    def make_payment(seq, loaded_at):
        return (
            "o1",
            seq,
            "card",
            1,
            10.0,
            ts("2024-01-31 23:00"),
            loaded_at and ts(loaded_at),
        )

    rows = [
        make_payment(1, "2024-02-01"),
        make_payment(1, "2024-02-09"),
        make_payment(2, "2024-02-05"),
        make_payment(3, None),
    ]
    expected = [
        (date(2024, 1, 1), 1, 1, 10.0, 0.5),
        (date(2024, 1, 1), 5, 1, 10.0, 1.0),
    ]
    assert_same_rows(compute_arrival_lags(make_df("order_payments", rows)), expected)


def test_alerts_on_missing_and_duplicate_loads_but_not_weekend_dips():
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(50)]
    volumes = {day: 15 if day.weekday() >= 5 else 60 for day in days} | {
        days[30]: 0,
        days[38]: 120,
        days[3]: 200,
    }
    orders = [
        {"order_purchase_timestamp": str(day)}
        for day, n_rows in volumes.items()
        for _ in range(n_rows)
    ]
    alerts = detect_volume_anomalies(make_df("shop_orders", [*orders, {}]))
    assert_same_rows(
        alerts, [(days[30], 0, 60.0, "drop"), (days[38], 120, 60.0, "spike")]
    )


def test_ongoing_outage_is_reported_through_as_of_date():
    orders = [
        {"order_purchase_timestamp": f"2024-01-{day:02}"}
        for day in range(1, 31)
        for _ in range(20)
    ]
    alerts = detect_volume_anomalies(make_df("shop_orders", orders), as_of="2024-02-01")
    assert_same_rows(
        alerts,
        [(date(2024, 1, 31), 0, 20.0, "drop"), (date(2024, 2, 1), 0, 20.0, "drop")],
    )


def test_changed_orders_detect_row_count_changes_but_ignore_rounding_error():
    schema = "order_id string, payment_value double"
    before = make_df(
        schema,
        [
            ("same", 0.1 + 0.2),
            ("null", None),
            ("fewer", 1.0),
            ("fewer", 1.0),
            ("gone", 1.0),
        ],
    )
    after = make_df(
        schema, [("same", 0.3), ("null", None), ("fewer", 1.0), ("new", 1.0)]
    )
    expected = [
        ("fewer", "changed", 2, 1),
        ("gone", "left", 1, 0),
        ("new", "entered", 0, 1),
    ]
    assert_same_rows(find_changed_orders(before, after), expected)


def test_misspellings_are_edit_distance_one_from_frequent_city_in_same_state():
    # The city names and their typos are synthetic.
    one_edit = ["nortown", "norttowns", "xnorttown", "nortdown", "norttow"]
    two_edits = ["ortown", "notrtown", "nortdowns"]
    cities = [("AA", name) for name in ["Nórttown"] * 5 + one_edit + two_edits] + [
        ("BB", "nortown")
    ]
    actual = find_misspelled_cities(
        make_df("customer_state string, customer_city string", cities)
    )
    assert_same_rows(actual, [("AA", key, 1, "norttown", 5) for key in one_edit])


def test_long_city_names_are_compared_without_truncation():
    name = "abcdefghij" * 10_000
    one_edit = name[:77_777] + name[77_778:]
    two_edits = name[:-2]
    cities = [(None, city) for city in [name] * 5 + [one_edit, two_edits]]
    actual = find_misspelled_cities(
        make_df("customer_state string, customer_city string", cities)
    )
    assert_same_rows(actual, [(None, one_edit, 1, name, 5)])
