"""Tests that compare sketch estimates and the sampled extract with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cartlake.plans.sql import UNIQUE_CUSTOMERS, facts
from cartlake.quality.sampling import sample_customers
from cartlake.reports.sketches import (
    build_buyer_sketches,
    estimate_distinct_buyers,
    find_hot_keys,
)
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.tables import read_export_rows, make_df


@pytest.mark.parametrize("job", ["approx_distinct_buyers"])
def test_distinct_buyer_estimates_are_within_tolerance(result, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT ['month', 'category', 'total'][1 + grouping(category) + grouping(order_month)], category,
                   order_month, count(*), count(DISTINCT customer_id)
            FROM (SELECT product_category_name AS category, date_trunc('month', order_date)::DATE AS order_month, *
                  FROM {facts()} WHERE order_date IS NOT NULL)
            GROUP BY ROLLUP (category, order_month) HAVING count(*) > 0"""
    )
    buyer_counts = {row[:4]: row[4] for row in exact.fetchall()}
    estimates = collect_rows(result)
    assert_same_rows([row[:4] for row in estimates], buyer_counts)
    assert all(
        abs(row[4] - buyer_counts[row[:4]]) <= max(2, 0.05 * buyer_counts[row[:4]])
        for row in estimates
    )


def test_merged_sketches_count_returning_buyers_once(spark):
    sales_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS customer_id",
        "'toys' AS product_category_name",
        "make_date(2024, 1 + id % 3, 1) AS order_date",
    )
    estimates = [
        row.approx_buyers
        for row in estimate_distinct_buyers(build_buyer_sketches(sales_df)).collect()
    ]
    assert len(estimates) == 5 and all(
        95_000 <= estimate <= 105_000 for estimate in estimates
    )


@pytest.mark.parametrize("job", ["approx_price_quantiles"])
def test_price_quantiles_are_observed_values_within_rank_error(result, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT category, list(price ORDER BY price) FROM order_items
           LEFT JOIN (SELECT product_id, min(product_category_name) AS category FROM products GROUP BY 1)
           USING (product_id) WHERE isfinite(price) GROUP BY 1"""
    )
    prices = dict(exact.fetchall())
    estimates = collect_rows(result)
    assert_same_rows(
        [row[:2] for row in estimates],
        [(category, len(values)) for category, values in prices.items()],
    )
    for category, n, *quantiles in estimates:
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(prices[category], price) + 1,
                bisect_right(prices[category], price) + 1,
            )
            assert any(abs(rank - probability * n) <= 0.002 * n + 1 for rank in ranks)


def assert_hot_key_estimates(hot_keys, exact_counts):
    n = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.005 * n} <= {
        key for _, key, _, _ in hot_keys
    }
    for _, key, estimate, total in hot_keys:
        assert (
            total == n
            and exact_counts[key] >= 0.004 * n
            and abs(estimate - exact_counts[key]) <= 0.001 * n
        )


@pytest.mark.parametrize("job", ["approx_bestsellers"])
def test_finds_bestsellers(result, data_dir):
    hot_keys = collect_rows(result)
    for column in ("product_id", "seller_id"):
        exact_counts = Counter(
            row[column]
            for row in read_export_rows(data_dir, "order_items")
            if row[column] is not None
        )
        assert_hot_key_estimates(
            [row for row in hot_keys if row[0] == column], exact_counts
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "string(IF(id % 200 < 30, id % 200, id)) AS key"
    )
    assert_hot_key_estimates(
        collect_rows(find_hot_keys(df, ["key"])),
        Counter(key for (key,) in collect_rows(df)),
    )


@pytest.mark.parametrize("job", ["sample_linked_extract"])
def test_extract_samples_ten_percent_per_state_with_related_rows(result, data_dir):
    population = connect_duckdb(data_dir).sql(f"""SELECT customer_id, customer_state,
                   (SELECT count(*) FROM shop_orders WHERE customer_id = c.customer_id),
                   (SELECT count(*) FROM order_items
                    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE customer_id = c.customer_id)),
                   (SELECT count(*) FROM order_payments
                    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE customer_id = c.customer_id))
            FROM {UNIQUE_CUSTOMERS} c""").fetchall()
    sample = collect_rows(result)
    assert Counter(sample) <= Counter(population)
    state_counts = Counter(row[1] for row in population)
    assert Counter(row[1] for row in sample) == {
        state: math.ceil(count / 10) for state, count in state_counts.items()
    }


def test_customer_sampling_ignores_row_order_and_duplicates():
    rows = [(f"c{i:03}", None, None, "AA") for i in range(200)]
    sample = collect_rows(sample_customers(make_df("customers", rows)))
    assert_same_rows(
        sample_customers(make_df("customers", rows[::-1] + rows[:50])), sample
    )
    assert sorted(sample) != [row[:1] for row in rows[:20]]
