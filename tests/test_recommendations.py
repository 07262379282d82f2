"""Tests that recommendations limit shuffle and write volume and are unchanged when histories are split across tasks."""

import random

from cartlake.models import recommendations
from cartlake.models.recommendations import recommend
from tests.comparing import assert_same_rows, collect_rows
from tests.stages import stages_of
from tests.tables import make_df


def generate_purchases(n_customers: int, n_products: int, basket_sizes: list[int]):
    rng = random.Random(5)
    baskets = {
        f"c{n}": rng.sample(range(n_products), rng.choice(basket_sizes))
        for n in range(n_customers)
    }
    orders = [
        {
            "order_id": customer,
            "customer_id": customer,
            "order_purchase_timestamp": "2024",
        }
        for customer in baskets
    ]
    items = [
        {"order_id": customer, "product_id": f"p{n}"}
        for customer, basket in baskets.items()
        for n in basket
    ]
    return make_df("shop_orders", orders), make_df("order_items", items)


def test_candidates_are_shuffled_once_and_never_materialized(spark):
    orders, items = generate_purchases(500, 200, [20])
    with stages_of(spark) as stages:
        recs = recommend(orders, items, "2024-10-01")
    n_candidates = 500 * 20 * 10
    assert recs.count() == 500 * 10
    assert sum(stage.outputRecords() for stage in stages) < n_candidates
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * n_candidates


def test_chunked_histories_produce_same_recommendations(monkeypatch):
    orders, items = generate_purchases(80, 60, [2, 8, 50, 58])
    expected = collect_rows(recommend(orders, items, "2024-10-01", 3))
    monkeypatch.setattr(recommendations, "_OWNED_PER_PORTION", 5)
    assert_same_rows(recommend(orders, items, "2024-10-01", 3), expected)
