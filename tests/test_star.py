"""Tests that the star schema retains every order item and keeps surrogate keys stable across loads."""

import pytest

from cartlake.plans.sql import SALES_WITH_MEMBERS
from cartlake.plans.star import SalesStarSchema
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import make_df

DIMENSIONS = ("customer", "product", "seller")


@pytest.mark.parametrize("job", ["gold_star_schema"])
def test_facts_join_to_dimensions_on_unique_surrogate_keys(result, data_dir):
    assert_matches_sql(
        result.drop_columns([f"{dimension}_key" for dimension in DIMENSIONS]),
        SALES_WITH_MEMBERS,
        data_dir,
    )
    for dimension in DIMENSIONS:
        key_pairs = set(
            collect_rows(result.select([f"{dimension}_key", f"{dimension}_id"]))
        )
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )
        assert all(
            surrogate_key == 0 if natural_key is None else surrogate_key > 0
            for surrogate_key, natural_key in key_pairs
        )


def test_reload_preserves_surrogate_keys_and_replaces_facts(spark, tmp_path):
    def load_star_schema(*products):
        items_df = make_df(
            "order_items",
            [{"product_id": product_id} for product_id in ("a", "b", "z")],
        )
        products_df = make_df(
            "products",
            [
                {"product_id": product_id, "product_category_name": category}
                for product_id, category in products
            ],
        )
        star_schema = SalesStarSchema(spark, str(tmp_path))
        star_schema.load(
            items_df,
            make_df("shop_orders", []),
            make_df("customers", []),
            products_df,
            make_df("sellers", []),
        )
        return star_schema.joined().select(
            "product_key", "product_id", "product_category_name"
        )

    assert_same_rows(
        load_star_schema(("b", "toys"), ("z", "toys")),
        [(0, None, None), (1, "b", "toys"), (2, "z", "toys")],
    )
    assert_same_rows(
        load_star_schema(("a", "new"), ("z", "games")),
        [(3, "a", "new"), (1, "b", "toys"), (2, "z", "games")],
    )
