"""Tests that erasure purges deleted rows from all files, preserves shared orders and is idempotent."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake.plans.erasure import (
    BRONZE_TABLES,
    ErasableLayers,
    find_inactive_customers,
)
from cartlake.sinks.scratch import new_scratch_path
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import make_df


def write_layers(spark, root: str) -> ErasableLayers:
    orders = [
        ("expired order", "expired", "2023"),
        ("undated", "silent", "soon"),
        (None, "expired", None),
    ]
    orders += [
        ("shared", "expired", "2023-12-31 23:59:59"),
        ("shared", "active", "2024"),
    ]
    order_ids = ["expired order", "shared", "orphan", None]
    rows_by_table = {
        "shop_orders": [
            dict(zip(("order_id", "customer_id", "order_purchase_timestamp"), row))
            for row in orders
        ],
        "order_items": [
            {"order_id": order_id, "product_id": "p", "price": 1.0}
            for order_id in order_ids
        ],
        "order_payments": [
            {"order_id": order_id, "payment_value": 5.0} for order_id in order_ids
        ],
        "order_reviews": [{"order_id": order_id} for order_id in order_ids],
        "customers": [
            {"customer_id": customer_id, "customer_state": "AA"}
            for customer_id in ("expired", "active", "silent", "new")
        ],
        "products": [{"product_id": "p"}],
    }
    layers = ErasableLayers(spark, root)
    layers.load({name: make_df(name, rows_by_table[name]) for name in BRONZE_TABLES})
    return layers


def erase_inactive(layers: ErasableLayers) -> list[str]:
    return layers.erase(
        find_inactive_customers(layers.bronze["shop_orders"].read(), "2024-01-01")
    )


def find_files_with_erased_rows(root: str) -> list[Path]:
    return [
        file
        for file in Path(root).rglob("*.parquet")
        if "expired" in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_rerun_completes_interrupted_erasure(spark, monkeypatch):
    root = new_scratch_path(spark, "lake")
    layers = write_layers(spark, root)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers.gold, "overwrite", lambda df: 1 / 0)
        erase_inactive(layers)
    assert erase_inactive(layers) == [] and find_files_with_erased_rows(root) == []
    expected = [
        ("shop_orders", 2, None),
        ("customers", 3, None),
        ("products", 1, None),
        ("order_reviews", 3, None),
    ]
    expected += [("order_items", 3, 3.0), ("order_payments", 3, 15.0)]
    expected += [("fact_orders", 1, 5.0), ("revenue_by_state", 1, 5.0)]
    assert_same_rows(layers.inventory(), expected)


def test_reports_all_remaining_copies_in_user_managed_storage(spark, tmp_path):
    layers = write_layers(spark, str(tmp_path))
    reported_paths = erase_inactive(layers)
    assert {
        f"file:{file.parent}" for file in find_files_with_erased_rows(str(tmp_path))
    } == set(reported_paths)
    assert collect_rows(layers.gold.read()) == [("AA", 5.0)]
