"""Definitions of the five source tables that feed the bronze, silver and gold layers."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartlake.operators.joins import union_all

# Data types of all columns read by the silver layer.
DECLARED_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "order_purchase_timestamp": "string",
    "product_id": "string",
    "price": "double",
    "product_category_name": "string",
    "customer_city": "string",
    "customer_state": "string",
    "payment_value": "double",
}


@dataclass(frozen=True)
class Source:
    """A source table definition.

    ``name`` is the bronze table name and ``export`` is the marketplace export name. ``columns`` are the declared
    columns; the data may contain more. ``key`` is the primary key, whose uniqueness is not enforced.
    """

    name: str
    export: str
    columns: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {DECLARED_TYPES[column]}" for column in self.columns
        )


ORDERS = Source(
    "orders",
    "shop_orders",
    ("order_id", "customer_id", "order_purchase_timestamp"),
    ("order_id",),
)
ITEMS = Source(
    "order_items",
    "order_items",
    ("order_id", "product_id", "price"),
    ("order_id", "item_number"),
)
PRODUCTS = Source(
    "products", "products", ("product_id", "product_category_name"), ("product_id",)
)
CUSTOMERS = Source(
    "customers",
    "customers",
    ("customer_id", "customer_city", "customer_state"),
    ("customer_id",),
)
PAYMENTS = Source(
    "payments",
    "order_payments",
    ("order_id", "payment_value"),
    ("order_id", "payment_number"),
)

SOURCES = (ORDERS, ITEMS, PRODUCTS, CUSTOMERS, PAYMENTS)

# Maps a file's basename to its source table.
TABLE_BY_FILE = {f"{source.name}.csv": source.name for source in SOURCES}


class SourceTables(NamedTuple):
    """DataFrames for the five source tables, in ``SOURCES`` order, regardless of where they were read from."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    customers: DataFrame
    payments: DataFrame

    def declared(self) -> "SourceTables":
        """Select only the declared columns of each table."""
        return SourceTables(
            *(df.select(*source.columns) for source, df in zip(SOURCES, self))
        )

    def stacked(self) -> DataFrame:
        """Union all tables into ``table_name`` followed by every declared column, with nulls for missing columns."""
        return union_all(
            df.select(lit(s.name).alias("table_name"), *s.columns)
            for s, df in zip(SOURCES, self)
        )
