"""Sales star schema for reporting tools: three dimensions with stable surrogate keys and an item-level fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlake.functions.times import truncate_to_day
from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.ordering import ordered_scan
from cartlake.plans.entities import deduplicate_by_key, deduplicate_orders
from cartlake.session import run_concurrently
from cartlake.sinks.table import Table

UNKNOWN_KEY = 0


class Dimension:
    """A dimension table with one row per natural key ``<name>_id``, plus the unknown member.

    Each natural key is assigned a positive surrogate key ``<name>_key`` that never changes.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.stored = Table(spark, path)
        self.id, self.key = f"{name}_id", f"{name}_key"

    def load(self, rows: DataFrame) -> None:
        """Upsert members (SCD type 1). New IDs get the next surrogate keys; IDs missing from the source are kept."""
        members = deduplicate_by_key(rows, self.id)
        if self.stored.exists():
            existing = self.stored.read()
            retained_dfs = [
                existing.join(members, self.id, "left_anti"),
                members.join(self.keys(), self.id),
            ]
            new_members = members.join(existing, self.id, "left_anti")
            max_key = existing.agg(F.max(self.key)).first()[0]
        else:
            retained_dfs = [
                rows.sparkSession.range(
                    UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
                ).toDF(self.key)
            ]
            new_members, max_key = members, UNKNOWN_KEY
        numbered = ordered_scan(new_members, [], [self.id], running={self.key: lit(1)})
        inserts = numbered.withColumn(self.key, col(self.key) + max_key)
        self.stored.overwrite(
            union_all([*retained_dfs, inserts]).select(self.key, *members.columns)
        )

    def keys(self) -> DataFrame:
        return self.stored.read().select(self.id, self.key)


class SalesStarSchema:
    """The sales fact table and its three dimension tables, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.dimensions = [
            Dimension(spark, f"{root}/dim_{name}", name)
            for name in ("customer", "product", "seller")
        ]
        self.facts = Table(spark, f"{root}/fact_sales")

    def load(
        self,
        items: DataFrame,
        orders: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        sellers: DataFrame,
    ) -> None:
        """Upsert the dimensions, then overwrite the facts. Keys are append-only, so foreign keys always resolve.

        Each item row produces exactly one fact row. Null or unmatched references map to the unknown member.
        """
        sources = zip(self.dimensions, (customers, products, sellers))
        run_concurrently(
            self._spark, [partial(dimension.load, df) for dimension, df in sources]
        )
        customer_keys, product_keys, seller_keys = (
            dimension.keys() for dimension in self.dimensions
        )

        order_dates = deduplicate_orders(orders).select(
            "order_id", "customer_id", truncate_to_day("order_date").alias("order_day")
        )
        items_with_keys = lookup_join(
            lookup_join(items, product_keys, "product_id"), seller_keys, "seller_id"
        )
        sales = lookup_join(
            items_with_keys,
            lookup_join(order_dates, customer_keys, "customer_id"),
            "order_id",
        )
        key_cols = [dimension.key for dimension in self.dimensions]
        facts = sales.select("order_id", "item_number", "price", "order_day", *key_cols)
        self.facts.overwrite(facts.fillna(UNKNOWN_KEY, key_cols))

    def joined(self) -> DataFrame:
        """Return the stored facts joined to all columns of the three dimensions."""
        df = self.facts.read()
        for dimension in self.dimensions:
            df = lookup_join(df, dimension.stored.read(), dimension.key, "inner")
        return df
