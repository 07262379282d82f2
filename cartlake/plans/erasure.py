"""Erase customer data from bronze, silver and gold to satisfy a retention policy or an erasure request."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cartlake.functions.amounts import finite_or_null
from cartlake.functions.times import utc_literal
from cartlake.operators.joins import lookup_join, union_all
from cartlake.plans.gold import revenue_by_state
from cartlake.plans.silver import fact_orders, with_order_date
from cartlake.session import run_concurrently
from cartlake.sinks.dataset import Dataset
from cartlake.sinks.scratch import workspace
from cartlake.sinks.table import Table
from cartlake.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SOURCES,
    SourceTables,
)

REVIEWS = "order_reviews"
BRONZE_TABLES = (*(source.export for source in SOURCES), REVIEWS)

# The column summed for each table to report the amount remaining after erasure.
_AMOUNT_COLUMNS = {
    ITEMS.export: "price",
    PAYMENTS.export: "payment_value",
    "fact_orders": "payment_value",
    "revenue_by_state": "total_revenue",
}


def find_inactive_customers(orders: DataFrame, cutoff: str) -> DataFrame:
    """Return the customers whose latest parseable purchase time is before the cutoff, regardless of order status."""
    last_purchases = (
        with_order_date(orders)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("latest"))
    )
    return (
        last_purchases.filter(col("latest") < utc_literal(cutoff))
        .select("customer_id")
        .dropna()
    )


class ErasableLayers:
    """Layers that support erasure: bronze and silver are unversioned datasets, and gold holds no personal data."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.bronze = {
            name: Dataset(spark, f"{root}/bronze/{name}") for name in BRONZE_TABLES
        }
        self.silver = Dataset(spark, f"{root}/silver/fact_orders")
        self.gold = Table(spark, f"{root}/gold/revenue_by_state")

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self._spark,
            [
                partial(dataset.overwrite, tables[name])
                for name, dataset in self.bronze.items()
            ],
        )
        self.silver.overwrite(
            fact_orders(
                SourceTables(*(self.bronze[source.export].read() for source in SOURCES))
            )
        )
        self.gold.overwrite(revenue_by_state(self.silver.read()))

    def erase(self, customer_ids: DataFrame) -> list[str]:
        """Delete the customers' rows, and the items, payments and reviews of orders that belong only to them.

        Silver and gold then match a full rebuild from the remaining data. Orders are deleted last because they
        determine which dependent rows to delete, so an interrupted erasure is safe to retry.

        Return the folders outside the tables that still contain old rows. Erasure is complete only once the
        storage owner has removed them; in scratch space there are none.
        """
        orders = self.bronze[ORDERS.export]
        with workspace(self._spark) as checkpoint:
            customers = checkpoint(customer_ids.select("customer_id").distinct())
            flagged_rows = lookup_join(
                orders.read(), customers.withColumn("erased", lit(True)), "customer_id"
            )
            order_flags = flagged_rows.groupBy("order_id").agg(
                expr("every(erased IS NOT NULL) AS gone")
            )
            order_ids = checkpoint(order_flags.filter("gone").drop("gone"))

            deletions = [
                (self.bronze[name], order_ids)
                for name in (ITEMS.export, PAYMENTS.export, REVIEWS)
            ]
            deletions += [
                (self.bronze[CUSTOMERS.export], customers),
                (self.silver, customers),
            ]
            run_concurrently(
                self._spark,
                [partial(_delete_rows, *deletion) for deletion in deletions],
            )
            self.gold.overwrite(revenue_by_state(self.silver.read()))
            _delete_rows(orders, customers)
        return [
            folder
            for table in (*self.bronze.values(), self.silver)
            for folder in table.expired_folders()
        ]

    def inventory(self) -> DataFrame:
        """Return each table's row count (``n_rows``) and, where applicable, sum of finite amounts (``amount``)."""
        tables = self.bronze | {
            "fact_orders": self.silver,
            "revenue_by_state": self.gold,
        }
        return union_all(
            table.read().select(
                lit(name).alias("table_name"),
                count("*").alias("n_rows"),
                *(
                    [F.sum(finite_or_null(_AMOUNT_COLUMNS[name])).alias("amount")]
                    if name in _AMOUNT_COLUMNS
                    else []
                ),
            )
            for name, table in tables.items()
        )


def _delete_rows(table: Dataset, ids: DataFrame) -> None:
    df = table.read()
    table.overwrite(lookup_join(df, ids, ids.columns, "left_anti").select(*df.columns))
