"""Change data capture (CDC): apply the order change log to the orders and silver tables.

A change is either a full-row upsert or a delete. The latest change by ``changed_at``, then ``change_id``, takes
precedence, so results are independent of arrival order, batch boundaries and redelivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from cartlake.operators.ordering import ordered_scan
from cartlake.plans.silver import fact_orders, filter_by_order_ids
from cartlake.sinks.scratch import materialize
from cartlake.sinks.table import Table
from cartlake.sources.catalog import SourceTables

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(
        "order_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each order."""
    latest = F.max(
        struct("changed_at", "change_id", "change_type", *ORDER_COLUMNS[1:])
    ).alias("latest")
    latest_changes = (
        filter_valid_changes(changes)
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", "latest.*")
    )
    return latest_changes.select(
        *ORDER_COLUMNS, "change_type", "changed_at", "change_id"
    )


class OrdersTable:
    """The stored orders table.

    Updated rows record the change that produced them, and deleted orders are kept as tombstones. This prevents
    a late-arriving older change from overwriting a newer one or restoring a deleted order.
    """

    def __init__(self, table: Table):
        self._table = table

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table with an export, keeping duplicates and null ids. Any valid change supersedes its rows."""
        null_cdc_columns = (
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        self._table.overwrite(
            orders.selectExpr(
                *ORDER_COLUMNS, "'export' AS change_type", *null_cdc_columns
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes, writing only those newer than the last change applied to their order."""
        updates = get_latest_changes(changes)
        if self._table.exists():
            applied = self._table.read_with_replaced().filter("change_id IS NOT NULL")
            last_applied = applied.groupBy("order_id").agg(
                expr("max(struct(changed_at, change_id)) AS applied")
            )
            joined = updates.join(last_applied, "order_id", "left")
            updates = joined.filter(
                "applied IS NULL OR struct(changed_at, change_id) > applied"
            ).drop("applied")
        self._table.replace_keys(updates, ["order_id"])

    def current(self) -> DataFrame:
        """Return the non-deleted orders. ``change_id`` and ``changed_at`` are null for rows that never changed."""
        return self._table.read().filter("change_type != 'delete'").drop("change_type")


def merge_into_silver(
    silver: Table, orders_table: OrdersTable, tables: SourceTables, changes: DataFrame
) -> None:
    """Merge changes into the orders table, then rebuild the fact rows of the affected orders only.

    Rows are rebuilt from the orders table rather than the batch, so a replay or stale change rewrites the same rows.
    The orders table does not need to contain the unchanged orders.
    """
    orders_table.merge(changes)
    changed_ids = materialize(
        filter_valid_changes(changes).select("order_id").distinct()
    )
    filtered_tables = filter_by_order_ids(
        tables._replace(orders=orders_table.current()), changed_ids
    )
    silver.replace_keys(fact_orders(filtered_tables), ["order_id"], clear=changed_ids)


def get_facts_before_and_after(
    tables: SourceTables, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the fact rows of the changed orders before and after the changes, without updating any table."""
    latest_changes = materialize(get_latest_changes(changes))
    filtered_tables = filter_by_order_ids(tables, latest_changes.select("order_id"))
    return fact_orders(filtered_tables), fact_orders(
        filtered_tables._replace(orders=latest_changes.filter("change_type = 'upsert'"))
    )


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of each order, numbered by ``version``. A delete leaves a gap.

    Among changes with the same timestamp, only the highest ``change_id`` is used. ``valid_to`` is exclusive, and
    null for the current version.
    """
    last_change = F.max(struct("change_id", "change_type", "order_status")).alias(
        "last"
    )
    deduplicated = (
        filter_valid_changes(changes).groupBy("order_id", "changed_at").agg(last_change)
    )
    states = deduplicated.selectExpr(
        "order_id",
        "changed_at",
        "last.order_status",
        "last.change_type = 'upsert' AS live",
    )
    with_previous = ordered_scan(
        states, ["order_id"], ["changed_at"], neighbors=["live", "order_status"]
    )
    transitions = with_previous.filter(
        "NOT previous <=> struct(live, order_status)"
    ).drop("previous", "following")
    versioned = ordered_scan(
        transitions,
        ["order_id"],
        ["changed_at"],
        running={"version": col("live").cast("int")},
        neighbors=["changed_at"],
    )
    return versioned.filter("live").selectExpr(
        "order_id",
        "int(version) AS version",
        "order_status",
        "changed_at AS valid_from",
        "following.changed_at AS valid_to",
    )
