"""Gold layer: revenue per customer state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from cartlake.operators.joins import lookup_join, union_all
from cartlake.plans.silver import (
    fact_rows,
    count_fact_rows_per_order,
    filter_by_order_ids,
    aggregate_payments_by_order,
)
from cartlake.sinks.database import DatabaseTable
from cartlake.sinks.scratch import materialize
from cartlake.sinks.table import Batch, Table
from cartlake.sources.catalog import SourceTables

GOLD_TYPES = [("customer_state", "string"), ("total_revenue", "double")]


def revenue_by_state(facts: DataFrame) -> DataFrame:
    """Sum ``payment_value`` over each state's fact rows.

    Because of join fan-out, an order's payment total is counted once per item: two items with payments of 25 and 5
    give 60. This is the established definition of the table. ``quality.audits.revenue_fanout`` measures the
    overstatement, and ``reports.revenue.geo_rollup`` counts each order once.
    """
    revenue = F.sum(col("payment_value") * fact_rows(facts))
    return facts.groupBy("customer_state").agg(revenue.alias("total_revenue"))


def add_payments_to_totals(
    gold: Table, payments: DataFrame, fact_row_counts: DataFrame, batch: Batch
) -> None:
    """Add payments to the stored totals in a single commit. Replayed batches are ignored.

    Revenue is additive: each payment contributes its value once per fact row of its order, so earlier payments do
    not need to be reread. ``fact_row_counts`` comes from ``silver.count_fact_rows_per_order``.
    """
    contributions = lookup_join(
        fact_row_counts, aggregate_payments_by_order(payments), "order_id", "inner"
    )
    if gold.exists():
        existing_totals = gold.read().selectExpr(
            "customer_state", "total_revenue AS payment_value", "1L AS fact_rows"
        )
        contributions = union_all([contributions, existing_totals])
    gold.overwrite(revenue_by_state(contributions), batch)


def merge_late_payments(
    gold: Table, tables: SourceTables, late_payments: DataFrame, batch: Batch
) -> None:
    """Merge late-arriving payments into gold, joining only the affected orders."""
    filtered_tables = filter_by_order_ids(
        tables, materialize(late_payments.select("order_id").distinct())
    )
    add_payments_to_totals(
        gold, late_payments, count_fact_rows_per_order(filtered_tables), batch
    )


def validate_and_get_top_states(
    gold: Table | DatabaseTable, n_states: int = 5
) -> DataFrame:
    """Validate the gold schema and return the top states by revenue. NaN sorts first and null last."""
    gold_df = gold.read()
    if gold_df.dtypes != GOLD_TYPES:
        raise ValueError(
            f"the gold table has columns {gold_df.dtypes}, expected {GOLD_TYPES}"
        )
    return gold_df.orderBy(
        desc_nulls_last("total_revenue"), asc_nulls_last("customer_state")
    ).limit(n_states)
