"""A first look at the source tables: shapes, columns, previews and a trial join."""

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnull, lit

from cartlake.functions import alias_columns
from cartlake.operators.constants import literal_to_dataframe, to_array_literal
from cartlake.operators.joins import null_safe_join, lookup_join, union_all
from cartlake.sources.catalog import DECLARED_TYPES, SOURCES, Source, SourceTables


def preview(rows: DataFrame, n_rows: int = 5) -> DataFrame:
    """The first rows in the order of all columns, so that the preview is the same every time."""
    return rows.orderBy(*(asc_nulls_last(column) for column in rows.columns)).limit(
        n_rows
    )


def join_raw_tables(tables: SourceTables) -> DataFrame:
    """The trial join of all five tables, as a data frame library would merge them.

    It differs from silver twice: a null key matches a null key, and payments are not summed, so an order with
    two items and three payments gives six rows.
    """
    orders, items, products, customers, payments = tables.declared()
    n = _count_null_keys(tables)
    # An order or item that lacks both its keys is multiplied by the first join, before the second.
    n_placed = n.orders + n.orders_of_neither * n.customers
    n_bought = n.items + n.items_of_neither * n.products
    placed = null_safe_join(
        orders, customers, "customer_id", (n.orders_of_nobody, n.customers)
    )
    bought = null_safe_join(
        items, products, "product_id", (n.items_of_nothing, n.products)
    )
    paid = null_safe_join(placed, payments, "order_id", (n_placed, n.payments))
    return null_safe_join(
        paid, bought, "order_id", (n_placed * n.payments, n_bought)
    ).select(*DECLARED_TYPES)


def _count_null_keys(tables: SourceTables) -> Row:
    """How many rows of each table lack which keys. Parquet's statistics spare reading files without any."""
    orders, items, products, customers, payments = tables
    flags = union_all(
        [
            orders.filter("order_id IS NULL OR customer_id IS NULL").selectExpr(
                "order_id IS NULL AS orders",
                "customer_id IS NULL AS orders_of_nobody",
                "nvl(order_id, customer_id) IS NULL AS orders_of_neither",
            ),
            items.filter("order_id IS NULL OR product_id IS NULL").selectExpr(
                "order_id IS NULL AS items",
                "product_id IS NULL AS items_of_nothing",
                "nvl(order_id, product_id) IS NULL AS items_of_neither",
            ),
            products.filter("product_id IS NULL").selectExpr("true AS products"),
            customers.filter("customer_id IS NULL").selectExpr("true AS customers"),
            payments.filter("order_id IS NULL").selectExpr("true AS payments"),
        ]
    )
    return flags.selectExpr(
        *(f"count_if({name}) AS {name}" for name in flags.columns)
    ).first()


def preview_raw_join(tables: SourceTables, n_rows: int = 5) -> DataFrame:
    """The ``preview`` of ``raw_merge``, without producing its other rows.

    They belong to the least order ids that have any. And each is made of rows that are among the first of their own
    side, because every earlier row there would give an earlier result.
    """
    joining = _count_join_rows_per_order(tables).filter("n_rows > 0").select("order_id")
    first_ids = [order_id for (order_id,) in preview(joining, n_rows).collect()]
    is_first = col("order_id").isin(first_ids) | (
        isnull("order_id") & lit(None in first_ids)
    )
    orders, items, products, customers, payments = tables.declared()
    sides = (
        lookup_join(
            orders.filter(is_first), customers, "customer_id", "inner", match_nulls=True
        ),
        lookup_join(
            items.filter(is_first), products, "product_id", "inner", match_nulls=True
        ),
        payments.filter(is_first),
    )
    heads = (preview(side, n_rows) for side in sides)
    merged = reduce(
        lambda left, right: lookup_join(
            left, right, "order_id", "inner", match_nulls=True
        ),
        heads,
    )
    return preview(merged.select(*DECLARED_TYPES), n_rows)


def count_raw_join_rows(tables: SourceTables) -> DataFrame:
    """The ``n_rows`` of ``raw_merge``, from multiplying counts per key instead of producing the rows."""
    return _count_join_rows_per_order(tables).selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows"
    )


def _count_join_rows_per_order(tables: SourceTables) -> DataFrame:
    def matches(rows: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
        copies = table.groupBy(key).agg(count("*").alias(name))
        return lookup_join(
            rows.select("order_id", key), copies, key, "inner", match_nulls=True
        ).drop(key)

    factors = union_all(
        [
            matches(tables.orders, tables.customers, "customer_id", "orders"),
            matches(tables.items, tables.products, "product_id", "items"),
            tables.payments.selectExpr("order_id", "1L AS payments"),
        ]
    )
    return factors.groupBy("order_id").agg(
        expr("sum(orders) * sum(items) * sum(payments) AS n_rows")
    )


def get_table_shapes(tables: SourceTables) -> DataFrame:
    """The numbers of rows and columns of each table and of their trial join, which is named ``merged``."""
    shapes = [
        rows.selectExpr(
            f"'{source.export}' AS table_name",
            "count(*) AS n_rows",
            f"{len(rows.columns)} AS n_cols",
        )
        for source, rows in zip(SOURCES, tables)
    ]
    merged = count_raw_join_rows(tables).selectExpr(
        "'merged' AS table_name", "n_rows", f"{len(DECLARED_TYPES)} AS n_cols"
    )
    return union_all([*shapes, merged])


def list_columns(tables: SourceTables) -> DataFrame:
    """Every column with its place in its table, its type, and whether silver reads it. No rows are read."""
    columns = (
        {
            "table_name": source.export,
            "column_name": name,
            "column_number": number,
            "data_type": kind.removesuffix("_ntz"),
            "declared": name in source.columns,
        }
        for source, rows in zip(SOURCES, tables)
        for number, (name, kind) in enumerate(rows.dtypes, start=1)
    )
    schema = "table_name string, column_name string, column_number int, data_type string, declared boolean"
    return literal_to_dataframe(
        tables.orders.sparkSession, to_array_literal(columns, schema)
    )


def profile_columns(tables: SourceTables) -> DataFrame:
    """The ``column_listing`` with exact counts of rows, missing values and different values, from one scan."""
    kinds = sorted({kind for rows in tables for _, kind in rows.dtypes})
    cells = union_all(
        _cells(source, rows, kinds) for source, rows in zip(SOURCES, tables)
    )
    is_missing = " AND ".join(f"value_{slot} IS NULL" for slot in range(len(kinds)))
    measures = {
        "n_rows": F.sum("copies"),
        "n_missing": expr(f"sum(copies) FILTER (WHERE {is_missing})"),
        "n_distinct": expr(f"count_if(NOT ({is_missing}))"),
    }
    column = ["table_name", "column_number"]
    counts = (
        cells.groupBy(*cells.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*column)
        .agg(*alias_columns(measures))
    )
    listing = list_columns(tables)
    return (
        listing.join(counts, column, "left")
        .select(*listing.columns, *measures)
        .fillna(0, list(measures))
    )


def _cells(source: Source, rows: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per cell, with a ``value_N`` column for each of the types, of which the cell fills its own.

    Columns are addressed by position, since a stored name can be anything.
    """
    cells = []
    for number, (_, own) in enumerate(rows.dtypes, start=1):
        value = (
            f"nanvl(c{number}, NULL)" if own in ("float", "double") else f"c{number}"
        )
        slots = (
            f"CAST({value if kind == own else 'NULL'} AS {kind}) AS value_{n}"
            for n, kind in enumerate(kinds)
        )
        cells.append(f"struct({number} AS column_number, {', '.join(slots)})")
    numbered = rows.toDF(*(f"c{number}" for number in range(1, len(cells) + 1)))
    return numbered.selectExpr(
        f"'{source.export}' AS table_name", f"inline(array({', '.join(cells)}))"
    )
