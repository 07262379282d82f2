"""Market basket analysis. Two products share a co-purchase edge when at least two orders contain both."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct

from cartlake.operators.graphs import symmetrize_edges, pagerank, with_component_totals
from cartlake.operators.joins import lookup_join, get_shuffle_partitions
from cartlake.operators.pairs import count_frequent_pairs
from cartlake.plans.entities import deduplicate_by_key
from cartlake.sinks.scratch import materialize


def _members(items: DataFrame) -> DataFrame:
    return materialize(
        items.selectExpr("order_id AS basket", "product_id AS item").dropna().distinct()
    )


def copurchase_pairs(items: DataFrame) -> DataFrame:
    """Return each frequent product pair with its confidence in both directions and its lift."""
    basket_items = _members(items)
    n_baskets = basket_items.agg(count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = lookup_join(
        lookup_join(
            count_frequent_pairs(basket_items), item_counts.toDF("a", "n_a"), "a"
        ),
        item_counts.toDF("b", "n_b"),
        "b",
    )
    return pairs.withColumn("n_baskets", n_baskets).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / n_a AS confidence_ab",
        "n_both / n_b AS confidence_ba",
        "n_both / n_a * n_baskets / n_b AS lift",
    )


def copurchase_components(items: DataFrame) -> DataFrame:
    """Assign each product to its connected component, identified by the component's minimum product ID."""
    basket_items = _members(items)
    edges = materialize(count_frequent_pairs(basket_items))
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("n_links"))
    nodes = (
        basket_items.selectExpr("item AS node").distinct().join(degrees, "node", "left")
    )
    components = with_component_totals(
        nodes, edges, F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return components.selectExpr(
        "node AS product_id",
        "group_id",
        "group_size",
        "coalesce(n_links, 0) AS n_links",
    )


def product_pagerank(items: DataFrame) -> DataFrame:
    """Compute PageRank for products with co-purchase edges, weighting each edge by its number of shared orders."""
    edges = count_frequent_pairs(_members(items)).withColumnRenamed("n_both", "weight")
    return pagerank(edges).withColumnRenamed("node", "product_id")


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    min_per_thousand: int = 2,
) -> DataFrame:
    """Mine category itemsets found in at least ``min_orders`` orders and ``min_per_thousand`` per 1,000 orders."""
    categories = deduplicate_by_key(products, "product_id").filter(
        "product_category_name IS NOT NULL"
    )
    categorized_items = lookup_join(
        items.filter("order_id IS NOT NULL"), categories, "product_id", "inner"
    )
    # The collected set is bounded by the number of categories, regardless of order size.
    baskets = categorized_items.groupBy("order_id").agg(
        collect_set("product_category_name").alias("items")
    )
    baskets = materialize(baskets.select("items"))
    n_baskets = baskets.count()
    min_count = max(min_orders, -(-n_baskets * min_per_thousand // 1000))
    # FPGrowth rounds fractional support up to a count; subtracting 0.5 makes it round to exactly min_count.
    min_support = min((min_count - 0.5) / max(n_baskets, 1), 1.0)
    model = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(baskets)
    ).fit(baskets)
    return model.freqItemsets.filter(col("freq") >= min_count).selectExpr(
        "array_join(sort_array(items), '|') AS categories",
        "size(items) AS set_size",
        "freq AS n_orders",
        f"freq / {n_baskets} AS support",
    )
