"""Frequent item pair counting that avoids enumerating every pair in large baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, sort_array, struct

from cartlake.operators.joins import lookup_join, get_shuffle_partitions
from cartlake.sinks.scratch import materialize

SMALL_BASKET_ITEMS = 32
_BLOCK_ITEMS = 256


def count_frequent_pairs(
    basket_items: DataFrame, small_basket: int = SMALL_BASKET_ITEMS
) -> DataFrame:
    """Return every item pair ``a`` < ``b`` that co-occurs in at least two baskets, with the exact count ``n_both``.

    ``basket_items`` has one row per ``basket`` and ``item`` and is read several times.

    Pairs in small baskets are enumerated directly, with bounded fan-out per row. Large baskets use a prefix filter
    (Chaudhuri, Ganti and Kaushik, 2006): each item is withheld from the largest basket that contains it. Two items
    that share two baskets still co-occur in the smaller one, while the largest basket overall generates no pairs.
    This undercounts each pair by at most one, which a single lookup per pair corrects.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_basket_items = materialize(
        lookup_join(
            basket_items, sizes.filter(col("size") > small_basket), "basket", "inner"
        )
    )
    if large_basket_items.isEmpty():
        return _count(_small_basket_pairs(basket_items)).filter("n_both >= 2")

    small_basket_items = lookup_join(
        basket_items,
        large_basket_items.select("basket").distinct(),
        "basket",
        "left_anti",
    )
    withheld = large_basket_items.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("largest")
    )
    prefix_items = (
        lookup_join(large_basket_items, withheld, "item", "inner")
        .filter("basket != largest.basket")
        .select("basket", "item")
    )
    pair_counts = _count(
        _small_basket_pairs(small_basket_items).unionByName(
            _large_basket_pairs(prefix_items)
        )
    )
    return _restore_withheld(pair_counts, withheld, large_basket_items).filter(
        "n_both >= 2"
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("n_both"))


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.selectExpr("items", "posexplode(items) AS (place, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, place + 2, size(items))) AS b"
    )


def _large_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate pairs from prefix-filtered large baskets, using a blocked self-join to spread each basket across tasks."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / _BLOCK_ITEMS).alias("blocks")
    )
    basket_items = lookup_join(basket_items, block_counts, "basket", "inner")
    salted = basket_items.selectExpr(
        "basket", "pmod(xxhash64(item), blocks) AS block", "item AS a"
    )
    replicated = basket_items.selectExpr(
        "basket", "explode(sequence(0, blocks - 1)) AS block", "item AS b"
    )
    partitioning = (get_shuffle_partitions(basket_items), "basket", "block")
    pairs = salted.repartition(*partitioning).join(
        replicated.repartition(*partitioning).hint("merge"), ["basket", "block"]
    )
    return pairs.filter("a < b").select("a", "b")


def _restore_withheld(
    pair_counts: DataFrame, withheld: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add back the co-occurrences that the prefix filter skipped.

    Of the two baskets that a pair's items were withheld from, only the smaller can contain both items. If either
    item appears in no large basket, the count is already exact.
    """
    for side in ("a", "b"):
        pair_counts = lookup_join(
            pair_counts, withheld.toDF(side, f"largest_{side}"), side
        )
    other_item = "CASE WHEN largest_a <= largest_b THEN b WHEN largest_b < largest_a THEN a END AS item"
    candidates = pair_counts.selectExpr(
        "a", "b", "n_both", "least(largest_a, largest_b).basket AS basket", other_item
    )
    joined = lookup_join(
        candidates,
        large_basket_items.selectExpr("basket", "item", "1 AS missed"),
        ["basket", "item"],
    )
    return joined.selectExpr("a", "b", "n_both + coalesce(missed, 0) AS n_both")
