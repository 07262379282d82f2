"""Product recommendations based on what other customers bought immediately before or after the same products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cartlake.functions.times import utc_literal
from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.ordering import ordered_scan
from cartlake.plans.entities import deduplicate_orders
from cartlake.session import with_defaults
from cartlake.sinks.scratch import Store, materialize, workspace

# Absolute discounting downweights transitions seen only once; the prior downweights products with few transitions.
_DISCOUNT = 0.9
_PRIOR_SUCCESSIONS = 20
_OWNED_PER_PORTION = 1000
_OFFERS_PER_TASK = 1_000_000
_DEEPENING = 4

# Spark sizes join tasks by their input and cannot predict that each request fans out to a page of candidates.
_SMALL_JOIN_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def recommend(
    orders: DataFrame, items: DataFrame, cutoff: str, n_products: int = 10
) -> DataFrame:
    """Return each customer's top products among those not yet purchased, using only purchases before the cutoff.

    The model is a smoothed Markov chain over purchase histories. A product's score is its share of all purchases
    plus the highest rate at which it is bought immediately before or after any of the customer's products.

    The result is the model's exact top N, computed without cross joining customers and products. It uses the
    threshold algorithm (Fagin, Lotem and Naor, 2003): each purchased product contributes its top neighbors as
    candidates, and more are fetched only while the last one fetched would still make the customer's top N.

    Candidates are the largest intermediate dataset, so they are shuffled once and never materialized. Completed
    lists are excluded from later iterations.
    """
    with workspace(orders.sparkSession) as store:
        n_buckets = ceil(col("owned") / _OWNED_PER_PORTION)
        histories = store(_build_purchase_histories(orders, items, cutoff)).withColumn(
            "n_portions", n_buckets
        )
        rankings = store(_rank_product_neighbors(histories, store)).withColumn(
            "page", ceil(col("rank") / n_products)
        )
        purchased = histories.selectExpr(
            "customer_id", "n_portions", "product_id", "true AS bought"
        )
        requests, carryover, completed = (
            _build_initial_requests(histories, rankings, n_products),
            [purchased],
            [],
        )
        first_page = last_page = 1
        while True:
            candidates = _generate_candidates(
                requests, rankings, first_page, last_page, n_products
            )
            with with_defaults(orders.sparkSession, _SMALL_JOIN_TASKS):
                top_n = _build_recommendation_lists(
                    union_all([candidates, *carryover]),
                    requests.count() * n_products,
                    n_products,
                    store,
                )
            completed.append(
                top_n.filter("NOT open").select(
                    "customer_id", "recommendation_rank", "product_id", "score"
                )
            )
            pending = store(top_n.filter("open"))
            if pending.isEmpty():
                return materialize(union_all(completed))
            first_page, last_page = last_page + 1, _DEEPENING * last_page
            pages = expr(f"explode(sequence({first_page}L, {last_page}L)) AS page")
            requests = pending.filter("anchor IS NOT NULL").select(
                "customer_id", "n_portions", "bar", "anchor", pages
            )
            provisional = pending.filter("anchor IS NULL")
            pending_customers = provisional.filter("recommendation_rank = 1").select(
                "customer_id"
            )
            carryover = [
                provisional,
                lookup_join(purchased, pending_customers, "customer_id", "left_semi"),
            ]


def _build_initial_requests(
    histories: DataFrame, rankings: DataFrame, n_products: int
) -> DataFrame:
    """Build requests for the first ``page`` of each purchased ``anchor`` product and for the bestseller pages.

    ``bar`` is the score threshold for candidates. For a customer with m purchased products, the top m + n_products
    bestsellers contain enough others to fill the list, so nothing that scores below the last of them can qualify.
    The threshold is null if the catalog is smaller than that.
    """
    bestsellers = rankings.filter("anchor IS NULL").selectExpr(
        f"rank - {n_products} AS owned", "score AS bar"
    )
    # Safe to broadcast: k distinct history lengths require about k * k / 2 purchases, so this table stays tiny.
    thresholds = bestsellers.join(
        broadcast(histories.select("owned").distinct()), "owned"
    )
    purchases = histories.join(broadcast(thresholds), "owned", "left")
    customer_cols = ("customer_id", "n_portions", "bar")
    neighbor_requests = purchases.selectExpr(
        *customer_cols, "product_id AS anchor", "1L AS page"
    )
    pages = f"explode(sequence(1L, ceil(owned / {n_products}) + 1)) AS page"
    return union_all(
        [
            neighbor_requests,
            purchases.filter("place = owned").selectExpr(*customer_cols, pages),
        ]
    )


def _generate_candidates(
    requests: DataFrame,
    rankings: DataFrame,
    first_page: int,
    last_page: int,
    n_products: int,
) -> DataFrame:
    """Return the products on the requested pages that meet the score threshold.

    If an anchor has more neighbors, its last candidate is duplicated as a pagination *cursor*, the only kind of row
    with a non-null ``anchor``. Customers without a threshold get all remaining products at once and no cursors.
    """
    pages = rankings.filter(
        f"anchor IS NULL OR page BETWEEN {first_page} AND {last_page}"
    )
    candidates = lookup_join(
        requests, pages, ["anchor", "page"], "inner", match_nulls=True
    ).filter("bar IS NULL OR score >= bar")
    needs_cursor = f"anchor IS NOT NULL AND bar IS NOT NULL AND rank = {last_page * n_products} AND rank < n_ranked"
    cursor_expr = (
        f"explode(IF({needs_cursor}, array(NULL, anchor), array(NULL))) AS anchor"
    )
    return candidates.selectExpr(
        "customer_id", "n_portions", "product_id", "score", cursor_expr
    )


def _build_recommendation_lists(
    candidates: DataFrame, n_candidates: int, n_products: int, store: Store
) -> DataFrame:
    """Select the top products per customer. Very large customers are salted by product and reduced per bucket first."""
    bucket_keys = ["customer_id", "n_portions", "portion"]
    n_partitions = max(
        candidates.sparkSession.sparkContext.defaultParallelism,
        n_candidates // _OFFERS_PER_TASK + 1,
    )
    salted = candidates.withColumn(
        "portion", pmod(xxhash64("product_id"), "n_portions")
    ).repartition(n_partitions, *bucket_keys)
    by_product = salted.groupBy(*bucket_keys, "product_id", "anchor")
    scored = by_product.agg(
        F.max("score").alias("score"), F.max("bought").alias("bought")
    )
    top_per_bucket = store(
        _select_top_products(
            scored.filter("bought IS NULL").drop("bought"), bucket_keys, n_products
        )
    )
    merged = _select_top_products(
        top_per_bucket.filter("n_portions > 1"), ["customer_id"], n_products
    )
    return top_per_bucket.filter("n_portions = 1").unionByName(merged)


def _select_top_products(
    scored: DataFrame, keys: list[str], n_products: int
) -> DataFrame:
    """Return each group's top N products and any cursors that outrank the Nth, which mark the list as ``open``."""
    score_window = Window.partitionBy(*keys).orderBy(
        desc("score"), "product_id", "anchor"
    )
    running_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = scored.withColumn(
        "recommendation_rank",
        count_if(isnull("anchor")).over(running_window).cast("int"),
    )
    top_n = ranked.filter(
        f"recommendation_rank + int(anchor IS NOT NULL) <= {n_products}"
    )
    return top_n.withColumns(
        {
            "open": count("anchor").over(full_window) > 0,
            "bar": F.min("score").over(full_window),
        }
    )


def _build_purchase_histories(
    orders: DataFrame, items: DataFrame, cutoff: str
) -> DataFrame:
    """Return each customer's distinct products, with their count (``owned``) and position by latest purchase (``place``)."""
    eligible_orders = deduplicate_orders(orders).filter(
        col("customer_id").isNotNull() & (col("order_date") < utc_literal(cutoff))
    )
    purchases = lookup_join(
        items.filter("product_id IS NOT NULL"), eligible_orders, "order_id", "inner"
    )
    latest = purchases.groupBy("customer_id", "product_id").agg(
        F.max("order_date").alias("order_date")
    )
    # Break ties within an order by hash, so that different products are adjacent for different customers.
    order_by = ["order_date", xxhash64("customer_id", "product_id"), "product_id"]
    counts = {"running": {"place": lit(1)}, "totals": {"owned": lit(1)}}
    return ordered_scan(
        latest, ["customer_id"], order_by, neighbors=["product_id"], **counts
    )


def _rank_product_neighbors(histories: DataFrame, store: Store) -> DataFrame:
    """Rank the neighbors of each ``anchor`` product. Rows with a null anchor rank all products by popularity."""
    share = col("buyers") / histories.selectExpr("count(*)").scalar()
    product_counts = histories.groupBy("product_id").agg(
        count("*").alias("buyers"),
        (count("previous") + count("following")).alias("successions"),
    )
    products = store(
        product_counts.select("product_id", share.alias("score"), "successions")
    )
    # Transition counts are symmetric, so count and join each pair once before expanding it to both directions.
    pair_exprs = (
        "least(product_id, following.product_id) AS a",
        "greatest(product_id, following.product_id) AS b",
    )
    pairs = (
        histories.filter("following IS NOT NULL")
        .selectExpr(*pair_exprs)
        .groupBy("a", "b")
        .count()
    )
    directions = []
    for anchor, neighbor in (("a", "b"), ("b", "a")):
        pairs = lookup_join(
            pairs,
            products.toDF(anchor, f"share_{anchor}", f"successions_{anchor}"),
            anchor,
        )
        rate = (col("count") - _DISCOUNT) / (
            col(f"successions_{anchor}") + _PRIOR_SUCCESSIONS
        )
        score = (col(f"share_{neighbor}") + rate).alias("score")
        directions.append(
            struct(
                col(anchor).alias("anchor"), col(neighbor).alias("product_id"), score
            )
        )
    scores = union_all(
        [pairs.select(inline(array(*directions))), products.drop("successions")]
    )
    counts = {"running": {"rank": lit(1)}, "totals": {"n_ranked": lit(1)}}
    return ordered_scan(scores, ["anchor"], [-col("score"), "product_id"], **counts)
