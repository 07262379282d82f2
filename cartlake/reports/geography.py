"""Geospatial reports. Customers and sellers are geocoded to the center of their zip prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from cartlake.functions.amounts import finite_or_null
from cartlake.functions.geo import distance_km
from cartlake.operators.facilities import choose_sites
from cartlake.operators.graphs import with_component_totals
from cartlake.operators.joins import lookup_join
from cartlake.operators.spatial import SiteGrid
from cartlake.plans.entities import deduplicate_by_key, materialize_zip_positions
from cartlake.sinks.scratch import materialize


def geocode_parties(parties: DataFrame, role: str, positions: DataFrame) -> DataFrame:
    """Deduplicate customers or sellers, depending on ``role``, and add ``<role>_position`` (null if unknown)."""
    position_lookup = positions.toDF(f"{role}_zip_prefix", f"{role}_position")
    return lookup_join(
        deduplicate_by_key(parties, f"{role}_id"), position_lookup, f"{role}_zip_prefix"
    )


def _aggregate_by_zip_prefix(
    parties: DataFrame, role: str, positions: DataFrame
) -> DataFrame:
    """Return the customer or seller count (``weight``) and minimum ID (``least_id``) per geocoded zip prefix."""
    prefix_counts = (
        deduplicate_by_key(parties, f"{role}_id")
        .groupBy(col(f"{role}_zip_prefix").alias("zip_prefix"))
        .agg(count("*").alias("weight"), F.min(f"{role}_id").alias("least_id"))
    )
    return prefix_counts.join(positions, "zip_prefix")


def shipping_lanes(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Compute units, mean distance and mean freight for each (seller state, customer state) pair."""
    positions = materialize_zip_positions(geolocation)
    customer_orders = lookup_join(
        deduplicate_by_key(orders, "order_id"),
        geocode_parties(customers, "customer", positions),
        "customer_id",
        "inner",
    )
    seller_items = lookup_join(
        items, geocode_parties(sellers, "seller", positions), "seller_id", "inner"
    )
    shipments = seller_items.join(customer_orders, "order_id").withColumn(
        "km", distance_km("seller_position", "customer_position")
    )
    return shipments.groupBy("seller_state", "customer_state").agg(
        count("*").alias("units"),
        count("km").alias("located_units"),
        avg("km").alias("mean_km"),
        avg(finite_or_null("freight_value")).alias("mean_freight"),
    )


def sellers_near_customers(
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    radius_km: int = 50,
) -> DataFrame:
    """For each customer zip prefix, count sellers within ``radius_km`` and find the nearest seller at any distance."""
    positions = materialize_zip_positions(geolocation)
    areas = materialize(
        _aggregate_by_zip_prefix(customers, "customer", positions).drop("least_id")
    )
    grid = SiteGrid(
        _aggregate_by_zip_prefix(sellers, "seller", positions).withColumnRenamed(
            "least_id", "site"
        )
    )
    points = areas.select("zip_prefix", "position")
    nearby_counts = (
        grid.within(points, radius_km)
        .groupBy("zip_prefix")
        .agg(F.sum("weight").alias("nearby"))
    )
    enriched = areas.join(nearby_counts, "zip_prefix", "left").join(
        grid.nearest(points, "zip_prefix"), "zip_prefix", "left"
    )
    return enriched.select(
        "zip_prefix",
        col("weight").alias("n_customers"),
        coalesce("nearby", lit(0)).alias(f"sellers_within_{radius_km}km"),
        col("site").alias("nearest_seller_id"),
        col("km").alias("nearest_km"),
    )


def delivery_zones(
    customers: DataFrame, geolocation: DataFrame, max_gap_km: float = 15.0
) -> DataFrame:
    """Group customer zip prefixes into zones by single-linkage clustering with a threshold of ``max_gap_km``.

    To keep the graph sparse in dense cities, each prefix gets an edge to just one representative of each clique of
    mutual neighbors. Connectivity is preserved because the clique's other members have their own edges to it.
    """
    areas = _aggregate_by_zip_prefix(
        customers, "customer", materialize_zip_positions(geolocation)
    )
    areas = materialize(areas.selectExpr("zip_prefix AS node", "position", "weight"))
    grid = SiteGrid(areas.withColumnRenamed("node", "site"))
    neighbor_cliques = grid.within(
        areas.select("node", "position"), max_gap_km, tight=True
    )
    edges = neighbor_cliques.selectExpr(
        "least(node, site) AS a", "greatest(node, site) AS b"
    ).distinct()
    zones = with_component_totals(
        areas.drop("position"),
        edges,
        F.min("node").alias("zone_id"),
        count("*").alias("zone_prefixes"),
        F.sum("weight").alias("zone_customers"),
    )
    return zones.selectExpr(
        "node AS zip_prefix", "zone_id", "zone_prefixes", "zone_customers"
    )


def select_warehouse_sites(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, n_sites: int = 5
) -> DataFrame:
    """Greedily select seller zip prefixes to minimize customers' mean distance to the nearest warehouse."""
    positions = materialize_zip_positions(geolocation)
    candidates = _aggregate_by_zip_prefix(
        sellers, "seller", positions
    ).withColumnRenamed("zip_prefix", "site")
    selected_sites = choose_sites(
        _aggregate_by_zip_prefix(customers, "customer", positions), candidates, n_sites
    )
    return selected_sites.withColumnRenamed("site", "zip_prefix")
