"""Tests for the generic operators against brute force, with thresholds lowered to exercise large-data code paths."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartlake.functions.geo import EARTH_RADIUS_KM, to_cartesian
from cartlake.operators.batches import split_into_batches
from cartlake.operators.constants import literal_to_dataframe, collect_as_literal
from cartlake.operators.facilities import choose_sites
from cartlake.operators.graphs import connected_components, pagerank
from cartlake.operators.ordering import ordered_scan
from cartlake.operators.pairs import count_frequent_pairs
from cartlake.operators.quantiles import (
    interpolated,
    nearest_rank,
    rank_distinct_values,
)
from cartlake.operators.spatial import SiteGrid
from cartlake.reports.sql import PRODUCTS_BOUGHT_TOGETHER
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.tables import ts, make_df


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize(
    ("keys", "small_group"), [(["key"], 10_000), (["key"], 20), (["key"], 1), ([], 50)]
)
def test_ordered_scan_matches_per_group_window(rng, keys, small_group):
    times = [
        None,
        *(
            ts("2024-01-01") + timedelta(microseconds=rng.randrange(9000))
            for _ in range(60)
        ),
    ]
    groups = ["hot"] * 40 + [None] * 20 + [f"k{i}" for i in range(40)]
    rows = [
        (rng.choice(groups), rng.choice(times), row_id, rng.randrange(-5, 9))
        for row_id in range(600)
    ]
    by_group = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or ts("2000-01-01"), -row[2])):
        by_group[row[0] if keys else None].append(row)
    expected = []
    for group_rows in by_group.values():
        sums = list(itertools.accumulate(row[3] for row in group_rows))
        padded = [None, *({"time": row[1], "id": row[2]} for row in group_rows), None]
        expected += [
            (*row, sums[i], sums[-1], padded[i], padded[i + 2])
            for i, row in enumerate(group_rows)
        ]

    actual = ordered_scan(
        make_df("key string, time timestamp_ntz, id int, amount int", rows),
        keys,
        ["time", -col("id")],
        running={"so_far": "amount"},
        totals={"overall": "amount"},
        neighbors=["time", "id"],
        small_group=small_group,
    )
    assert_same_rows(actual, expected)


def test_quantiles_are_exact_when_skewed_group_is_split(rng):
    groups = {
        "hot": [round(rng.gauss(0, 1), 5) for _ in range(30_000)],
        None: [3.0, 1.0, 1.0, 8.0],
        "one": [0.1],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranked = rank_distinct_values(
        make_df("key string, x double", rows), ["key"], "x", small_group=1000
    )
    actual = ranked.groupBy("key").agg(
        *map(interpolated, (0, 25, 50, 99, 100)), nearest_rank(50), nearest_rank(90)
    )
    expected = [
        (
            key,
            *np.percentile(values, [0, 25, 50, 99, 100]),
            *np.percentile(values, [50, 90], method="inverted_cdf"),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_skewed_groups_support_composite_keys_with_dates_and_nulls(spark):
    df = spark.range(600).selectExpr(
        "nullif(id % 2, 0) AS key", "DATE '2024-03-10' + int(id % 3) AS day", "id"
    )
    actual = rank_distinct_values(df, ["key", "day"], "id", small_group=10).selectExpr(
        "value", "last_rank", "group_size"
    )
    assert_same_rows(actual, [(i, i // 6 + 1, 100) for i in range(600)])


@pytest.mark.parametrize("small_basket", [0, 4])
def test_frequent_pair_counts_are_exact_with_large_baskets(rng, small_basket):
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 4, 5, 12, 12])) for _ in range(50)
    ]
    baskets += [
        rng.sample(range(500), 330),
        rng.sample(range(500), 420),
        rng.sample(range(500), 60),
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    basket_items = make_df(
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    assert_same_rows(
        count_frequent_pairs(basket_items, small_basket),
        [(*pair, n) for pair, n in counts.items() if n >= 2],
    )


def test_large_basket_with_only_one_item_of_pair_adds_no_cooccurrence():
    baskets = [[1, 2], [0, 3], [1, 3], [1, 3, 4, 5, 6]]
    basket_items = make_df(
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    assert collect_rows(count_frequent_pairs(basket_items, small_basket=2)) == [
        (1, 3, 2)
    ]


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    large_basket = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    basket_items = large_basket.union(make_df("b bigint, i bigint", [(1, 5), (1, 9)]))
    assert collect_rows(count_frequent_pairs(basket_items)) == [(5, 9, 2)]


@pytest.fixture(params=[1, 10_000], ids=["in portions", "at once"])
def arrow_batch_size(request, spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_connected_components_of_chain_star_and_pair(rng, arrow_batch_size):
    chain = rng.sample(range(1000), 200)
    star = list(range(1000, 1300))
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[7]) for leaf in star),
        (-1, -2),
        (-2, -1),
        (-3, -3),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df("a int, b int", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        sorted(chain),
        star,
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def reference_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    weighted_degrees = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weighted_degrees,
        np.full(len(nodes), 0.15),
    )
    return [
        (node, int(weighted_degrees[i]), scores[i] / len(nodes))
        for node, i in node_index.items()
    ]


def test_pagerank_converges_on_bipartite_graphs(rng):
    edges = [(0, leaf, rng.randrange(1, 9)) for leaf in range(1, 80)] + [
        (n, n + 1, 2) for n in range(100, 140)
    ]
    assert_same_rows(
        pagerank(make_df("a int, b int, weight bigint", edges)),
        reference_pagerank(edges),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("job", ["product_pagerank"])
def test_product_pagerank_matches_exact_solution(result, data_dir):
    edges = [
        row[:3]
        for row in connect_duckdb(data_dir).sql(PRODUCTS_BOUGHT_TOGETHER).fetchall()
    ]
    assert_same_rows(result, reference_pagerank(edges), tolerance=1e-6)


def random_locations(rng, count):
    """Generate locations in a dense cluster, near the antimeridian and a pole, and worldwide, plus duplicates."""
    regions = [
        (-45, -120, 0.001),
        (-45, -120, 0.3),
        (-45, -120, 0.3),
        (10, 180, 0.4),
        (89.5, 0, 0.4),
        (0, 0, 89),
    ]
    coords = [
        (lat + rng.uniform(-r, r), lon + 2 * rng.uniform(-r, r))
        for lat, lon, r in rng.choices(regions, k=count)
    ]
    return [
        (f"{i:04}", *coord, rng.randrange(1, 9))
        for i, coord in enumerate(coords + coords[:5])
    ]


def make_locations_df(locations):
    df = make_df(
        "site string, latitude double, longitude double, weight bigint", locations
    )
    return df.select(
        "site", to_cartesian("latitude", "longitude").alias("position"), "weight"
    )


def haversine(a, b):
    lat_1, lon_1, lat_2, lon_2 = map(math.radians, (*a[1:3], *b[1:3]))
    lon_term = math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_1 - lon_2) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_1 - lat_2) / 2) ** 2 + lon_term))
    )


def test_grid_searches_match_brute_force(rng):
    sites = random_locations(rng, 300)
    points = random_locations(rng, 150) + [
        (f"at {name}", *rest) for name, *rest in sites[:5]
    ]
    grid = SiteGrid(make_locations_df(sites), fan_out=8)
    query_df = make_locations_df(points).selectExpr("site AS point", "position")

    nearby = [
        (point[0], sum(site[3] for site in sites if haversine(point, site) <= 30))
        for point in points
    ]
    assert_same_rows(
        grid.within(query_df, 30).groupBy("point").sum("weight"),
        [row for row in nearby if row[1]],
    )
    nearest = [
        (point[0], *reversed(min((haversine(point, site), site[0]) for site in sites)))
        for point in points
    ]
    assert_same_rows(grid.nearest(query_df, "point"), nearest)


def test_radius_search_aggregates_dense_cluster_without_enumerating_pairs(rng):
    cluster = make_locations_df(
        [
            (f"{n:04}", 20 + rng.random() / 50, 30 + rng.random() / 50, 1)
            for n in range(2000)
        ]
    )
    matches = SiteGrid(cluster).within(
        cluster.selectExpr("site AS point", "position"), 15, tight=True
    )
    n_rows, n_neighbors = matches.selectExpr("count(*)", "sum(weight)").first()
    assert n_neighbors == 2000 * 2000 and n_rows <= 2000 * 64


@pytest.mark.parametrize(("summary_cells", "page_sites"), [(8, 12), (60, 5)])
def test_site_selection_matches_brute_force_greedy_search(
    rng, summary_cells, page_sites
):
    demand = random_locations(rng, 200)
    candidates = random_locations(rng, 25)
    chosen = []
    expected = []
    weights = [location[3] for location in demand]
    for step in (1, 2, 3):
        mean_distances = {
            site: np.average(
                [min(haversine(d, s) for s in [site, *chosen]) for d in demand],
                weights=weights,
            )
            for site in candidates
            if site not in chosen
        }
        chosen.append(
            min(
                site
                for site, km in mean_distances.items()
                if km <= min(mean_distances.values()) + 1e-6
            )
        )
        expected.append((step, chosen[-1][0], mean_distances[chosen[-1]]))
    assert_same_rows(
        choose_sites(
            make_locations_df(demand),
            make_locations_df(candidates),
            3,
            summary_cells,
            page_sites,
        ),
        expected,
    )


def test_site_selection_stops_when_candidates_are_exhausted():
    locations = make_locations_df([("b", 1.0, 1.0, 1), ("a", 1.0, 1.0, 1)])
    assert collect_rows(choose_sites(locations, locations, 5)) == [
        (1, "a", 0.0),
        (2, "b", 0.0),
    ]


def test_collect_as_literal_round_trips_values_and_enforces_row_limit(spark):
    df = make_df(
        "name string, x double",
        [('it\'s "é"\n', 0.1 + 0.2), (None, math.nan), (None, None)],
    )
    assert_same_rows(literal_to_dataframe(spark, collect_as_literal(df, 3)), df)
    with pytest.raises(ValueError, match="at most 2"):
        collect_as_literal(df, 2)


def test_batches_follow_arrival_order_and_preserve_all_rows():
    df = make_df(
        "id int, came timestamp_ntz",
        [(0, None), *((day, ts(f"2025-01-0{day}")) for day in range(1, 7))],
    )
    batches = [
        sorted(row.id for row in batch.collect())
        for batch in split_into_batches(df, 3, "came")
    ]
    assert batches == [[0, 1, 2], [3, 4], [5, 6]]
