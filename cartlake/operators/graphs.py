"""Algorithms on undirected graphs, represented as edge lists with endpoint columns ``a`` and ``b``."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from cartlake.operators.joins import lookup_join
from cartlake.sinks.scratch import Store, materialize, workspace

# About a million edges at Spark's default Arrow batch size.
_BATCHES_IN_MEMORY = 100
_STEPS_PER_CHECKPOINT = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbor``, preserving its other columns."""
    both_directions = "inline(array(named_struct('node', a, 'neighbor', b), named_struct('node', b, 'neighbor', a)))"
    return edges.selectExpr(both_directions, "*").drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another with its ``component``, identified by one of its member nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every node with the
    lowest-hashing node that any task can connect it to. The graph shrinks by a constant factor each time, so even a
    long path needs only O(log n) iterations, and a high-degree node costs no more than a partial aggregate.
    """
    with workspace(edges.sparkSession) as store:
        return materialize(_contract_graph(edges, store))


def _contract_graph(edges: DataFrame, store: Store) -> DataFrame:
    label_history = []
    for seed in count():
        stars = store(_contract_local_stars(edges.filter("a != b"), seed))
        if label_history and stars.isEmpty():
            break
        labels = stars.groupBy("node").agg(
            expr(f"min(struct(xxhash64('{seed}', root), root)).root AS component")
        )
        label_history.append(labels)
        relabeled = lookup_join(
            lookup_join(stars, labels.toDF("node", "a"), "node"),
            labels.toDF("root", "b"),
            "root",
        )
        edges = relabeled.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()

    components = label_history.pop()
    for labels in reversed(label_history):
        resolved = lookup_join(
            labels, components.toDF("component", "final"), "component"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _contract_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Reduce each bounded chunk of edges to star graphs, mapping each ``node`` to its lowest-hashing reachable ``root``."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_IN_MEMORY):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.chunked_array(table["a"].chunks + table["b"].chunks)
            hashes = np.concatenate(
                [table["hash_a"].to_numpy(), table["hash_b"].to_numpy()]
            )
            nodes = pc.unique(endpoints.take(np.argsort(hashes)))
            a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (roots_differ := root[a] != root[b]).any():
                a = root[a[roots_differ]]
                b = root[b[roots_differ]]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    hashed = edges.selectExpr(
        "a", "b", f"xxhash64('{seed}', a) AS hash_a", f"xxhash64('{seed}', b) AS hash_b"
    )
    node_type = dict(edges.dtypes)["a"]
    return hashed.mapInArrow(to_stars, f"node {node_type}, root {node_type}")


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each node's connected component to ``nodes``. An isolated node forms its own component."""
    labeled = nodes.join(connected_components(edges), "node", "left")
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "node"))
    )
    return lookup_join(
        labeled, labeled.groupBy("component").agg(*aggregates), "component"
    ).drop("component")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the ``strength`` (sum of edge ``weight``) and weighted PageRank ``score`` of every ``node`` with an edge.

    Iterates until no score's relative change exceeds ``tolerance``. The transition matrix of an undirected graph
    has real eigenvalues, so Chebyshev acceleration applies (Golub and Varga, 1961): blending in the scores from
    two steps back scales the error by 0.56 per step instead of 0.85, at the default damping.
    """
    if not 0 < damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be at least 1e-12"
        )
    with workspace(edges.sparkSession) as store:
        return materialize(
            _iterate_pagerank(symmetrize_edges(store(edges)), damping, tolerance, store)
        )


def _iterate_pagerank(
    edges: DataFrame, damping: float, tolerance: float, store: Store
) -> DataFrame:
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    # Numeric IDs are cheaper than node names to shuffle and group by in every step.
    nodes = store(strengths.withColumn("source", monotonically_increasing_id()))
    n_nodes = max(nodes.count(), 1)
    targets = nodes.selectExpr("node AS neighbor", "source AS target")
    indexed_edges = lookup_join(lookup_join(edges, nodes, "node"), targets, "neighbor")
    normalized_edges = indexed_edges.selectExpr(
        "source", "target", "weight / strength AS share"
    )
    # A zero-weight self-loop carries each node's score forward, so that a step reads the scores only once.
    transitions = store(
        normalized_edges.unionByName(
            nodes.selectExpr("source", "source AS target", "0D AS share")
        )
    )

    scores = nodes.selectExpr(
        "source", f"1 / {n_nodes} AS score", "double(NULL) AS before", "2D AS mix"
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _pagerank_step(
                transitions, scores, (1 - damping) / n_nodes, damping
            )
        scores = store(scores)
        if scores.filter(f"abs(score - before) > {tolerance}D * score").isEmpty():
            return nodes.join(scores, "source").select("node", "strength", "score")


def _pagerank_step(
    transitions: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one PageRank step. The Chebyshev weight ``mix`` is a column so that all steps reuse the same generated code."""
    state_cols = (
        expr(f"max(IF(source = target, {name}, NULL)) AS {name}")
        for name in ("score", "before", "mix")
    )
    contributions = lookup_join(transitions, scores, "source", "inner")
    aggregated = contributions.groupBy("target").agg(
        expr(f"{teleport}D + {damping}D * sum(score * share) AS plain"), *state_cols
    )
    return aggregated.selectExpr(
        "target AS source",
        "coalesce(before + mix * (plain - before), plain) AS score",
        "score AS before",
        f"1 / (1 - {damping**2 / 4}D * mix) AS mix",
    )
