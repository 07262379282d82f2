"""Exact Jaccard similarity self-join of documents on word n-grams (shingles), using prefix trees.

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Prune sets that have too many shingles unique to one document to reach the similarity threshold.
3. Sort each remaining set by global frequency, rarest shingle first. Similar sets must then share a token in their
   short prefixes (prefix filtering).
4. Within a size bucket, a prefix token's leader is the lowest set id with that token in its prefix. Each set is sent
   to the leaders of its prefix tokens. This co-locates every similar pair, while near-duplicates, whose tokens mostly
   agree, are shuffled about once.
5. Index each leader's sets in a prefix tree and probe it with the same sets. Large groups are split into blocks, and
   each pair of blocks is a tile handled by one task. A tile returns counts and a spanning forest, never its pairs.

Shingles are compared by 58-bit hashes and whole sets by 128-bit hashes. Nothing else is approximate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftleft,
    sort_array,
    struct,
)

from cartlake.llm.blocks import (
    to_list_array,
    split_into_blocks,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    split_into_words,
)
from cartlake.llm.corpus import deduplicate_by_id, split_by_ids, select_id_and_text
from cartlake.llm.prefix_tree import OrderedSet, PrefixTree
from cartlake.llm.shared_keys import count_shared_keys
from cartlake.operators.graphs import connected_components
from cartlake.operators.joins import lookup_join, get_shuffle_partitions
from cartlake.sinks.scratch import Store, materialize, workspace

BLOCK_TOKENS = 200_000

_HASH_BITS = 58
# Each set counts as at least this many tokens when sizing blocks, which also bounds the number of sets per block.
_LEAST_TOKENS = 200


def similar_documents(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links``.

    Text is split on ASCII whitespace and A-Z are lowercased. A document's shingle set is its distinct n-grams of
    ``n_words`` words, or a single shingle of all its words if it has fewer. Two documents are linked when their Jaccard
    similarity is at least ``percent`` percent. ``component_id`` is the minimum id in the document's connected component.
    Finding the components of a large near-duplicate group takes about one tile per block. Counting its links takes all
    tiles, but documents that differ only in unique shingles, such as a serial number, are collapsed into one first.

    Null texts and texts without words have no shingles or links. Long texts are not truncated. Null and duplicate ids
    are handled by ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "n_words must be positive, and percent must lie above 0 and at most at 100"
        )
    texts = select_id_and_text(deduplicate_by_id(docs))
    with workspace(docs.sparkSession) as store:
        digests = store(
            texts.mapInArrow(
                partial(_compute_set_digests, n_words=n_words),
                "doc_id long, size long, digest binary",
            )
        )
        sets = digests.filter("size > 0").groupBy("digest", "size")
        sets = store(
            sets.agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        )

        candidates = store(_filter_by_overlap_bound(texts, sets, n_words, percent))
        candidate_ids = candidates.selectExpr("set_id AS doc_id")
        candidate_texts = split_by_ids(texts, candidate_ids)[0].join(
            candidate_ids, "doc_id", "left_semi"
        )
        shingled = store(
            candidate_texts.mapInArrow(
                partial(_compute_shingle_arrays, n_words=n_words),
                "set_id long, shingles array<long>",
            )
        )
        ordered_sets = store(
            _sort_tokens_by_frequency(shingled).join(candidates, "set_id")
        )
        if count_links:
            linked_sets = _count_links_by_family(
                ordered_sets, percent, block_tokens, store
            )
        else:
            linked_sets = _TiledJoin(
                ordered_sets, percent, block_tokens, store
            ).components_only()

        labeled_docs = lookup_join(
            digests, sets.drop("size").join(linked_sets, "set_id", "left"), "digest"
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, set_id, doc_id) AS component_id",
        ]
        if count_links:
            columns.append("nvl(copies - 1, 0) + nvl(n_links, 0) AS n_links")
        return materialize(labeled_docs.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each ``similar_documents`` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    components = similar_documents(docs, n_words, percent, count_links=False)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    candidate_docs, other_docs = split_by_ids(docs, duplicate_ids)
    return other_docs.unionByName(
        candidate_docs.join(duplicate_ids, "doc_id", "left_anti")
    )


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in a block, including duplicates, and the shingle count per text."""
    words, offsets = split_into_words(texts)
    encoded_words = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad each text with zeros so shingles cannot cross document boundaries.
    lengths = np.diff(offsets)
    starts = offsets[:-1] + n_words * np.arange(len(texts))
    padded_hashes = np.zeros(len(words) + n_words * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, lengths)] = word_hashes[
        encoded_words.indices.to_numpy()
    ]
    ngram_hashes = padded_hashes
    for shift in range(1, n_words):
        ngram_hashes = (
            ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + padded_hashes[shift:]
        )
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    return (
        mix64(ngram_hashes[concat_ranges(starts, counts)]) >> (64 - _HASH_BITS),
        counts,
    )


def _build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    shingles, counts = _hash_shingles(texts, n_words)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    )
    return [
        doc_shingles[is_run_start(doc_shingles)] for doc_shingles in sorted_shingles
    ]


def _compute_set_digests(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches):
        sets = _build_shingle_sets(block["text"], n_words)
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "size": [len(shingle_set) for shingle_set in sets],
                "digest": digests,
            }
        )


def _compute_shingle_arrays(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches):
        sets = _build_shingle_sets(block["text"], n_words)
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
        )
        yield pa.record_batch({"set_id": block["doc_id"], "shingles": shingles})


def _filter_by_overlap_bound(
    texts: DataFrame, sets: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Keep the sets that could reach the threshold if a single other set contained all of their shared shingles."""

    def extract_keys(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = _hash_shingles(block, n_words)
        return np.repeat(np.arange(len(block)), counts), shingles

    n_keys = sets.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    shared_counts = sets.join(
        count_shared_keys(texts, extract_keys, n_keys).withColumnRenamed(
            "doc_id", "set_id"
        ),
        "set_id",
    )
    return shared_counts.filter(f"100 * n_shared >= {percent} * size").select(
        "set_id", "size", "copies"
    )


def _sort_tokens_by_frequency(shingled: DataFrame) -> DataFrame:
    """Return each set's shared shingles as ascending ``tokens``, with their log frequency in the high bits."""
    exploded = shingled.selectExpr("set_id", "explode(shingles) AS shingle")
    frequencies = exploded.groupBy("shingle").count().filter("count > 1")
    log_frequencies = frequencies.selectExpr(
        "shingle", "least(floor(log2(count - 1)), 31) AS level"
    )
    token = shiftleft("level", _HASH_BITS) + col("shingle")
    grouped = lookup_join(exploded, log_frequencies, "shingle", "inner").groupBy(
        "set_id"
    )
    return grouped.agg(sort_array(collect_list(token)).alias("tokens"))


def _count_links_by_family(
    ordered_sets: DataFrame, percent: int, block_tokens: int, store: Store
) -> DataFrame:
    """Return each ``set_id`` with its ``component`` and its ``n_links`` to documents in other sets.

    A *family* is a group of sets with the same size and shared tokens, such as letters generated from one template.
    Members overlap each other in exactly those tokens and overlap any other set equally, so only the member with the
    lowest id is joined, as the family's representative.
    """
    members = ordered_sets.selectExpr(
        "set_id",
        "copies",
        "struct(xxhash64(size, tokens) AS high, xxhash64(-size, tokens) AS low) AS family",
        f"100L * size(tokens) >= {percent} * (2 * size - size(tokens)) AS links_within",
    )
    families = store(
        members.groupBy("family").agg(
            F.min("set_id").alias("head"), F.sum("copies").alias("n_docs")
        )
    )
    representatives = store(
        ordered_sets.drop("copies").join(
            families.selectExpr("head AS set_id", "n_docs AS copies"), "set_id"
        )
    )
    external_links = (
        _TiledJoin(representatives, percent, block_tokens, store)
        .with_link_counts()
        .withColumnRenamed("set_id", "head")
    )
    return lookup_join(
        members, families.join(external_links, "head", "left"), "family"
    ).selectExpr(
        "set_id",
        "coalesce(component, IF(links_within, head, set_id)) AS component",
        "nvl(n_links, 0) + IF(links_within, n_docs - copies, 0) AS n_links",
    )


class _TiledJoin:
    """Self-joins materialized, ordered sets within each leader's group.

    A *placement* assigns a set to one ``block`` of a ``leader``'s ``n_blocks``. The first ``n_open`` blocks are joined
    with every block; the remaining blocks are not joined with each other.
    """

    def __init__(
        self, ordered_sets: DataFrame, percent: int, block_tokens: int, store: Store
    ):
        self._ordered = ordered_sets
        self._percent = percent
        self._block_tokens = block_tokens
        self._store = store
        # Tokens unique to a set are the rarest, so each one omitted shortens the prefix by one.
        prefix_length = (
            f"int(greatest(size(tokens) - ({percent} * size + 99) DIV 100 + 1, 0))"
        )
        weight_expr = (
            f"least(greatest(size(tokens), {_LEAST_TOKENS}), {block_tokens}) AS room"
        )
        # Join within power-of-two size buckets, replicating each set to the buckets a larger match could fall in.
        size_bucket_expr = f"explode(sequence(floor(log2(size)), floor(log2(100 * size DIV {percent})))) AS scale"
        bucketed_sets = ordered_sets.selectExpr("*", weight_expr, size_bucket_expr)
        prefixes = bucketed_sets.selectExpr(
            "set_id",
            "room",
            "scale",
            f"explode(slice(tokens, 1, {prefix_length})) AS token",
        )
        join_keys = ["token", "scale"]
        leaders = (
            prefixes.groupBy(*join_keys)
            .agg(F.min("set_id").alias("leader"), count("*").alias("n"))
            .filter("n > 1")
        )
        self._members = store(
            lookup_join(prefixes, leaders, join_keys, "inner")
            .select("set_id", "room", "leader")
            .distinct()
        )

    def with_link_counts(self) -> DataFrame:
        matches = self._join(
            self._place(self._members.withColumn("is_open", lit(True)))
        )
        return self._components(matches).join(
            matches.groupBy("set_id").agg(F.sum("n_links").alias("n_links")), "set_id"
        )

    def components_only(self) -> DataFrame:
        """Find components in two passes, the first joining one block per group with all of that group's blocks.

        The second pass skips pairs of sets that are both already in the group's largest component.
        """
        placements = self._store(
            self._place(self._members.withColumn("is_open", lit(True)))
        )
        matches = self._join(placements.withColumn("n_open", lit(1)))
        components = self._components(matches)
        multi_block_members = placements.filter("n_blocks > 1").select(
            *self._members.columns
        )
        if multi_block_members.isEmpty():
            return components
        labeled = self._store(multi_block_members.join(components, "set_id", "left"))
        component_sizes = (
            labeled.filter("component IS NOT NULL")
            .groupBy("leader", "component")
            .count()
        )
        largest = component_sizes.groupBy("leader").agg(
            expr("max(struct(count, component)).component AS largest")
        )
        flagged = lookup_join(labeled, largest, "leader").withColumn(
            "is_open", expr("(component = largest) IS NOT TRUE")
        )
        return self._components(matches.union(self._join(self._place(flagged))))

    def _place(self, members: DataFrame) -> DataFrame:
        """Hash-partition each group's open members into its first ``n_open`` blocks and the others into the rest."""
        block_counts = members.groupBy("leader").agg(
            expr(f"ceil(sum(IF(is_open, room, 0)) / {self._block_tokens}) AS n_open"),
            expr(f"ceil(sum(IF(is_open, 0, room)) / {self._block_tokens}) AS n_closed"),
        )
        block_expr = "IF(is_open, pmod(xxhash64(set_id), n_open), n_open + pmod(xxhash64(set_id), n_closed)) AS block"
        active_members = lookup_join(
            members, block_counts.filter("n_open > 0"), "leader", "inner"
        )
        return active_members.selectExpr(
            "*", block_expr, "n_open + n_closed AS n_blocks"
        )

    def _join(self, placements: DataFrame) -> DataFrame:
        """Replicate each set to its tiles, keyed by ``leader`` and ``low``/``high`` block, and join each tile."""
        fanout = expr("IF(block < n_open, n_blocks, n_open) AS n_others")
        groups_by_set = placements.groupBy("set_id").agg(
            collect_list(struct("leader", "block", fanout)).alias("groups")
        )
        members = self._ordered.join(groups_by_set, "set_id").selectExpr(
            "*", "inline(groups)"
        )
        tile_rows = members.selectExpr(
            "*", "explode(sequence(0L, n_others - 1)) AS other"
        ).selectExpr(
            *self._ordered.columns,
            "leader",
            "filter(groups.leader, one -> one < leader) AS earlier_leaders",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        percent = self._percent

        def process_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, percent)

        # Fix the partition count: tiles take far longer to process than Spark would estimate from their byte size.
        tiles = tile_rows.repartition(
            get_shuffle_partitions(tile_rows), "leader", "low", "high"
        ).groupBy("leader", "low", "high")
        return self._store(
            tiles.applyInArrow(process_tile, "set_id long, root long, n_links long")
        )

    def _components(self, matches: DataFrame) -> DataFrame:
        """Return each linked ``set_id`` with its ``component``, identified by the minimum set id in it."""
        labels = connected_components(
            matches.selectExpr("set_id AS a", "root AS b")
        ).toDF("set_id", "label")
        return lookup_join(
            labels,
            labels.groupBy("label").agg(F.min("set_id").alias("component")),
            "label",
        ).drop("label")


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked set's link count within the tile, weighted by copies, and its spanning forest ``root``.

    A pair that shares several leaders is counted only under the lowest one.
    """
    ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    sets = list(map(OrderedSet, tile["tokens"].to_numpy(), sizes))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    build_rows = np.flatnonzero(blocks == low)
    probe_rows = np.flatnonzero(blocks == high)
    earlier_leaders, rows_by_leader = tile["earlier_leaders"].to_pylist(), {}
    for row, leaders in enumerate(earlier_leaders):
        for leader in leaders:
            rows_by_leader.setdefault(leader, []).append(row)
    rows_by_leader = {leader: np.array(rows) for leader, rows in rows_by_leader.items()}

    n_links = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    if len(build_rows):
        tree = PrefixTree([sets[row] for row in build_rows])
        for build_index, probe_indices in tree.similar(
            [sets[row] for row in probe_rows], percent
        ):
            row = build_rows[build_index]
            should_count = (ids > ids[row]) | (low != high)
            for leader in earlier_leaders[row]:
                should_count[rows_by_leader[leader]] = False
            matched_rows = probe_rows[probe_indices][
                should_count[probe_rows[probe_indices]]
            ]
            n_links[row] += copies[matched_rows].sum()
            n_links[matched_rows] += copies[row]
            if (roots[matched_rows] != roots[row]).any():
                roots[np.isin(roots, roots[matched_rows])] = roots[row]
    return pa.table({"set_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
