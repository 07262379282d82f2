"""SimHash fingerprints (Charikar, 2002) and near-duplicate search using permuted block tables (Manku et al., 2007).

Both are implemented entirely in Spark SQL.
"""

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
)

from cartlake.llm.corpus import deduplicate_by_id, select_id_and_text
from cartlake.operators.joins import lookup_join
from cartlake.sinks.scratch import materialize

FINGERPRINT_BITS = 64
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MAX_WEIGHT = 12
TILE_SIZE = 512

_MAX_TABLES = 128


def fingerprints(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each document.

    Each distinct lowercased term is hashed and weighted by its length, capped at ``MAX_WEIGHT``. Length is a proxy for
    rarity that keeps fingerprints comparable across corpora. A fingerprint bit is set when the hashes with that bit
    set account for more than half the total weight. Ties leave it unset, so text that is null, empty or has no terms
    gets fingerprint 0. Long texts are not truncated. Null and duplicate ids are handled by ``deduplicate_by_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    terms = array_distinct(regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0))
    features = select_id_and_text(deduplicate_by_id(docs)).select(
        "doc_id", explode_outer(terms).alias("term")
    )
    features = features.selectExpr(
        "doc_id",
        "xxhash64(term) AS hash",
        f"least(nvl(length(term), 0), {MAX_WEIGHT}) AS weight",
    )
    # Each sum covers two bit positions, one in each half of a long. Terms are aggregated map-side, before the shuffle.
    half = FINGERPRINT_BITS // 2
    packed_sums = [
        expr(f"sum((shiftright(hash, {bit}) & {1 << half | 1}) * weight) AS for_{bit}")
        for bit in range(half)
    ]
    aggregated = features.groupBy("doc_id").agg(
        F.sum("weight").alias("total"), *packed_sums
    )
    bit_weights = [f"(for_{bit} & {(1 << half) - 1})" for bit in range(half)]
    bit_weights += [f"shiftright(for_{bit}, {half})" for bit in range(half)]
    majority_bits = [
        expr(f"shiftleft(bigint(2 * {weight} > total), {bit})")
        for bit, weight in enumerate(bit_weights)
    ]
    return aggregated.select(
        "doc_id",
        reduce(lambda acc, bit: acc.bitwiseOR(bit), majority_bits).alias("fingerprint"),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical fingerprints, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def build_table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return the bitmask that defines each table's key, as a signed long.

    The bits are split into blocks. Fingerprints within the radius differ in at most ``radius`` blocks, so with one
    table per combination of remaining blocks, they share a key in at least one table. Masking the selected blocks is
    equivalent to permuting them to the front. More blocks mean longer keys and more tables, so keys are made just long
    enough that unrelated fingerprints rarely collide.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must lie between 0 and {FINGERPRINT_BITS - 1}")
    n_blocks = radius + 1
    while (
        FINGERPRINT_BITS * (n_blocks - radius) / n_blocks
        < n_fingerprints.bit_length() + 4
    ):
        if math.comb(n_blocks + 1, radius) > _MAX_TABLES:
            break
        n_blocks += 1
    blocks = [
        (1 << FINGERPRINT_BITS * (i + 1) // n_blocks)
        - (1 << FINGERPRINT_BITS * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - radius))
    return [
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def find_near_fingerprints(
    distinct_fingerprints: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find each fingerprint's neighbors within the Hamming radius. The input must be unique on ``fingerprint``.

    Each output row has a ``fingerprint`` and an array ``near`` of matching input rows. A fingerprint may have several
    output rows, and each neighbor appears exactly once across them. To limit skew, large buckets are split into tiles
    of about ``tile_size`` rows that are searched by separate tasks.
    """
    masks = lit(build_table_masks(radius, distinct_fingerprints.count())).cast(
        "array<long>"
    )
    exploded = distinct_fingerprints.select(
        "fingerprint",
        struct("*").alias("row"),
        posexplode(masks).alias("table", "mask"),
    )
    entries = exploded.selectExpr(
        "fingerprint", "row", "table", "fingerprint & mask AS key"
    )
    shared_key_counts = entries.groupBy("table", "key").count().filter("count > 1")
    buckets = shared_key_counts.select(
        "table", "key", ceil(col("count") / tile_size).alias("n_tiles")
    )
    members = materialize(lookup_join(entries, buckets, ["table", "key"], "inner"))

    tiled = members.withColumn("tile", expr("pmod(xxhash64(fingerprint), n_tiles)"))
    tiles = tiled.groupBy("table", "key", "tile").agg(
        collect_list("row").alias("others")
    )
    probes = members.selectExpr(
        "fingerprint", "table", "key", "explode(sequence(0L, n_tiles - 1)) AS tile"
    )

    def is_new_neighbor(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        matched_earlier_table = exists(
            F.slice(masks, 1, col("table")),
            lambda mask: diff_bits.bitwiseAND(mask) == 0,
        )
        return bit_count(diff_bits).between(1, radius) & ~matched_earlier_table

    candidates = lookup_join(probes, tiles, ["table", "key", "tile"], "inner")
    return candidates.select(
        "fingerprint", F.filter("others", is_new_neighbor).alias("near")
    )


def with_neighbors(
    doc_fingerprints: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add neighbor statistics to the output of ``fingerprints``. The input is read twice, so materialize it first.

    ``n_near`` is the number of other documents within the radius, and ``first_near_id`` is the smallest id among them
    and the document itself. Fingerprints are deduplicated, so each distinct value is searched only once.
    """
    doc_fingerprints = doc_fingerprints.select("doc_id", "fingerprint")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            count("*").alias("n"), F.min("doc_id").alias("first")
        )
    )
    neighbor_stats = find_near_fingerprints(
        distinct_fingerprints, radius, tile_size
    ).selectExpr(
        "fingerprint",
        "aggregate(near.n, 0L, (total, n) -> total + n) AS n",
        "array_min(near.first) AS first",
    )
    totals = distinct_fingerprints.unionByName(neighbor_stats).groupBy("fingerprint")
    totals = totals.agg(
        (F.sum("n") - 1).alias("n_near"), F.min("first").alias("first_near_id")
    )
    return lookup_join(doc_fingerprints, totals, "fingerprint").select(
        "doc_id", "fingerprint", "n_near", "first_near_id"
    )
