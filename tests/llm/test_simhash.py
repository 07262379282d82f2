import random

import pytest
import regex
import xxhash

from cartlake.llm import simhash
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    apply_random_edits,
)


def to_signed_int64(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def plain_fingerprint(text: str | None) -> int:
    terms = set(regex.findall(simhash.TERM_PATTERN, (text or "").lower()))
    weighted_hashes = [
        (
            xxhash.xxh64_intdigest(term.encode(), seed=42),
            min(len(term), simhash.MAX_WEIGHT),
        )
        for term in terms
    ]
    bit_sums = (
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "tie vot",
        "Tie, VOT tie",
        "x" * 5000,
        random_text(300, 1),
        random_text(30_000, 2),
    ]
    results = collect_by_id(
        simhash.fingerprints(make_documents_df(spark, enumerate(texts)))
    )
    assert [results[doc_id]["fingerprint"] for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


def test_hamming_distance_increases_with_edit_count(spark):
    texts = [
        random_text(2000, 1),
        apply_random_edits(random_text(2000, 1), 3, 0),
        apply_random_edits(random_text(2000, 1), 500, 0),
        random_text(2000, 2),
    ]
    results = collect_by_id(
        simhash.fingerprints(make_documents_df(spark, enumerate(texts)))
    )
    few_edits_distance, many_edits_distance, unrelated_distance = (
        hamming_distance(results[0]["fingerprint"], results[k]["fingerprint"])
        for k in (1, 2, 3)
    )
    assert few_edits_distance <= 3 < many_edits_distance < 22 < unrelated_distance


@pytest.mark.parametrize("n_fingerprints", [10, 10**6, 10**10])
def test_any_three_bit_flips_leave_some_table_key_unchanged(n_fingerprints):
    masks = simhash.build_table_masks(3, n_fingerprints)
    rng = random.Random(0)
    assert (
        min(hamming_distance(mask, 0) for mask in masks) > n_fingerprints.bit_length()
    )
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 512), (3, 8), (6, 512)])
def test_neighbor_search_matches_brute_force(spark, radius, tile_size):
    rng = random.Random(radius)
    centers = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(20))]
    sampled_centers = rng.choices(centers, [10] + [1] * 21, k=400)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in sampled_centers
    )
    fingerprints = [
        to_signed_int64(center ^ flip_mask)
        for center, flip_mask in zip(sampled_centers, flip_masks)
    ]
    fingerprints_df = spark.createDataFrame(
        enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    for doc_id, row in collect_by_id(
        simhash.with_neighbors(fingerprints_df, radius, tile_size)
    ).items():
        neighbor_ids = [
            other_id
            for other_id, fingerprint in enumerate(fingerprints)
            if hamming_distance(fingerprint, fingerprints[doc_id]) <= radius
        ]
        assert (row["n_near"], row["first_near_id"]) == (
            len(neighbor_ids) - 1,
            neighbor_ids[0],
        )
