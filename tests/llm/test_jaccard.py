import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlake.llm import jaccard, prefix_tree
from cartlake.llm.prefix_tree import OrderedSet, PrefixTree
from cartlake.llm.queries import near_copy_groups
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_concatenations,
    assign_doc_ids,
    random_text,
    read_sample_texts,
    apply_random_edits,
    write_corpus,
)


def reference_jaccard_join(
    texts: dict[int, str | None], n_words: int, threshold_percent: int
) -> dict[int, dict]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words, 0) + 1)
        shingle_sets[doc_id] = {
            tuple(words[start : start + n_words]) for start in starts if words
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbors = {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        union_sizes = {
            other_id: len(shingles) + len(shingle_sets[other_id]) - overlap
            for other_id, overlap in overlaps.items()
        }
        neighbors[doc_id] = [
            other_id
            for other_id, union_size in union_sizes.items()
            if 100 * overlaps[other_id] >= threshold_percent * union_size
        ]
    components = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": components[doc_id],
            "n_links": len(neighbors[doc_id]),
        }
        for doc_id in texts
    }


def test_near_duplicate_groups_match_reference(spark, sample_dir, tmp_path):
    long_text = random_text(40_000, 2)
    # The first pair (100 and 90 shingles) is exactly at the threshold; the second (100 and 89) is just below it.
    boundary_texts = [
        random_text(102, 3),
        random_text(92, 3),
        random_text(102, 4),
        random_text(91, 4),
    ]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tB",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 50, 0),
        *boundary_texts,
    ]
    texts = (
        read_sample_texts(sample_dir)
        | assign_doc_ids(synthetic_texts)
        | {-5: random_text(102, 3)}
    )
    assert collect_by_id(
        near_copy_groups(spark, write_corpus(tmp_path, texts))
    ) == reference_jaccard_join(texts, 3, 90)


@pytest.mark.parametrize(("n_words", "percent"), [(5, 80), (1, 50)])
@pytest.mark.parametrize("count_links", [True, False])
def test_large_groups_are_tiled_without_losing_links(
    spark, n_words, percent, count_links
):
    edit_chain = [random_text(150, 2)]
    for seed in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, seed))
    dense_cluster = [
        apply_random_edits(random_text(120, 1), seed % 4, seed) for seed in range(150)
    ]
    synthetic_texts = [
        *dense_cluster,
        *edit_chain,
        *random_concatenations([f"{word} " for word in "abcdefghijkl"], 60, 12),
    ]
    random.Random(0).shuffle(synthetic_texts)
    texts = assign_doc_ids(synthetic_texts, 0)
    result_df = jaccard.similar_documents(
        make_documents_df(spark, texts.items()),
        n_words,
        percent,
        count_links,
        block_tokens=4000,
    )
    output_columns = result_df.columns[1:]
    expected = reference_jaccard_join(texts, n_words, percent)
    assert collect_by_id(result_df) == {
        doc_id: {name: row[name] for name in output_columns}
        for doc_id, row in expected.items()
    }
    assert ("n_links" in output_columns) == count_links


def test_templated_documents_are_collapsed_before_join(spark, monkeypatch):
    def make_variants(template_seed: int, n_unique_words: int) -> list[str]:
        return [
            f"{random_text(102, template_seed)} {random_text(n_unique_words, 1000 * template_seed + i)}"
            for i in range(100)
        ]

    def tiled_join_spy(ordered_df, *args):
        join_input_counts.append(ordered_df.count())
        return original_tiled_join(ordered_df, *args)

    join_input_counts = []
    original_tiled_join = jaccard._TiledJoin
    monkeypatch.setattr(jaccard, "_TiledJoin", tiled_join_spy)
    # Variants with two unique words match each other. Those with eight match only their unmodified template.
    texts = assign_doc_ids(
        [
            *make_variants(1, 2),
            *make_variants(1, 2)[:9],
            *make_variants(2, 8),
            *make_variants(2, 8)[:9],
            *make_variants(3, 8),
        ]
    )
    texts |= assign_doc_ids([random_text(102, 1), random_text(102, 3)], 2 * 10**12)
    assert collect_by_id(
        jaccard.similar_documents(make_documents_df(spark, texts.items()), 3, 90)
    ) == reference_jaccard_join(texts, 3, 90)
    assert join_input_counts == [5]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_prefix_tree_matches_brute_force(percent, monkeypatch):
    monkeypatch.setattr(prefix_tree, "_MAX_CELLS", 500)
    rng = random.Random(percent)
    token_lists = [sorted(rng.sample(range(10), rng.randint(1, 8))) for _ in range(300)]
    sets = [
        OrderedSet(np.array(tokens), len(tokens) + rng.randint(0, 1))
        for tokens in token_lists
    ]
    actual_pairs = {
        (member, probe)
        for member, probes in PrefixTree(sets[:120]).similar(sets, percent)
        for probe in probes
    }
    overlaps = {
        (a, b): len({*token_lists[a]} & {*token_lists[b]})
        for a in range(120)
        for b in range(300)
    }
    assert actual_pairs == {
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (sets[a].size + sets[b].size - n)
    }


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    expected_rows = [
        (1, random_text(200, 1)),
        (4, random_text(200, 2)),
        (5, None),
        (6, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *expected_rows,
            (2, random_text(200, 1)),
            (3, apply_random_edits(random_text(200, 1), 2, 0)),
        ],
    )
    assert Counter(jaccard.drop_near_duplicates(docs_df).collect()) == Counter(
        make_documents_df(spark, expected_rows).collect()
    )
