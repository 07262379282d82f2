import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cartlake.llm import repeats
from cartlake.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from cartlake.llm.queries import repeated_passages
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


def reference_remove_repeats(
    texts: dict[int, str | None], width: int
) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, duplicate_mask = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = b"x" * width
        seen.update(windows)
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = {
            "n_bytes": len(data),
            "removed": removed_spans,
            "kept": kept_bytes,
        }
    return results


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"abaab", b"\xff"]),
        min_size=1,
        max_size=80,
    ).map(b"".join)
)
@example(b"a" * 300)
@example(bytes(range(255, -1, -1)))
@example(random_text(400, 1).encode() * 2)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == suffix_array
    expected_lcp = [
        len(commonprefix([text[prev_start:], text[start:]]))
        for prev_start, start in zip([len(text), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(data, np.array(suffix_array))[suffix_array].tolist()
        == expected_lcp
    )


def test_repeated_passages_match_reference(spark, sample_dir, tmp_path):
    line = random_text(40, 1).replace("é", "e")
    long_text = random_text(15_000, 2)
    boundary_texts = [line[:100], f"#{line[:49]}#", f"#{line[10:60]}#", line[:50]]
    boundary_texts += [line[100:130], line[130:160], line[100:160]]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(30, 3) * 3,
        "a" * 40_000,
        "a" * 777,
        long_text,
        apply_random_edits(long_text, 30, 0),
    ]
    texts = read_sample_texts(sample_dir) | assign_doc_ids(synthetic_texts)
    expected = {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in reference_remove_repeats(texts, 50).items()
    }
    assert (
        collect_by_id(repeated_passages(spark, write_corpus(tmp_path, texts)))
        == expected
    )


@pytest.mark.parametrize("width", [16, 50])
def test_oversized_shards_are_split_without_losing_repeats(spark, width):
    boilerplate_texts = [
        f"{random_text(9, seed)} {random_text(12, 0)} {random_text(9, -seed - 500)}"
        for seed in range(1, 80)
    ]
    periodic_texts = random_concatenations(["ab" * 9, "a" * 13, "b", "é" * 7], 200, 14)
    texts = assign_doc_ids(
        [
            *boilerplate_texts,
            random_text(900, 0),
            apply_random_edits(random_text(900, 0), 9, 0),
            *periodic_texts,
        ],
        -100,
    )
    result_df = repeats.find_repeats(
        make_documents_df(spark, texts.items()), width, shard_bytes=200
    )
    assert collect_by_id(result_df) == reference_remove_repeats(texts, width)


def test_remove_repeats_preserves_utf8_boundaries_and_columns(spark):
    # The characters on either side of the passage differ between documents but share the UTF-8 bytes adjacent to it.
    passage = random_text(20, 1)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"é{passage}😀"),
            (2, f"before ©{passage}😁 after"),
            (3, passage),
            (4, None),
        ],
    )
    deduplicated_df = repeats.remove_repeats(docs_df)
    rows = {
        doc_id: (row["text"], row["n_chars"], row["removed"])
        for doc_id, row in collect_by_id(deduplicated_df).items()
    }
    assert deduplicated_df.columns == docs_df.columns and rows[1][0] == f"é{passage}😀"
    assert rows[2] == ("before  after", 13, "removed")
    assert (rows[3], rows[4]) == (("", 0, "removed"), (None, None, "removed"))
