from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlake.llm import packing
from cartlake.llm.corpus import get_tokenizer_path
from cartlake.llm.queries import BYTE_BPE_FILE, packed_sequences
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_concatenations,
    assign_doc_ids,
    random_text,
    read_sample_texts,
    write_corpus,
)

TEXT_FRAGMENTS = [
    "a",
    "B",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    ",",
    "1",
    "é",
    "à",
    " ",
    " ",
    "\x85",
    "\x1c",
    "<|endoftext|>",
]


def group_contiguous_pieces(
    pieces: list[dict], group_key: str, offset_key: str
) -> dict[int, list[dict]]:
    """Group pieces by ``group_key``, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p[offset_key]):
        group = groups[piece[group_key]]
        assert piece[offset_key] == (
            group[-1][offset_key] + group[-1]["length"] if group else 0
        )
        group.append(piece)
    return groups


def assert_valid_packing(pieces: list[dict], texts: dict[int, str | None]) -> float:
    """Assert that every token is packed exactly once and no sequence exceeds capacity. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert sum(piece["length"] for piece in doc_pieces) == len(token_ids)
        for piece in doc_pieces:
            checksum = crc32(token_ids[piece["start"] :][: piece["length"]])
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                checksum,
                len(token_ids),
            )
    lengths = [
        sum(piece["length"] for piece in sequence_pieces)
        for sequence_pieces in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert max(lengths) <= 1024
    return 1 - sum(lengths) / (1024 * len(lengths))


def test_every_token_is_packed_once_with_little_padding(spark, sample_dir, tmp_path):
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        random_text(50_000, 1),
        *random_concatenations(TEXT_FRAGMENTS, 2000, 20),
    ]
    texts = read_sample_texts(sample_dir) | assign_doc_ids(synthetic_texts)
    assert (
        assert_valid_packing(
            packed_sequences(spark, write_corpus(tmp_path, texts))
            .toArrow()
            .to_pylist(),
            texts,
        )
        < 0.01
    )


@pytest.mark.parametrize("slack", [0, 0.02, 1])
def test_split_pieces_fill_size_class_within_slack(slack):
    lengths = np.arange(1, 2100)
    doc_indices, piece_lengths = packing.split_into_size_classes(lengths, 1024, slack)
    assert (np.bincount(doc_indices, piece_lengths) == lengths).all()
    assert (piece_lengths >= (1 - slack) * (1024 // (1024 // piece_lengths))).all()
    assert slack < 1 or (np.bincount(doc_indices) == np.ceil(lengths / 1024)).all()


def test_full_sequence_contains_k_pieces_of_size_class_k():
    packer, rng, packed_pieces = (
        packing.HarmonicBinPacker(64),
        np.random.default_rng(0),
        [],
    )
    for _ in range(20):
        packed_pieces += packer.add(
            pa.record_batch({"length": rng.integers(1, 65, 50)})
        ).to_pylist()
    for sequence_pieces in group_contiguous_pieces(
        packed_pieces, "sequence_id", "offset"
    ).values():
        assert {64 // piece["length"] for piece in sequence_pieces} == {
            len(sequence_pieces)
        }
    packed_pieces += next(packer.close()).to_pylist()
    assert len(packed_pieces) == 1000 and all(
        piece["offset"] + piece["length"] <= 64 for piece in packed_pieces
    )


def test_assembled_sequences_contain_pieces_and_padding(spark):
    docs_df = make_documents_df(
        spark, ((seed, random_text(seed, seed)) for seed in range(12)), 1
    )
    pieces_df = packing.pack_documents(
        docs_df, get_tokenizer_path(BYTE_BPE_FILE), capacity=16, end_id=50256
    )
    expected = group_contiguous_pieces(
        pieces_df.toArrow().to_pylist(), "sequence_id", "offset"
    )
    for sequence in (
        packing.assemble_sequences(pieces_df, 16, pad_id=7).toArrow().to_pylist()
    ):
        sequence_pieces = expected.pop(sequence["sequence_id"])
        assert sequence["ids"] == b"".join(
            piece["ids"] for piece in sequence_pieces
        ) + b"\7\0\0\0" * (16 - sequence["n_tokens"])
        assert sequence["offsets"] == [piece["offset"] for piece in sequence_pieces]
    assert not expected
