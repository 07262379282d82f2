from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cartlake.llm import word_cache
from cartlake.llm.corpus import get_tokenizer_path
from cartlake.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from cartlake.llm.queries import PIECE_MODEL_FILE, sentence_pieces
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_concatenations,
    assign_doc_ids,
    random_text,
    read_sample_texts,
    write_corpus,
)

TEXT_FRAGMENTS = [*"abe \n\t=-.*0é中😀\U000e0001", "in", "the", "   ", "<s>"]

# Serialized protobuf fields that override a model's settings when appended to the model file.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
TRIM_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()


def test_token_ids_match_sentencepiece(spark, sample_dir, tmp_path, model_file):
    long_words = [
        " " * 100,
        "=" * 333,
        "ab" * 1500,
        " " * 100_000,
        "the" * 700 + "e" * 3000,
    ]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *long_words,
        random_text(40_000, 1),
        *random_concatenations(TEXT_FRAGMENTS, 2000, 30),
    ]
    texts = read_sample_texts(sample_dir) | assign_doc_ids(synthetic_texts)
    reference = SentencePieceProcessor(model_proto=model_file)
    encoded = collect_by_id(sentence_pieces(spark, write_corpus(tmp_path, texts)))
    assert encoded.keys() == texts.keys()
    for doc_id, row in encoded.items():
        token_ids = reference.encode(texts[doc_id] or "")
        assert row == {
            "n_tokens": len(token_ids),
            "ids": token_ids,
            "round_trip": True,
        }, texts[doc_id]


def test_unigram_segmentation_has_optimal_score(model_file):
    texts = [random_text(5, seed) for seed in range(300)] + ["😀", "\U000e0001x"]
    reference = SentencePieceProcessor(model_proto=model_file + UNIGRAM_MODEL_PROTO)
    codec = SentencePieceCodec(model_file + UNIGRAM_MODEL_PROTO)
    encoded = codec.encode(pa.array(texts))
    assert codec.decode(encoded).to_pylist() == texts
    for text, token_ids in zip(texts, encoded.to_pylist()):
        assert sum(reference.get_score(token_ids)) == sum(
            reference.get_score(reference.encode(text))
        )


def test_normalizing_model_with_small_cache(model_file, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 300)
    model_proto = model_file + TRIM_WHITESPACE_PROTO
    texts = ["a▁b", *random_concatenations(TEXT_FRAGMENTS, 60, 30)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = SentencePieceCodec(model_proto)
    assert [
        codec.encode(pa.array([text]))[0].as_py() for text in texts
    ] == reference.encode(texts)


def test_round_trip_preserves_null_and_duplicate_doc_ids(spark):
    model_path = get_tokenizer_path(PIECE_MODEL_FILE)
    rows = [(None, "  a\n"), (1, "é😀"), (1, "é😀"), (2, None)]
    decoded_df = decode_pieces(
        encode_pieces(make_documents_df(spark, rows, 1), model_path), model_path
    )
    assert decoded_df.orderBy("doc_id").collect() == [*rows[:3], (2, "")]


def test_decode_handles_null_special_and_invalid_token_ids(spark):
    rows = [(0, None), (1, [1, 2]), (2, [None]), (3, [-7, 10**6]), (4, [200])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    decoded = decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL_FILE)).collect()
    assert [row["text"] for row in decoded] == ["", "", " ⁇ ", " ⁇  ⁇ ", "�"]
