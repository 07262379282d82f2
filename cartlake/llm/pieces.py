"""SentencePiece encoding with a batched Viterbi search, and the corresponding decoding.

For a unigram model, the search finds the segmentation with the highest total score. BPE scores only rank merges, so
the highest total does not give the BPE encoding. However, the BPE encoding is the only segmentation in which every
adjacent pair of pieces is also the encoding of its own text. For BPE models the search therefore allows only those
transitions, which reproduces SentencePiece's ids. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cartlake.llm.blocks import (
    from_byte_buffer,
    to_list_array,
    to_byte_buffer,
    split_into_blocks,
    lengths_to_offsets,
    is_run_start,
)
from cartlake.llm.corpus import select_id_and_text
from cartlake.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    SentencePieceModel,
    to_code_points,
)
from cartlake.llm.viterbi import find_best_paths
from cartlake.llm.word_cache import ID_TYPE, CachedWordEncoder, broadcast_lazy_loader

UNKNOWN_TEXT = " ⁇ "

_WORDS_PER_SEARCH = 30_000


class SentencePieceCodec:
    """Encodes and decodes batches of texts using a serialized SentencePiece model."""

    def __init__(self, file: bytes):
        self._model = model = SentencePieceModel(file)
        self._normalizer = (
            SentencePieceProcessor(model_proto=file) if model.rewrites_text else None
        )
        # Text can be split at a character boundary if no piece contains the byte pair spanning that boundary.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        data, offsets = to_byte_buffer(
            pa.array([piece.replace(SPACE_MARKER, " ") for piece in model.pieces])
        )
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_split[data[interior_positions - 1], data[interior_positions]] = False
        self._words = CachedWordEncoder(can_split, self._encode_words)
        special_token_text = {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
        self._surfaces = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_token_text.get(kind, piece).encode()
            )
            for piece, kind in zip(model.pieces, model.kinds.tolist())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._words.encode(self._normalized(texts))
        if not len(self._model.byte_ids):
            # Without byte fallback, consecutive unknown characters collapse into a single id.
            keep_mask = (ids != self._model.unknown) | is_run_start(ids)
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, offsets)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown
        )
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        raw_texts = from_byte_buffer(
            data, offsets[lengths_to_offsets(encoded.value_lengths().to_numpy())]
        ).to_pylist()
        dummy_prefix = SPACE_MARKER * self._model.adds_space
        texts = [
            text.decode(errors="replace")
            .removeprefix(dummy_prefix)
            .replace(SPACE_MARKER, " ")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, using plain spaces instead of its space marker."""
        if self._normalizer:
            texts = pa.array(
                [self._normalizer.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        elif self._model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        model, encoded = self._model, []
        for batch in batched(words, _WORDS_PER_SEARCH):
            data, offsets = to_byte_buffer(pa.array(batch, pa.binary()))
            is_char_start = (data & 0xC0) != 0x80
            char_offsets = lengths_to_offsets(is_char_start)
            code_points = to_code_points(
                data.tobytes().decode().replace(" ", SPACE_MARKER)
            )
            ids = find_best_paths(model, code_points, np.diff(char_offsets[offsets]))[
                char_offsets[1:] - 1
            ]
            emit_mask = is_char_start & (ids >= 0)
            if len(model.byte_ids):
                emit_mask |= ids == model.unknown
                ids = np.where(ids == model.unknown, model.byte_ids[data], ids)
            packed = from_byte_buffer(
                ids[emit_mask].astype(ID_TYPE),
                ID_TYPE.itemsize * lengths_to_offsets(emit_mask)[offsets],
            )
            encoded += packed.to_numpy(zero_copy_only=False).tolist()
        return encoded


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``.

    With ``verify``, add a ``round_trip`` column indicating whether the ids decode to the original text.

    Null or empty text produces no ids, and long texts are never truncated. As in SentencePiece, U+2581 decodes to a
    space. Rows are processed independently, so null and duplicate document ids are preserved. Other columns are
    ignored, and empty input returns no rows.
    """
    get_codec = broadcast_lazy_loader(docs.sparkSession, model_path, SentencePieceCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            columns = {
                "doc_id": block["doc_id"],
                "ids": get_codec().encode(block["text"]),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    get_codec().decode(columns["ids"]), block["text"]
                )
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", round_trip boolean" * verify
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode to ``UNKNOWN_TEXT``, and invalid
    UTF-8 bytes decode to U+FFFD.
    """
    get_codec = broadcast_lazy_loader(
        encoded_df.sparkSession, model_path, SentencePieceCodec
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    input_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(CAST(ids AS array<int>), array()) AS ids"
    )
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")
