"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece with ``capacity / (k + 1) < length <= capacity / k`` belongs to size class k, and a sequence holds exactly k
pieces of that class. This requires no search or global ordering, so each task packs its own documents in a streaming
pass without a shuffle.

Plain harmonic packing wastes up to half of a sequence. Documents can be split here, so a piece that would underfill its
slot is split to fill a slot of the next class, and the remainder is reclassified.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
)

from cartlake.llm.blocks import (
    from_byte_buffer,
    split_into_blocks,
    lengths_to_offsets,
    concat_ranges,
)
from cartlake.llm.byte_bpe import byte_bpe_encoder
from cartlake.llm.corpus import deduplicate_by_id, select_id_and_text
from cartlake.llm.word_cache import ID_TYPE, broadcast_lazy_loader

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# A sequence id has the partition id in its high bits and a per-partition counter in its low bits.
_COUNT_BITS = 32


def split_into_size_classes(
    lengths: np.ndarray, capacity: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split documents into pieces wasting at most ``slack`` of a slot. Return their document indices and lengths."""
    doc_indices = np.arange(len(lengths))
    remainders = lengths % capacity
    piece_docs = [np.repeat(doc_indices, lengths // capacity)]
    piece_lengths = [np.full(len(piece_docs[0]), capacity)]
    while remainders.any():
        doc_indices = doc_indices[remainders > 0]
        remainders = remainders[remainders > 0]
        classes = capacity // remainders
        split_lengths = np.where(
            remainders >= (1 - slack) * (capacity // classes),
            remainders,
            capacity // (classes + 1),
        )
        piece_docs.append(doc_indices)
        piece_lengths.append(split_lengths)
        remainders = remainders - split_lengths
    order = np.argsort(np.concatenate(piece_docs), kind="stable")
    return np.concatenate(piece_docs)[order], np.concatenate(piece_lengths)[order]


class HarmonicBinPacker:
    """Assigns pieces (rows with a ``length``) to sequences, buffering less than one sequence per size class."""

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        self._waiting: list[pa.RecordBatch] = []

    def add(self, pieces: pa.RecordBatch) -> pa.RecordBatch:
        """Add a batch and return the pieces of all newly completed sequences, with ``sequence_id`` and ``offset``."""
        pieces = pa.concat_batches([*self._waiting, pieces])
        piece_classes = self._capacity // pieces["length"].to_numpy()
        order = np.argsort(piece_classes, kind="stable")
        classes, counts = np.unique(piece_classes, return_counts=True)
        is_packed = concat_ranges(0, counts) < np.repeat(
            counts - counts % classes, counts
        )
        self._waiting = [pieces.take(order[~is_packed])]
        return self._numbered(
            pieces.take(order[is_packed]), np.repeat(classes, counts // classes)
        )

    def close(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffered pieces of all size classes into shared sequences using first-fit decreasing."""
        for pieces in self._waiting:
            lengths = pieces["length"].to_numpy()
            free_space = np.full(len(lengths), self._capacity)
            bins = np.zeros(len(lengths), int)
            for piece in np.argsort(-lengths, kind="stable"):
                bins[piece] = (free_space >= lengths[piece]).argmax()
                free_space[bins[piece]] -= lengths[piece]
            yield self._numbered(
                pieces.take(np.argsort(bins, kind="stable")), np.bincount(bins)
            )
        self._waiting = []

    def _numbered(
        self, pieces: pa.RecordBatch, piece_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Assign consecutive pieces to new sequences, with ``piece_counts[i]`` pieces in the i-th sequence."""
        sequence_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        batch_offsets = lengths_to_offsets(pieces["length"].to_numpy())
        offsets = (
            batch_offsets[:-1]
            - batch_offsets[lengths_to_offsets(piece_counts)[sequence_indices]]
        )
        assigned_pieces = pieces.append_column(
            "sequence_id", pa.array(self._next_id + sequence_indices)
        )
        self._next_id += len(piece_counts)
        return assigned_pieces.append_column("offset", pa.array(offsets))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    slack: float = 0.02,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the token ids into sequences of at most ``capacity``.

    Each output row is a piece: ``length`` consecutive ``ids`` (little-endian 32-bit integers) beginning at ``start`` in
    a document of ``doc_tokens`` tokens, placed at ``offset`` in ``sequence_id``. Sequences have no gaps, and their ids
    are unique but not consecutive. Partitions are sorted by document id, so task retries produce the same sequences.

    Null or empty texts produce only ``end_id``, and long texts are not truncated. Pieces of equal length keep their
    order. Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns are ignored, and empty input
    returns no rows.
    """
    if capacity < 1 or not 0 <= slack <= 1:
        raise ValueError(
            "capacity must be positive, and slack must lie between 0 and 1"
        )
    get_encoder = broadcast_lazy_loader(
        docs.sparkSession, tokenizer_path, byte_bpe_encoder
    )

    def tokenize_and_split(block: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = get_encoder().encode(block["text"])
        n_tokens = np.diff(offsets) + 1
        rows, lengths = split_into_size_classes(n_tokens, capacity, slack)
        return pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "start": lengths_to_offsets(lengths)[:-1]
                - lengths_to_offsets(n_tokens)[rows],
                "length": lengths,
                "ids": from_byte_buffer(
                    np.insert(token_ids, offsets[1:], end_id),
                    ID_TYPE.itemsize * lengths_to_offsets(lengths),
                ),
                "doc_tokens": n_tokens[rows],
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicBinPacker(
            capacity, TaskContext.get().partitionId() << _COUNT_BITS
        )
        for block in split_into_blocks(batches):
            yield packer.add(tokenize_and_split(block))
        yield from packer.close()

    return (
        select_id_and_text(deduplicate_by_id(docs))
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one training-ready row per sequence, with padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", col("ids").cast("string").alias("ids")))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    padded_ids = rpad(
        array_join("pieces.ids", "").cast("binary"),
        capacity * ID_TYPE.itemsize,
        padding,
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with their CRC32 checksum."""
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
