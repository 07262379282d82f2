"""NumPy and Arrow helpers for tasks that process texts one block at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
ROW_BITS = 14


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``2 ** ROW_BITS`` rows and ``max_bytes`` of ``text``.

    A text longer than ``max_bytes`` gets its own block.
    """
    for batch in batches:
        offsets = to_byte_buffer(batch["text"])[1]
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_within_limit, 1, 1 << ROW_BITS))
            yield batch.slice(start, n_rows)
            start += n_rows
        # Otherwise Arrow retains the memory of the largest block for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | bytes, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_into_words(
    texts: pa.Array, separators: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the ASCII-lowercased words of all texts, and each text's offsets into that array.

    Words are delimited by ASCII whitespace and any additional ASCII ``separators``.
    """
    data, offsets = to_byte_buffer(texts)
    translation = bytes.maketrans(separators, b" " * len(separators)).lower()
    tokens = pc.ascii_split_whitespace(
        from_byte_buffer(data.tobytes().translate(translation), offsets, pa.string())
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
