"""Corpus tokenization that encodes only distinct words, which are a small fraction of the total word count."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cartlake.llm.blocks import from_byte_buffer, to_byte_buffer

ID_TYPE = np.dtype("<i4")
MAX_CACHE_BYTES = 24 << 20


class CachedWordEncoder:
    """Splits texts into words that can be tokenized independently and caches each word's token IDs.

    ``split_table[a, b]`` indicates whether a text can be split between bytes a and b. ``encode_words`` returns each
    word's token IDs as the raw bytes of an ``ID_TYPE`` array.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode_words: Callable[[list[bytes]], list[bytes]],
    ):
        self._cuts = split_table.ravel()
        self._encode_words = encode_words
        # The cache is a record batch with a sorted hash index, which uses a fifth of the memory of a dict.
        self._known = pa.record_batch({"word": [b""], "ids": [b""]})
        self._hashes = np.array([hash(b"")])
        self._rows = np.array([0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offsets into that array."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary)
        id_bytes, id_offsets = to_byte_buffer(encoded.take(words.indices))
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while len(self._known) > 1 and self._known.nbytes > MAX_CACHE_BYTES:
            # Frequent words tend to be cached early, so evicting the newest entries causes fewer cache misses.
            self._known = self._known.slice(0, len(self._known) * 3 // 4)
            keep_mask = self._rows < len(self._known)
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]

        word_bytes = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, word_bytes), np.int64, len(words))
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._known["word"].take(rows), words))
        misses = misses[np.argsort(hashes[misses])]
        rows[misses] = len(self._known) + np.arange(len(misses))

        new_entries = {
            "word": words.take(misses),
            "ids": pa.array(
                self._encode_words(word_bytes[misses].tolist()), pa.binary()
            ),
        }
        self._known = pa.concat_batches([self._known, pa.record_batch(new_entries)])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        return self._known["ids"].take(rows)


def broadcast_lazy_loader[Built](
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a vocabulary file from the driver and return a loader that calls ``build`` once per Python worker.

    Workers reuse broadcast values across a job's tasks, so the lazily built object and its cache are reused too.
    """
    with open(path, "rb") as file:
        vocab_broadcast = spark.sparkContext.broadcast({"file": file.read()})

    def get_or_build() -> Built:
        if "built" not in vocab_broadcast.value:
            vocab_broadcast.value["built"] = build(vocab_broadcast.value["file"])
        return vocab_broadcast.value["built"]

    return get_or_build
