"""Find the hashed features (keys) that each document shares with other documents, keeping the shuffle small.

A corpus has about as many keys as words, so one Spark row per key would be several times the size of the corpus.
Instead, each block of documents emits one packed row per bucket of the key space, and the results are shuffled back in
the same format. The bucket implies a key's upper bits, so only the lower 32 are shuffled. Key collisions can therefore
cause false positives, but there are no false negatives.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod

from cartlake.llm.blocks import (
    ROW_BITS,
    from_byte_buffer,
    to_list_array,
    to_byte_buffer,
    split_into_blocks,
    mix64,
    is_run_start,
)
from cartlake.operators.joins import get_shuffle_partitions

KEYS_PER_BUCKET = 1_000_000
POPULAR_HOLDERS = 8

# Maps a block of texts to parallel arrays of row indices and keys (unsigned 64-bit hashes).
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Element types of the arrays that are packed into binary columns for the shuffle.
_TYPES = {
    "keys": np.int32,
    "holders": np.int64,
    "firsts": np.int64,
    "popular": np.bool_,
}


def truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to the lower 32 bits, as reported by ``find_shared_keys``."""
    return keys.astype(np.uint32)


def find_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, n_keys: int
) -> DataFrame:
    """Return each ``doc_id`` with its truncated ``keys`` that also occur in another document.

    Documents with no shared keys are omitted. ``firsts`` holds the smallest document id for each key, or null for a
    hot key, one that occurs in at least ``POPULAR_HOLDERS`` documents. ``n_keys`` is an estimate of the total key
    count; it determines the number of buckets and so bounds memory per task.
    """

    def collect_keys_by_doc(results: pa.Table) -> pa.Table:
        keys, doc_ids, first_doc_ids, is_hot = _unpack_arrays(results, *_TYPES)
        order = np.argsort(doc_ids, kind="stable")
        offsets = _run_offsets(doc_ids[order])
        masked_first_ids = pa.array(first_doc_ids[order], mask=is_hot[order])
        list_columns = {
            "keys": to_list_array(keys[order], offsets),
            "firsts": to_list_array(masked_first_ids, offsets),
        }
        return pa.table({"doc_id": doc_ids[order[offsets[:-1]]], **list_columns})

    grouped_results = _group_shared_key_results(texts, extract_keys, n_keys, *_TYPES)
    return grouped_results.applyInArrow(
        collect_keys_by_doc, "doc_id long, keys array<int>, firsts array<long>"
    )


def count_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, n_keys: int
) -> DataFrame:
    """Like ``find_shared_keys``, but return only the number of shared keys per document, ``n_shared``."""

    def count_keys_by_doc(results: pa.Table) -> pa.Table:
        return pa.table(
            list(np.unique(*_unpack_arrays(results, "holders"), return_counts=True)),
            ["doc_id", "n_shared"],
        )

    return _group_shared_key_results(
        texts, extract_keys, n_keys, "holders"
    ).applyInArrow(count_keys_by_doc, "doc_id long, n_shared long")


def _group_shared_key_results(
    texts: DataFrame, extract_keys: KeyExtractor, n_keys: int, *columns: str
) -> GroupedData:
    """Return the requested packed columns for all shared keys, grouped so that no document spans multiple groups."""
    min_buckets = n_keys // KEYS_PER_BUCKET + 1
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(min_buckets, get_shuffle_partitions(texts)), n_cores)
    n_buckets = math.ceil(min_buckets / n_tasks) * n_tasks

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            yield from _build_postings(
                block["doc_id"].to_numpy(), *extract_keys(block["text"]), n_buckets
            )

    def reduce_postings(postings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shared in _find_shared_in_bucket(postings):
            doc_id_hashes = mix64(shared["holders"].view(np.uint64))
            order = np.argsort(doc_id_hashes)
            buckets = (doc_id_hashes[order] >> 32).astype(np.int64) * n_buckets >> 32
            yield _pack_arrays(
                buckets, **{name: shared[name][order] for name in columns}
            )

    def group_by_bucket(rows: DataFrame, *keys: str) -> GroupedData:
        rows_with_task = rows.withColumn("task", pmod("bucket", n_tasks).cast("int"))
        return rows_with_task.repartitionById(n_tasks, "task").groupBy(
            "task", "bucket", *keys
        )

    # A block's postings depend on which documents it contains, so a retried task must produce the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    postings = sorted_texts.mapInArrow(
        emit_postings, "bucket long, keys binary, holders binary, settled boolean"
    )
    schema = ", ".join(["bucket long", *(f"{name} binary" for name in columns)])
    return group_by_bucket(
        group_by_bucket(postings, "settled").applyInArrow(reduce_postings, schema)
    )


def _build_postings(
    doc_ids: np.ndarray, rows: np.ndarray, keys: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Build a block's packed postings, sending at most ``POPULAR_HOLDERS`` per key to the key's bucket to limit skew.

    Any further postings belong to a key already known to be hot. They are marked ``settled`` and routed to a separate
    group for this block.
    """
    entries = np.sort((keys << ROW_BITS) | rows.astype(np.uint64))
    entries = entries[is_run_start(entries)]
    keys = (entries >> ROW_BITS).astype(np.int64)
    posting_doc_ids = doc_ids[(entries & (1 << ROW_BITS) - 1).astype(np.intp)]
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[POPULAR_HOLDERS:] = keys[POPULAR_HOLDERS:] == keys[:-POPULAR_HOLDERS]
    overflow_bucket = mix64(doc_ids[:1].view(np.uint64)).view(np.int64)
    buckets = np.where(
        is_overflow, overflow_bucket, keys // ((1 << 64 - ROW_BITS) // n_buckets + 1)
    )
    for settled in (False, True):
        mask = is_overflow == settled
        packed = _pack_arrays(
            buckets[mask], keys=keys[mask], holders=posting_doc_ids[mask]
        )
        yield packed.append_column("settled", pa.repeat(settled, len(packed)))


def _find_shared_in_bucket(
    postings: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the postings of shared keys. Hot keys are flushed when the buffer fills, so no key can exhaust memory."""
    pending = []
    n_pending = 0
    hot_keys = np.zeros(0, np.int32)
    for batch, next_batch in pairwise(chain(postings, [None])):
        pending.append(_unpack_arrays(pa.table(batch), "keys", "holders"))
        n_pending += len(pending[-1][0])
        if next_batch is not None and n_pending < 2 * KEYS_PER_BUCKET:
            continue
        keys, doc_ids = map(np.concatenate, zip(*pending))
        order = (
            np.sort((keys.astype(np.int64) << 32) + np.arange(len(keys))) & 0xFFFFFFFF
        )
        keys, doc_ids = keys[order], doc_ids[order]
        offsets = _run_offsets(keys)
        distinct_keys = keys[offsets[:-1]]
        counts = np.diff(offsets)
        is_hot = (
            (counts >= POPULAR_HOLDERS)
            | np.isin(distinct_keys, hot_keys)
            | batch["settled"][0].as_py()
        )
        should_emit = is_hot | ((counts > 1) & (next_batch is None))

        first_doc_ids = np.minimum.reduceat(doc_ids, offsets[:-1])
        emit_mask = should_emit.repeat(counts)
        yield {
            "keys": keys[emit_mask],
            "holders": doc_ids[emit_mask],
            "firsts": first_doc_ids[should_emit].repeat(counts[should_emit]),
            "popular": is_hot[should_emit].repeat(counts[should_emit]),
        }
        pending = [(keys[~emit_mask], doc_ids[~emit_mask])]
        n_pending = 0
        hot_keys = np.union1d(hot_keys, distinct_keys[is_hot])


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def _pack_arrays(buckets: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Return one row per run of equal bucket ids, with the matching slice of each array packed as a binary value."""
    offsets = _run_offsets(buckets)
    typed = {
        name: values.astype(_TYPES[name], copy=False) for name, values in arrays.items()
    }
    packed = {
        name: from_byte_buffer(values, values.itemsize * offsets)
        for name, values in typed.items()
    }
    return pa.record_batch({"bucket": buckets[offsets[:-1]], **packed})


def _unpack_arrays(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        to_byte_buffer(rows[name].combine_chunks())[0].view(_TYPES[name])
        for name in names
    ]
