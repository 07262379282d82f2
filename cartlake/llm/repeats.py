"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

A *window* is any ``min_bytes`` consecutive bytes of a text, and its *anchor* (minimizer) is the minimum hash of its
shorter substrings. Identical windows have the same anchor, so sharding by anchor puts them in the same suffix array.

1. Filter out windows whose anchor occurs in no other document, since they cannot be duplicates.
2. Shard the rest by the first document containing the anchor, or by the anchor itself if it is a hot key.
   Consecutive windows in the same shard are merged into a *passage*, so duplicated text is shuffled about once.
3. Deduplicate passages before the shuffle, so their cost does not depend on how many documents contain them.
4. Split oversized shards by anchor. If a single anchor is still too large, such as the end of a common header, split
   it into individual windows.
5. Build suffix arrays by induced sorting, and use longest common prefixes to find each window's first document.
6. Join the result back to every occurrence, and remove the windows that occur in an earlier document.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartlake.functions import quoted
from cartlake.llm.blocks import (
    from_byte_buffer,
    to_byte_buffer,
    split_into_blocks,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from cartlake.llm.corpus import (
    deduplicate_by_id,
    split_by_ids,
    select_id_and_text,
    with_text,
)
from cartlake.llm.expressions import let
from cartlake.llm.induced_sorting import (
    sliding_uint64_view,
    compute_permuted_lcp,
    build_suffix_array,
)
from cartlake.llm.shared_keys import find_shared_keys, truncate_keys
from cartlake.operators.joins import union_all
from cartlake.sinks.scratch import materialize, workspace

MIN_BYTES = 50
# Suffix sorting needs about 60 bytes of memory per input byte. Larger shards are split; small ones are batched.
SHARD_BYTES = 2 << 20

_BATCH_BYTES = 512 << 10
_MAX_PASSAGE_WINDOWS = 2048
_PASSAGES_SCHEMA = "doc_id long, start int, shard long, text binary"
# Number of windows hashed per pass, chosen so the arrays fit in the CPU cache.
_WINDOWS_PER_PASS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Runs(NamedTuple):
    """Runs of consecutive windows with the same key (anchor or shard). Positions are relative to the block start."""

    rows: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Runs":
        return self._make(column[indexer] for column in self)


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for each document.

    A byte of the UTF-8 text is removed if it falls in a window that also occurs in a document with a smaller id.
    Windows are matched against the original input, and repeats within a single document are kept. Ranges have a
    ``start`` and an exclusive ``end``, and are sorted, disjoint and non-adjacent. Null text is treated as empty, and
    long texts are not truncated. Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    joined = _join_repeated_ranges(
        texts, _find_repeated_ranges(texts, min_bytes, shard_bytes)
    )
    removed = coalesce("removed", array())
    kept_bytes = let(
        col("text").cast("binary"), lambda data: _remove_ranges(data, removed)
    ).cast("binary")
    n_bytes = octet_length("text").cast("long")
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        removed.alias("removed"),
        kept_bytes.alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the ranges reported by ``find_repeats`` from each document's text, preserving all columns.

    Ranges are expanded to character boundaries so the text stays valid UTF-8. Null texts and texts without repeats
    are returned unchanged.
    """
    docs = deduplicate_by_id(docs)
    # Longer than every input column name, so it cannot collide with one.
    ranges_col = "_" * max(map(len, docs.columns)) + "removed"
    joined = _join_repeated_ranges(
        docs,
        _find_repeated_ranges(select_id_and_text(docs), min_bytes).toDF(
            "doc_id", ranges_col
        ),
    )

    def strip_repeats(data: Column) -> Column:
        def find_char_boundary(position: Column, step: int) -> Column:
            candidates = sequence(position, position + 3 * step)
            continuation_range = (lit(b"\x80"), lit(b"\xbf"))
            return get(
                F.filter(
                    candidates,
                    lambda pos: ~data.substr(pos + 1, lit(1)).between(
                        *continuation_range
                    ),
                ),
                0,
            )

        def expand_span(span: Column) -> Column:
            return struct(
                find_char_boundary(span["start"], -1).alias("start"),
                find_char_boundary(span["end"], 1).alias("end"),
            )

        return let(
            transform(ranges_col, expand_span),
            lambda ranges: _remove_ranges(data, ranges),
        )

    text = when(isnull(ranges_col), col("text")).otherwise(
        let(col("text").cast("binary"), strip_repeats)
    )
    return with_text(joined, text).select(*map(quoted, docs.columns))


def _join_repeated_ranges(docs: DataFrame, repeated_ranges: DataFrame) -> DataFrame:
    """Left join documents to their repeated ranges without shuffling the documents that have none."""
    candidate_docs, unmatched_docs = split_by_ids(docs, repeated_ranges)
    return union_all(
        [unmatched_docs, candidate_docs.join(repeated_ranges, "doc_id", "left")]
    )


def _remove_ranges(data: Column, ranges: Column) -> Column:
    starts = concat(array(lit(0)), ranges["end"])
    ends = concat(ranges["start"], array(length(data)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the ``removed`` ranges for each document that has bytes to remove."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_anchors = 2 * n_bytes // (min_bytes - _anchor_bytes(min_bytes) + 2)
    with workspace(texts.sparkSession) as store:
        shared_anchors = store(
            find_shared_keys(
                texts, lambda block: _find_anchor_runs(block, min_bytes)[:2], n_anchors
            )
        )
        candidate_docs = texts.join(shared_anchors, "doc_id").withColumn(
            "start", lit(0)
        )
        passages = store(
            _with_digest_and_size(
                candidate_docs.mapInArrow(
                    partial(_extract_shared_passages, min_bytes=min_bytes),
                    _PASSAGES_SCHEMA,
                )
            )
        )

        for reshard in (_shard_by_anchor, _shard_by_window):
            sizes = (
                passages.select("shard", "digest", "size").distinct().groupBy("shard")
            )
            oversized_shards = store(
                sizes.agg(F.sum("size").alias("size"))
                .filter(col("size") > shard_bytes)
                .select("shard")
            )
            if oversized_shards.isEmpty():
                break
            resharded = store(
                _with_digest_and_size(
                    reshard(
                        passages.join(oversized_shards, "shard", "left_semi"), min_bytes
                    )
                )
            )
            passages = passages.join(
                oversized_shards, "shard", "left_anti"
            ).unionByName(resharded)

        distinct_passages = passages.groupBy("shard", "text").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        first_occurrences = _with_digest_and_size(
            distinct_passages.repartition("shard").sortWithinPartitions("shard")
        ).mapInArrow(
            partial(_find_first_occurrences, min_bytes=min_bytes),
            "shard long, digest long, begin int, end int, first long",
        )
        duplicates = passages.join(
            store(first_occurrences), ["shard", "digest"]
        ).filter("first < doc_id")
        starts, ends = (
            sort_array(collect_list(col("start") + col(bound)))
            for bound in ("begin", "end")
        )
        ranges_by_doc = duplicates.groupBy("doc_id").agg(
            starts.alias("starts"), ends.alias("ends")
        )
        return materialize(
            ranges_by_doc.select(
                "doc_id", _merge_ranges(col("starts"), col("ends")).alias("removed")
            )
        )


def _merge_ranges(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent ranges, given sorted starts and ends. Gaps occur where ``ends[i] < starts[i + 1]``."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def _with_digest_and_size(passages: DataFrame) -> DataFrame:
    return passages.withColumns({"digest": xxhash64("text"), "size": length("text")})


def _shard_by_anchor(passages: DataFrame, min_bytes: int) -> DataFrame:
    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, _BATCH_BYTES):
            yield _runs_to_passages(
                block, _find_anchor_runs(block["text"], min_bytes), min_bytes
            )

    return passages.mapInArrow(split_passages, _PASSAGES_SCHEMA)


def _shard_by_window(passages: DataFrame, min_bytes: int) -> DataFrame:
    exploded = passages.selectExpr(
        "*", f"explode(sequence(0, size - {min_bytes})) AS shift"
    )
    windows = exploded.selectExpr(
        "doc_id",
        "start + shift AS start",
        f"substring(text, shift + 1, {min_bytes}) AS text",
    )
    return windows.withColumn("shard", xxhash64(lit("window"), "text"))


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor length in bytes, trading fewer chance matches (longer) against fewer anchors (shorter)."""
    return min(32, min_bytes // 16 * 8)


def _compute_window_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    words = sliding_uint64_view(data) * _HASH_MULTIPLIER
    words ^= words >> 32
    hashes = words * _HASH_MULTIPLIER
    for shift in range(8, _anchor_bytes(min_bytes), 8):
        hashes = (hashes[:-8] + words[shift:]) * _HASH_MULTIPLIER
    width = 1
    target_width = min_bytes - _anchor_bytes(min_bytes) + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _find_anchor_runs(texts: pa.Array, min_bytes: int) -> _Runs:
    """Group each text's consecutive windows into runs with the same anchor."""
    data, offsets = to_byte_buffer(texts)
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[window_ends] = is_boundary[offsets] = True
    n_windows = max(len(data) - min_bytes + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_PASS):
        hashes = _compute_window_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_PASS + min_bytes - 1],
            min_bytes,
        )
        run_starts = np.flatnonzero(
            is_run_start(hashes) | is_boundary[chunk_start : chunk_start + len(hashes)]
        )
        starts.append(chunk_start + run_starts)
        anchors.append(hashes[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    ends = np.append(starts, n_windows)[1:]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return _Runs(rows, mix64(anchors), starts, ends).take(starts < window_ends[rows])


def _extract_shared_passages(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract the runs whose anchor is in the text's shared ``keys``. A run matching two keys goes to both shards."""
    for block in split_into_blocks(batches, _BATCH_BYTES):
        row_indices = np.repeat(
            np.arange(len(block)), block["keys"].value_lengths().to_numpy()
        )
        shared_keys = (row_indices << 32) + truncate_keys(
            block["keys"].flatten().to_numpy()
        )
        order = np.argsort(shared_keys)
        runs = _find_anchor_runs(block["text"], min_bytes)
        probe_keys = (runs.rows << 32) + truncate_keys(runs.keys)
        low, high = (
            shared_keys[order].searchsorted(probe_keys, side)
            for side in ("left", "right")
        )
        runs = runs.take(np.repeat(np.arange(len(low)), high - low))
        first_doc_ids = (
            block["firsts"].flatten().take(order[concat_ranges(low, high - low)])
        )
        shards = pc.coalesce(first_doc_ids, runs.keys.view(np.int64)).to_numpy()
        yield _runs_to_passages(block, runs._replace(keys=shards), min_bytes)


def _runs_to_passages(
    block: pa.RecordBatch, runs: _Runs, min_bytes: int
) -> pa.RecordBatch:
    """Merge adjacent runs in the same shard, then split them into passages of bounded length."""
    data, offsets = to_byte_buffer(block["text"])
    is_passage_start = is_run_start(runs.keys) | (runs.starts != np.roll(runs.ends, 1))
    runs = runs.take(is_passage_start)._replace(
        ends=runs.ends[np.roll(is_passage_start, -1)]
    )
    n_parts = -((runs.starts - runs.ends) // _MAX_PASSAGE_WINDOWS)
    rows, shards, starts, ends = runs.take(np.repeat(np.arange(len(n_parts)), n_parts))
    starts = starts + _MAX_PASSAGE_WINDOWS * concat_ranges(0, n_parts)
    lengths = np.minimum(ends - starts, _MAX_PASSAGE_WINDOWS) + min_bytes - 1
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(rows),
            "start": (block["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
                np.int32
            ),
            "shard": shards.view(np.int64),
            "text": from_byte_buffer(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
        }
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch passages so that no shard spans multiple batches. The input must be sorted by shard."""
    pending = []
    for block in split_into_blocks(batches, _BATCH_BYTES):
        pending.append(block)
        if sum(part["text"].nbytes for part in pending) > _BATCH_BYTES:
            combined = pa.concat_batches(pending)
            shards = combined["shard"].to_numpy()
            last_shard_start = int(np.searchsorted(shards, shards[-1]))
            pending = [combined.slice(last_shard_start)]
            if last_shard_start:
                yield combined.slice(0, last_shard_start)
    if pending:
        yield pa.concat_batches(pending)


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``first`` document containing each run of a passage's windows, if a later document has the passage."""
    for batch in _rebatch_by_shard(batches):
        data, offsets = to_byte_buffer(batch["text"])
        passage_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        is_window_start = (
            np.arange(len(data)) + min_bytes <= offsets[1:][passage_indices]
        )
        sentinel_id = np.iinfo(np.int64).max
        doc_ids = np.where(
            is_window_start, batch["first"].to_numpy()[passage_indices], sentinel_id
        )

        suffix_array = build_suffix_array(data)
        group_starts = np.flatnonzero(
            (compute_permuted_lcp(data, suffix_array) < min_bytes)[suffix_array]
        )
        first_doc_ids = np.empty(len(data), np.int64)
        first_doc_ids[suffix_array] = np.repeat(
            np.minimum.reduceat(doc_ids[suffix_array], group_starts),
            np.diff(group_starts, append=len(data)),
        )
        first_doc_ids[~is_window_start] = sentinel_id

        starts = np.flatnonzero(is_run_start(first_doc_ids))
        ends = np.append(starts[1:], len(data))
        is_repeated = (
            first_doc_ids[starts] < batch["last"].to_numpy()[passage_indices[starts]]
        )
        starts, ends, rows = (
            starts[is_repeated],
            ends[is_repeated],
            passage_indices[starts[is_repeated]],
        )
        yield pa.record_batch(
            {
                "shard": batch["shard"].take(rows),
                "digest": batch["digest"].take(rows),
                "begin": (starts - offsets[rows]).astype(np.int32),
                "end": (ends - offsets[rows] + min_bytes - 1).astype(np.int32),
                "first": first_doc_ids[starts],
            }
        )
