"""Co-locate all occurrences of each duplicate byte window without shuffling every window.

A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Identical windows have
the same anchor, and adjacent windows usually share one. If an anchor occurs only once in the corpus, its
windows are unique. Every other anchor is assigned a partition key (the ``home`` column) identifying the text
block of its first occurrence. Consecutive windows with the same partition key form a region, so a duplicated
passage is shuffled as a unit to the same partition as the original.

Hashes are only used for partitioning: a collision shuffles a few extra bytes but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketlake.llm.arrays import (
    GOLDEN,
    MIX_A,
    pack_hash_buckets,
    run_start_mask,
    flatten_lists,
    batch_by_size,
    concat_ranges,
    runs,
    mix_hash64,
    split_batches,
    texts_to_bytes,
    make_record_batch,
)
from basketlake.llm.staging import bucket_count, ensure_deterministic_order, store

MAX_BATCH_BYTES = 2**20
WINDOW_BATCH_SIZE = 2**15
ANCHOR_BATCH_SIZE = 500_000
ANCHORS_PER_BUCKET = 1_000_000

# For an anchor seen once in its task, one row holds both the window range and the partition key.
# For other anchors, the two are emitted as separate rows and joined on ``anchor``.
_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "piece": pa.int64(),
        "first": pa.int32(),
        "windows": pa.int32(),
        "home": pa.int64(),
    }
)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a chunk that share an anchor. ``twice`` flags anchors repeated within a run."""

    anchor: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    twice: np.ndarray


def find_candidate_regions(
    chunks_df: DataFrame, window_size: int, anchor_size: int, block_size: int
) -> DataFrame:
    """Return regions (``home, key, start, bytes``) covering each duplicate window in ``chunks_df`` exactly once.

    Each input row holds the ``bytes`` at offset ``start`` of document ``key``, with a unique chunk ID in ``piece``.
    Identical windows get the same partition key (``home``). A partition key covers ``block_size`` windows, and a
    region at most twice as many.
    """
    chunks_df = ensure_deterministic_order(chunks_df)
    total_bytes = chunks_df.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    num_buckets = bucket_count(
        2 * total_bytes / (window_size - anchor_size + 2), ANCHORS_PER_BUCKET
    )

    def emit_postings(batches):
        batch_runs = (
            _find_anchor_runs(batch, window_size, anchor_size)
            for batch in split_batches(batches, "bytes", MAX_BATCH_BYTES)
        )
        for buffer in batch_by_size(
            batch_runs,
            lambda anchor_runs: len(anchor_runs.anchor) + 1,
            ANCHOR_BATCH_SIZE,
        ):
            yield from _build_postings(
                _AnchorRuns(*map(np.concatenate, zip(*buffer, strict=True))),
                num_buckets,
            )

    arrays_ddl = (
        "anchor array<long>, piece array<long>, first array<int>, windows array<int>"
    )
    postings_df = chunks_df.select("piece", "bytes").mapInArrow(
        emit_postings, f"bucket int, {arrays_ddl}, waiting boolean"
    )
    assignments_df = store(
        postings_df.groupBy("waiting", "bucket").applyInArrow(
            lambda bucket: _assign_partitions(bucket, block_size),
            from_arrow_schema(_ASSIGNMENT_SCHEMA),
        )
    )
    partition_keys_df = assignments_df.where("piece IS NULL").select("anchor", "home")
    chunk_ranges_df = (
        assignments_df.where("anchor IS NULL")
        .unionByName(
            assignments_df.where("home IS NULL")
            .drop("home")
            .join(partition_keys_df, "anchor")
        )
        .select("piece", F.struct("first", "windows", "home").alias("claim"))
        .repartition("piece")
        .groupBy("piece")
        .agg(F.collect_list("claim").alias("claims"))
    )

    def emit_regions(batches):
        return (
            _extract_regions(batch, window_size, 2 * block_size)
            for batch in split_batches(batches, "bytes", MAX_BATCH_BYTES)
        )

    return chunks_df.join(chunk_ranges_df, "piece").mapInArrow(
        emit_regions, "home long, key long, start long, bytes binary"
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, starting from eight bytes and repeatedly doubling the width."""
    width = min(8, length)
    padded = np.append(data, np.zeros(8, np.uint8))
    hashes = np.ndarray(len(data) - width + 1, "<u8", padded, strides=(1,)) & np.uint64(
        256**width - 1
    )
    while width < length:
        step = min(width, length - width)
        mixed = hashes[:-step] * GOLDEN
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return hashes * MIX_A


def _iter_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the window offsets where the leftmost minimizer changes position, and the minimizer hashes."""
    num_candidates = window_size - anchor_size + 1
    position_mask = np.uint64(2 ** (WINDOW_BATCH_SIZE + window_size).bit_length() - 1)
    positions = np.arange(WINDOW_BATCH_SIZE + window_size, dtype=np.uint64)
    for start in range(0, len(data) - window_size + 1, WINDOW_BATCH_SIZE):
        hashes = _hash_substrings(
            data[start : start + WINDOW_BATCH_SIZE + window_size - 1], anchor_size
        )
        minima = hashes & ~position_mask | positions[: len(hashes)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_points = np.flatnonzero(run_start_mask(minima))
        yield start + change_points, hashes[minima[change_points] & position_mask].view(
            np.int64
        )


def _find_anchor_runs(
    batch: pa.RecordBatch, window_size: int, anchor_size: int
) -> _AnchorRuns:
    data, offsets = texts_to_bytes(batch["bytes"])
    empty = np.empty(0, np.int64)
    change_points, hashes = map(
        np.concatenate,
        zip(
            (empty, empty),
            *_iter_minimizers(data, window_size, anchor_size),
            strict=True,
        ),
    )
    bounds = np.sort(np.concatenate([change_points, offsets]))
    chunk_idx = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    num_windows = (
        np.minimum(bounds[1:], offsets[chunk_idx + 1] - window_size + 1) - bounds[:-1]
    )
    starts = bounds[:-1][num_windows > 0]
    chunk_idx = chunk_idx[num_windows > 0]
    num_windows = num_windows[num_windows > 0]
    hashes = hashes[np.searchsorted(change_points, starts, "right") - 1]
    run_starts, run_lengths = runs(chunk_idx, hashes)
    return _AnchorRuns(
        hashes[run_starts],
        batch["piece"].to_numpy()[chunk_idx[run_starts]],
        (starts - offsets[chunk_idx])[run_starts].astype(np.int32),
        np.add.reduceat(num_windows, run_starts).astype(np.int32),
        run_lengths > 1,
    )


def _build_postings(
    anchor_runs: _AnchorRuns, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per distinct anchor so frequent anchors do not cause bucket skew.

    Known duplicate anchors are emitted with a window count of zero. Their runs are flagged as ``waiting`` and
    distributed evenly across buckets, to be joined with their partition keys later.
    """
    order = np.argsort(anchor_runs.anchor, kind="stable")
    anchors, chunk_ids, starts, num_windows, repeats_in_run = (
        values[order] for values in anchor_runs
    )
    run_starts, counts = runs(anchors)
    is_duplicate = np.repeat(counts > 1, counts) | repeats_in_run
    for is_pending, selector, bucket_keys, sizes in (
        (False, run_starts, anchors, num_windows * ~is_duplicate),
        (True, is_duplicate, chunk_ids, num_windows),
    ):
        columns = {
            "anchor": anchors[selector],
            "piece": chunk_ids[selector],
            "first": starts[selector],
            "windows": sizes[selector],
        }
        postings = pack_hash_buckets(bucket_keys[selector], num_buckets, **columns)
        yield postings.append_column(
            "waiting", pa.array(np.full(postings.num_rows, is_pending))
        )


def _assign_partitions(postings: pa.Table, block_size: int) -> pa.Table:
    anchors, chunk_ids, starts, num_windows = (
        flatten_lists(postings[name])
        for name in ("anchor", "piece", "first", "windows")
    )
    if postings["waiting"][0].as_py():
        return pa.table(
            make_record_batch(
                _ASSIGNMENT_SCHEMA,
                anchor=anchors,
                piece=chunk_ids,
                first=starts,
                windows=num_windows,
            )
        )
    order = np.argsort(anchors)
    _, counts = runs(anchors[order])
    order = order[np.repeat(counts > 1, counts) | (num_windows[order] == 0)]
    order = order[np.lexsort((starts[order], chunk_ids[order], anchors[order]))]
    anchors = anchors[order]
    chunk_ids = chunk_ids[order]
    starts = starts[order]
    num_windows = num_windows[order]
    run_starts, counts = runs(anchors)
    partition_keys = np.repeat(
        mix_hash64(chunk_ids[run_starts]).view(np.int64)
        + starts[run_starts] // block_size,
        counts,
    )
    has_windows = num_windows > 0
    lookup_idx = run_starts[np.minimum.reduceat(num_windows, run_starts) == 0]
    return pa.Table.from_batches(
        [
            make_record_batch(
                _ASSIGNMENT_SCHEMA,
                piece=chunk_ids[has_windows],
                first=starts[has_windows],
                windows=num_windows[has_windows],
                home=partition_keys[has_windows],
            ),
            make_record_batch(
                _ASSIGNMENT_SCHEMA,
                anchor=anchors[lookup_idx],
                home=partition_keys[lookup_idx],
            ),
        ]
    )


def _extract_regions(
    batch: pa.RecordBatch, window_size: int, max_windows: int
) -> pa.RecordBatch:
    """Merge each chunk's adjacent window ranges that share a partition key and extract their bytes."""
    row_idx = pc.list_parent_indices(batch["claims"]).to_numpy()
    starts, num_windows, partition_keys = (
        field.to_numpy() for field in batch["claims"].flatten().flatten()
    )
    order = np.argsort(row_idx << 32 | starts)
    row_idx = row_idx[order]
    starts = starts[order]
    num_windows = num_windows[order]
    partition_keys = partition_keys[order]
    run_starts, _ = runs(
        row_idx, partition_keys, starts + num_windows - np.cumsum(num_windows)
    )
    lengths = np.add.reduceat(num_windows, run_starts)
    num_splits = -(-lengths // max_windows)
    range_idx = np.repeat(run_starts, num_splits)
    region_starts = starts[range_idx] + max_windows * concat_ranges(
        np.zeros_like(num_splits), num_splits
    )
    region_ends = (
        np.minimum(
            region_starts + max_windows,
            starts[range_idx] + np.repeat(lengths, num_splits),
        )
        + window_size
        - 1
    )
    texts = batch["bytes"].to_pylist()
    row_idx = row_idx[range_idx]
    slices = zip(
        row_idx.tolist(), region_starts.tolist(), region_ends.tolist(), strict=True
    )
    return pa.record_batch(
        {
            "home": partition_keys[range_idx],
            "key": batch["key"].take(row_idx),
            "start": batch["start"].to_numpy()[row_idx] + region_starts,
            "bytes": pa.array(
                [texts[index][start:end] for index, start, end in slices], pa.binary()
            ),
        }
    )
