"""Substring deduplication: find repeats with sharded suffix arrays and keep only their first occurrence.

All occurrences of a ``min_length``-byte window go to the same bucket, identified by the ``home`` column (see
``anchors``). A bucket's regions form a shard, whose enhanced suffix array yields its maximal repeats (see
``suffix_array``).

A skewed bucket that is too large for one shard, such as a passage on a third of all pages, is salted across several
shards, each deduplicated locally. Only the first occurrence of each window in a shard goes into the next pass, where
the whole window is the anchor. Each pass at least halves a large bucket, so a few passes give an exact result for
any corpus.

A repeat that spans several buckets is found as fragments, which is sufficient for removal. When listing repeats,
the fragments only provide candidate start offsets and upper bounds on length, which are verified against the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketlake.llm.anchors import find_candidate_regions
from basketlake.llm.arrays import (
    run_start_mask,
    batch_by_size,
    lengths_to_offsets,
    offsets_to_parent_indices,
    runs,
    texts_to_bytes,
    make_record_batch,
)
from basketlake.llm.staging import (
    KeyedRows,
    repartition_for_compute,
    store,
    checkpoint_for_join,
    checkpoint_with_metrics,
)
from basketlake.llm.suffix_array import EnhancedSuffixArray, Repeat
from basketlake.operators.frames import union_all

SHARD_BYTES = 2**20
# Small shards are sorted in one batch, up to a size at which the ranks still fit in the CPU cache.
SORT_BATCH_BYTES = 40_000
OCCURRENCE_BATCH_SIZE = 100_000

_REMOVED = "removed"
_OCCURRENCE = "occurrence"
_UNSETTLED = "unsettled"
# ``bytes`` is only populated for windows that need another pass (``_UNSETTLED``).
_MATCH_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "key": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes": pa.binary(),
    }
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove repeats and return each row's id, ``n_bytes``, removed ``spans`` (``start``, ``end``) and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it lies in a ``min_length``-byte substring that also occurs earlier,
    either in a row with a smaller id or at a lower offset in the same text. Spans are maximal and sorted. They may
    split a multi-byte character, so ``kept_bytes`` is binary.

    Null text is treated as empty, and texts are never truncated. Rows with null or duplicate ids are treated as
    separate documents. Null ids sort last, and among duplicate rows one counts as the first and keeps its text.
    Other columns are ignored, and empty input returns no rows.
    """
    keyed_rows = KeyedRows(docs, id_column, text_column)
    texts = _select_text_bytes(
        keyed_rows, text_column, keyed_rows[id_column].alias("id")
    )
    removed_spans = _search(texts, min_length, shard_bytes, _REMOVED)
    spans = checkpoint_for_join(
        _merge_spans(removed_spans), row_bytes="48 + 32 * size(spans)"
    )
    remaining_bytes = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), F.col("bytes")), "spans"
    )
    return texts.join(spans, "key", "left").select(
        F.col("id").alias(id_column),
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(remaining_bytes, "bytes").alias("kept_bytes"),
    )


def maximal_repeats(
    docs: DataFrame,
    min_length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``repeat_id``, ``length``, id and ``start`` for each occurrence of a maximal repeat.

    These are the repeats underlying ``remove_repeated_substrings``, and nulls and duplicate ids are handled the same
    way. ``repeat_id`` is a digest of the repeated bytes. Each repeat is maximal across the whole corpus and forms one
    group, regardless of length or frequency. Repeats can nest, so periodic text has many more occurrences than bytes.
    """
    keyed_rows = KeyedRows(docs, id_column, text_column)
    texts = _select_text_bytes(keyed_rows, text_column)
    fragments = _search(texts, min_length, shard_bytes, _OCCURRENCE)
    occurrences = _find_maximal_repeats(
        store(_find_repeat_start_suffixes(texts, fragments, min_length))
    )
    return keyed_rows.with_id(occurrences, "key", "id").select(
        "repeat_id", "length", F.col("id").alias(id_column), "start"
    )


def _find_repeat_start_suffixes(
    texts: DataFrame, fragments: DataFrame, min_length: int
) -> DataFrame:
    """Find each occurrence of a window (``head``) that starts a maximal repeat, with its ``suffix`` to the span end."""
    candidates = (
        fragments.groupBy("key")
        .agg(F.collect_set("start").alias("starts"))
        .join(_merge_spans(fragments), "key")
    )
    start_windows = store(
        texts.join(candidates, "key")
        .withColumn("start", F.explode("starts"))
        .selectExpr(
            *("key", "start", "filter(spans, span -> span.end > start)[0].end AS stop"),
            f"substring(bytes, int(start + 1), {min_length}) AS head",
            "if(start > 0, hex(substring(bytes, int(start), 1)), '') AS before",
        )
    )
    return (
        _filter_diverse_groups(start_windows, "head", "before")
        .join(texts, "key")
        .selectExpr(
            "key",
            "start",
            "head",
            "before",
            "substring(bytes, int(start + 1), int(stop - start)) AS suffix",
        )
    )


def _find_maximal_repeats(suffixes: DataFrame) -> DataFrame:
    """Find the occurrences of maximal repeats, which can only end where adjacent sorted suffixes diverge."""
    previous_suffix = F.lag("suffix", 1).over(
        Window.partitionBy("head").orderBy("suffix")
    )
    lcp_length = F.arrow_udf(_common_prefix_lengths, "long")("suffix", "previous")
    lengths = (
        suffixes.groupBy("head", "suffix")
        .count()
        .withColumn("previous", previous_suffix)
        .select(
            "head",
            F.explode(
                F.array(lcp_length, F.expr("if(count > 1, octet_length(suffix), 0)"))
            ).alias("length"),
        )
        .where("length > 0")
        .groupBy("head")
        .agg(F.collect_set("length").alias("lengths"))
    )
    prefixes = store(
        suffixes.join(store(lengths), "head")
        .withColumn(
            "length",
            F.expr(
                "explode(filter(lengths, length -> length <= octet_length(suffix)))"
            ),
        )
        .select(
            *("key", "start", "length", "before"),
            F.expr("hex(substring(suffix, int(length + 1), 1)) AS after"),
            F.arrow_udf(_hash_repeats, "string")(
                F.expr("substring(suffix, 1, int(length))")
            ).alias("repeat_id"),
        )
    )
    return _filter_diverse_groups(prefixes, "repeat_id", "before", "after")


def _filter_diverse_groups(
    occurrences: DataFrame, group_column: str, *context_columns: str
) -> DataFrame:
    """Keep groups of two or more occurrences whose adjacent byte varies in every context column.

    An empty string means there is no adjacent byte and always counts as different.
    """
    diversity_condition = " AND ".join(
        f"(min({name}) = '' OR min({name}) < max({name}))" for name in context_columns
    )
    groups = occurrences.groupBy(group_column).agg(
        F.expr(f"count(*) > 1 AND {diversity_condition}").alias("diverse")
    )
    return occurrences.join(
        store(groups.where("diverse").select(group_column)), group_column
    )


def _common_prefix_lengths(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
    return pa.array(
        [len(commonprefix([left, right or b""])) for left, right in pairs], pa.int64()
    )


def _hash_repeats(repeats: pa.Array) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_hexdigest(repeat) for repeat in repeats.to_pylist()],
        pa.string(),
    )


def _select_text_bytes(
    keyed_rows: KeyedRows, text_column: str, *extra_columns: Column
) -> DataFrame:
    return keyed_rows.rows.select(
        "key",
        F.coalesce(keyed_rows[text_column], F.lit("")).cast("binary").alias("bytes"),
        *extra_columns,
    )


def _search(
    texts: DataFrame, min_length: int, shard_bytes: int, match_kind: str
) -> DataFrame:
    """Return all matches of ``match_kind``, running as many passes as the largest bucket requires."""
    if not 1 <= min_length <= shard_bytes // 8 or shard_bytes > SHARD_BYTES:
        raise ValueError(
            f"min_length must be positive and at most an eighth of a shard of up to {SHARD_BYTES} bytes"
        )

    def scan_shards(batches):
        for shard in _iter_complete_shards(batches):
            yield from _Shard(shard, min_length).findings(match_kind)

    segments = texts.selectExpr("key AS piece", "key", "0L AS start", "bytes")
    anchor_length = max(1, min_length // 3)
    block_size = shard_bytes // (4 * min_length)
    results = []
    while True:
        regions = store(
            find_candidate_regions(segments, min_length, anchor_length, block_size)
        )
        matches, metrics = checkpoint_with_metrics(
            _assign_shards(regions, shard_bytes)
            .mapInArrow(scan_shards, from_arrow_schema(_MATCH_SCHEMA))
            .withColumn("piece", F.monotonically_increasing_id()),
            unsettled=f"count_if(kind = '{_UNSETTLED}')",
        )
        results.append(matches.where(F.col("kind") == match_kind).drop("kind", "piece"))
        if not metrics["unsettled"]:
            return union_all(results)
        segments = matches.where(F.col("kind") == _UNSETTLED).drop("kind", "end")
        anchor_length = min_length


def _assign_shards(regions: DataFrame, shard_bytes: int) -> DataFrame:
    """Partition and sort regions by ``shard``, salting oversized buckets and flagging their regions as ``split``."""
    num_shards = F.ceil(F.sum(F.octet_length("bytes")) / shard_bytes).alias("parts")
    oversized_buckets = checkpoint_for_join(
        regions.groupBy("home").agg(num_shards).where("parts > 1")
    )
    sharded_regions = regions.join(oversized_buckets, "home", "left").selectExpr(
        "key",
        "start",
        "bytes",
        "xxhash64(home, pmod(xxhash64(key, start), parts)) shard",
        "parts IS NOT NULL split",
    )
    return repartition_for_compute(sharded_regions, "shard").sortWithinPartitions(
        "shard"
    )


def _iter_complete_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by shard into tables that end on shard boundaries."""
    buffer, buffered_bytes, last_shard = [], 0, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        byte_offsets = texts_to_bytes(batch["bytes"])[1]
        slice_start = 0
        for shard_start in np.flatnonzero(
            run_start_mask(shards) & (shards != last_shard)
        ).tolist():
            if (
                buffered_bytes + byte_offsets[shard_start] - byte_offsets[slice_start]
                >= SORT_BATCH_BYTES
            ):
                yield pa.Table.from_batches(
                    [*buffer, batch.slice(slice_start, shard_start - slice_start)]
                )
                buffer = []
                buffered_bytes = 0
                slice_start = shard_start
        buffer.append(batch.slice(slice_start))
        buffered_bytes = buffered_bytes + byte_offsets[-1] - byte_offsets[slice_start]
        last_shard = shards[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


class _Shard:
    """Regions concatenated in corpus order, so that a lower offset means an earlier occurrence."""

    def __init__(self, regions: pa.Table, min_length: int):
        regions = regions.sort_by([("key", "ascending"), ("start", "ascending")])
        self.keys, self.starts, self.split = (
            regions[name].to_numpy() for name in ("key", "start", "split")
        )
        self.data, self.offsets = texts_to_bytes(regions["bytes"].combine_chunks())
        self.region = offsets_to_parent_indices(self.offsets)
        self.min_length = min_length

    def findings(self, match_kind: str) -> Iterator[pa.RecordBatch]:
        suffix_array = EnhancedSuffixArray(self.data, self.offsets)
        repeat_ends = np.zeros(len(self.data), np.int64)
        emit_occurrences = match_kind == _OCCURRENCE
        repeats = suffix_array.maximal_repeats(self.min_length)
        for batch in batch_by_size(
            repeats,
            lambda r: len(r.occurrences if emit_occurrences else r.branches),
            OCCURRENCE_BATCH_SIZE,
        ):
            # One occurrence per branch is enough, because the others in that branch are covered by a longer repeat.
            duplicate_spans = np.array(
                [
                    (start, start + repeat.length)
                    for repeat in batch
                    for start in sorted(repeat.branches)[1:]
                ]
            )
            repeat_ends[duplicate_spans[:, 0]] = duplicate_spans[:, 1]
            if emit_occurrences:
                yield self._occurrences(batch)
        is_duplicate = (
            np.maximum.accumulate(repeat_ends)
            >= np.arange(len(repeat_ends)) + self.min_length
        )
        if not emit_occurrences:
            yield self._finding(_REMOVED, *self._covered(is_duplicate))
        if emit_occurrences:
            # Any window in a split bucket may start a repeat whose other occurrences are in other shards.
            starts = np.flatnonzero(
                self.split[self.region] & (suffix_array.remaining >= self.min_length)
            )
            yield self._finding(_OCCURRENCE, starts, starts + self.min_length)
        elif self.split.any():
            is_first_occurrence = ~is_duplicate & (
                suffix_array.remaining >= self.min_length
            )
            starts, ends = self._covered(is_first_occurrence & self.split[self.region])
            texts = [
                self.data[start:end].tobytes()
                for start, end in zip(starts, ends, strict=True)
            ]
            yield self._finding(
                _UNSETTLED, starts, ends, bytes=pa.array(texts, pa.binary())
            )

    def _covered(self, window_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the bytes covered by each run of selected windows."""
        run_starts, run_lengths = runs(window_mask, self.region)
        return (
            run_starts[window_mask[run_starts]],
            (run_starts + run_lengths + self.min_length - 1)[window_mask[run_starts]],
        )

    def _occurrences(self, repeats: list[Repeat]) -> pa.RecordBatch:
        repeat_indices = offsets_to_parent_indices(
            lengths_to_offsets([len(repeat.occurrences) for repeat in repeats])
        )
        starts = np.concatenate([repeat.occurrences for repeat in repeats])
        ends = starts + np.array([repeat.length for repeat in repeats])[repeat_indices]
        return self._finding(_OCCURRENCE, starts, ends)

    def _finding(
        self, kind: str, starts: np.ndarray, ends: np.ndarray, **extra_columns: pa.Array
    ) -> pa.RecordBatch:
        region = self.region[starts]
        shift = self.starts[region] - self.offsets[region]
        kinds = pa.repeat(kind, len(starts))
        return make_record_batch(
            _MATCH_SCHEMA,
            kind=kinds,
            key=self.keys[region],
            start=starts + shift,
            end=ends + shift,
            **extra_columns,
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted list per document."""
    doc_window = Window.partitionBy("key").orderBy("start")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            text_spans and remove_from_text(text, text_spans)
            for text, text_spans in pairs
        ],
        pa.binary(),
    )
