"""Corpus-wide statistics on the word shingles that documents share.

A shingle unique to one document contributes to unions but never to intersections, so such shingles only need to be
counted. Shingles that occur in exactly the same documents are interchangeable, so they are merged into a *token*
weighted by their count. Each document reduces to its shingle count and a short list of weighted tokens, from which
intersection sizes can still be computed exactly. Shingles and tokens are identified by 64-bit hashes.

Shingles are shuffled into hash buckets. Documents in the same task that share a shingle are sent as one *document
group* (the ``crowd`` column), whose members are joined back afterwards. This prevents a shingle that occurs in every
document from skewing its bucket.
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
    pack_hash_buckets,
    run_start_mask,
    flatten_lists,
    batch_by_size,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix_hash64,
    split_batches,
    make_record_batch,
)
from basketlake.llm.staging import bucket_count, ensure_deterministic_order, store
from basketlake.llm.words import hash_ngrams, split_words

MAX_BATCH_BYTES = 2 * 2**20
TEXT_BYTES_PER_BUCKET = 8 * 2**20
SHINGLE_BATCH_SIZE = 1_200_000

_SHINGLES, _CROWDS, _SIZES = range(3)
_KEY_LIST_TYPE = pa.list_(pa.int64())
# Holds three row types: a document's size, a group's members, and a token with the documents and groups containing it.
_STATS_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("key", "size", "crowd", "token", "frequency", "weight")
    }
    | {"members": _KEY_LIST_TYPE, "crowds": _KEY_LIST_TYPE}
)


class ShingleStats(NamedTuple):
    """Per-document shingle statistics: ``sizes`` (``key, size``) and ``tokens`` (``key, token, frequency, weight``)."""

    sizes: DataFrame
    tokens: DataFrame


def compute_shingle_stats(texts: DataFrame, words_per_shingle: int) -> ShingleStats:
    """Compute shingle statistics for a DataFrame with a unique ``key`` column and a ``text`` column."""
    texts = ensure_deterministic_order(texts)
    num_buckets = bucket_count(
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, TEXT_BYTES_PER_BUCKET
    )

    def emit_postings(batches):
        chunks = (
            (batch["key"].to_numpy(), *hash_shingles(batch["text"], words_per_shingle))
            for batch in split_batches(batches, "text", MAX_BATCH_BYTES)
        )
        for buffered_chunks in batch_by_size(
            chunks, lambda chunk: len(chunk[0]) + len(chunk[1]), SHINGLE_BATCH_SIZE
        ):
            yield from _build_postings(
                *map(np.concatenate, zip(*buffered_chunks, strict=True)), num_buckets
            )

    blocks = texts.mapInArrow(
        emit_postings,
        "bucket int, hashes array<long>, owners array<long>, counts array<int>, kind int",
    )
    stats = store(
        blocks.groupBy("kind", "bucket").applyInArrow(
            _aggregate_bucket, from_arrow_schema(_STATS_SCHEMA)
        )
    )
    tokens = (
        stats.where("token IS NOT NULL")
        .groupBy(
            "token",
            "frequency",
            *(F.sort_array(name).alias(name) for name in ("members", "crowds")),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    expanded_groups = tokens.select(
        "token", "frequency", "weight", F.explode_outer("crowds").alias("crowd")
    ).join(stats.select("crowd", "members"), "crowd")
    token_postings = tokens.drop("crowds").unionByName(expanded_groups.drop("crowd"))
    return ShingleStats(
        stats.where("key IS NOT NULL").select("key", "size"),
        token_postings.select(
            F.explode("members").alias("key"), "token", "frequency", "weight"
        ),
    )


def hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, including duplicates, and the shingle count of each text.

    Only ASCII letters are lower-cased. A text with fewer than n words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    counts = np.minimum(lengths, np.maximum(lengths - n + 1, 1))
    return (
        hash_ngrams(words.hashes(), words.offsets, n)[
            concat_ranges(words.offsets[:-1], counts)
        ].view(np.int64),
        counts,
    )


def _find_duplicate_indices(
    hashes: np.ndarray, also: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices of hashes that are duplicated or selected by the ``also`` mask, sorted by hash and index."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    is_selected = ~(
        is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)]
    )
    if also is not None:
        is_selected |= also[order]
    index_bits = len(hashes).bit_length()
    return np.sort(
        np.cumsum(is_run_start[is_selected]) << index_bits | order[is_selected]
    ) & (2**index_bits - 1)


def _build_postings(
    keys: np.ndarray, shingles: np.ndarray, lengths: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield bucketed blocks of document sizes, shingle postings and group members.

    Each distinct shingle has one posting. Its owner is a document key, or a group id if its count is above 1.
    """

    def build_blocks(
        kind: int, hashes: np.ndarray, owners: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        bucketed = pack_hash_buckets(
            hashes,
            num_buckets,
            hashes=hashes,
            owners=owners,
            counts=counts.astype(np.int32),
        )
        return bucketed.append_column(
            "kind", pa.array(np.full(bucketed.num_rows, kind, np.int32))
        )

    doc_indices = np.repeat(np.arange(len(keys), dtype=np.int32), lengths)
    owners = keys[doc_indices]
    counts = np.ones(len(shingles), np.int32)
    duplicate_indices = _find_duplicate_indices(shingles)
    counts[duplicate_indices] = 0
    is_first_in_doc = run_start_mask(
        shingles[duplicate_indices], doc_indices[duplicate_indices]
    )
    yield build_blocks(
        _SIZES,
        keys,
        keys,
        lengths
        - np.bincount(
            doc_indices[duplicate_indices[~is_first_in_doc]], minlength=len(keys)
        ),
    )

    duplicate_indices = duplicate_indices[is_first_in_doc]
    members, (starts, sizes) = owners[duplicate_indices], runs(
        shingles[duplicate_indices]
    )
    group_ids = np.add.reduceat(mix_hash64(members), starts).view(np.int64)
    is_shared = sizes > 1
    counts[duplicate_indices[starts]] = sizes
    owners[duplicate_indices[starts[is_shared]]] = group_ids[is_shared]
    should_emit = counts > 0
    yield build_blocks(
        _SHINGLES, shingles[should_emit], owners[should_emit], counts[should_emit]
    )

    group_ids, unique_indices = np.unique(group_ids[is_shared], return_index=True)
    starts = starts[is_shared][unique_indices]
    sizes = sizes[is_shared][unique_indices]
    yield build_blocks(
        _CROWDS,
        np.repeat(group_ids, sizes),
        members[concat_ranges(starts, sizes)],
        np.ones(sizes.sum()),
    )


def _aggregate_bucket(blocks: pa.Table) -> pa.Table:
    hashes, owners, counts = (
        flatten_lists(blocks[name]) for name in ("hashes", "owners", "counts")
    )
    kind = blocks["kind"][0].as_py()
    if kind == _SIZES:
        return pa.table(make_record_batch(_STATS_SCHEMA, key=owners, size=counts))
    if kind == _CROWDS:
        starts, sizes = runs(hashes)
        return pa.table(
            make_record_batch(
                _STATS_SCHEMA,
                crowd=hashes[starts],
                members=to_list_array(owners, lengths_to_offsets(sizes)),
            )
        )
    return pa.table(_merge_shared_shingles(hashes, owners, counts))


def _merge_shared_shingles(
    shingles: np.ndarray, owners: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Merge a bucket's shared shingles into tokens. Like a group id, a token id is the sum of its hashed document keys."""
    shared_indices = _find_duplicate_indices(shingles, also=counts > 1)
    owners, counts, (starts, sizes) = (
        owners[shared_indices],
        counts[shared_indices].astype(np.int64),
        runs(shingles[shared_indices]),
    )
    token_ids = np.add.reduceat(
        np.where(counts > 1, owners, mix_hash64(owners).view(np.int64)), starts
    )
    token_ids, unique_indices, weights = np.unique(
        token_ids, return_index=True, return_counts=True
    )
    posting_indices = concat_ranges(starts[unique_indices], sizes[unique_indices])
    offsets = lengths_to_offsets(sizes[unique_indices])

    def build_posting_lists(mask: np.ndarray) -> pa.Array:
        return to_list_array(
            owners[posting_indices][mask], lengths_to_offsets(mask)[offsets]
        )

    return make_record_batch(
        _STATS_SCHEMA,
        token=token_ids,
        frequency=np.add.reduceat(counts, starts)[unique_indices],
        weight=weights,
        members=build_posting_lists(counts[posting_indices] == 1),
        crowds=build_posting_lists(counts[posting_indices] > 1),
    )
