"""Cost-balanced packing of tokenised documents into training sequences.

With attention confined to each piece of a sequence, a piece of n tokens costs ``linear * n + quadratic * n**2``.
Pieces are processed longest first and assigned to the lowest-cost sequence with enough remaining capacity. This
spreads out long pieces so that sequences take roughly equal time to train on.

Each task packs its own partition in pools of bounded token count. No shuffle is needed, tasks can be retried
independently, and any source mixture in the input order carries over to the pools.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import (
    to_binary_array,
    batch_by_size,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
    split_batches,
)
from basketlake.llm.staging import column
from basketlake.llm.tokenizing import BatchTokenizer

MAX_BATCH_BYTES = 2 * 2**20
SEQUENCES_PER_PARTITION_BITS = 32
TOKEN_ID_BYTES = 4


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece. Defaults assume a transformer of width d = 1024: 24 d^2 per token, 4 d per token pair."""

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __call__(self, tokens):
        return self.linear * tokens + self.quadratic * tokens * tokens


class Placement(NamedTuple):
    """Parallel arrays giving each piece's sequence, document and token range, sorted by sequence."""

    sequence: np.ndarray
    document: np.ndarray
    start: np.ndarray
    length: np.ndarray


class _TokenizedDocs(NamedTuple):
    ids: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    cost: AttentionCost = AttentionCost(),
    min_cut: int = 8,
    pool_tokens: int = 2**21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``padding``, ``cost``, ``token_ids`` and ``pieces``.

    Each document is terminated with ``end_id``, and every token belongs to exactly one piece. ``token_ids`` holds
    little-endian 32-bit ids. ``padding`` is the number of tokens a loader adds to reach ``capacity``, or 0 if the
    length is a power of two. Each piece records its document id, its ``start`` in the document, its ``length``,
    ``doc_tokens`` and its ``offset`` in the sequence. Sequence ids are unique but not consecutive. Documents are
    not split to fill gaps of fewer than ``min_cut`` tokens; such gaps are left as padding.

    Null or empty texts are encoded as just ``end_id``, and long texts span as many sequences as needed. Rows with
    null or duplicate ids are packed too. Other columns are ignored. Empty input gives empty output.
    """
    if min(capacity, min_cut, pool_tokens) < 1:
        raise ValueError("capacity, min_cut and pool_tokens must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches) -> Iterator[_TokenizedDocs]:
        tokenizer = None
        for batch in split_batches(batches, "text", MAX_BATCH_BYTES):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            tokens, offsets = tokenizer.encode(batch["text"])
            yield _TokenizedDocs(
                batch["id"],
                np.insert(tokens, offsets[1:], end_id),
                np.diff(offsets) + 1,
            )

    def pack_partition(batches):
        if (first_batch := next(batches, None)) is None:
            return
        next_id = first_batch["partition"][0].as_py() << SEQUENCES_PER_PARTITION_BITS
        for chunks in batch_by_size(
            tokenize_batches(chain([first_batch], batches)),
            lambda chunk: len(chunk.tokens),
            pool_tokens,
        ):
            ids, tokens, lengths = zip(*chunks, strict=True)
            pool = _TokenizedDocs(
                pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(lengths)
            )
            sequences = _build_sequence_batch(
                pool,
                place_documents(pool.lengths, capacity, cost, min_cut),
                cost,
                next_id,
                id_column,
            )
            next_id += sequences.num_rows
            yield sequences

    rows = docs.select(
        column(id_column).alias("id"), column(text_column).cast("binary").alias("text")
    )
    rows = rows.withColumn("partition", F.spark_partition_id())
    piece_schema = f"`{id_column}` {rows.dtypes[0][1]}, start long, length long, doc_tokens long, offset long"
    schema = f"sequence_id long, n_tokens long, cost double, token_ids binary, pieces array<struct<{piece_schema}>>"
    padding = F.expr(
        f"if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens) AS padding"
    )
    return rows.mapInArrow(pack_partition, schema).select(
        "sequence_id", "n_tokens", padding, "cost", "token_ids", "pieces"
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    piece_token_ids = F.expr(
        f"substring(token_ids, {TOKEN_ID_BYTES} * piece.offset + 1, {TOKEN_ID_BYTES} * piece.length)"
    )
    pieces = sequences.select(
        "sequence_id", "token_ids", F.explode("pieces").alias("piece")
    )
    return pieces.select("piece.*", "sequence_id", piece_token_ids.alias("token_ids"))


def place_documents(
    lengths: np.ndarray, capacity: int, cost: AttentionCost, min_cut: int
) -> Placement:
    """Assign a pool's documents to sequences.

    Each full chunk of ``capacity`` tokens gets its own sequence. The remainders are packed to balance cost.
    """
    full_counts, remainders = np.divmod(lengths, capacity)
    documents = np.repeat(np.arange(len(lengths)), full_counts)
    starts = concat_ranges(np.zeros_like(full_counts), full_counts) * capacity
    full_pieces = np.column_stack(
        [
            np.arange(len(documents)),
            documents,
            starts,
            np.full(len(documents), capacity),
        ]
    )
    pending_pieces = [
        (-int(remainders[doc]), int(doc), int(full_counts[doc]) * capacity)
        for doc in np.flatnonzero(remainders)
    ]
    partial_pieces = np.array(
        list(_balance_pieces(pending_pieces, capacity, cost, min_cut)), np.int64
    ).reshape(-1, 4)
    partial_pieces[:, 0] += len(full_pieces)
    return Placement(
        *np.concatenate(
            [
                full_pieces,
                partial_pieces[np.argsort(partial_pieces[:, 0], kind="stable")],
            ]
        ).T
    )


def _balance_pieces(
    pieces: list[tuple[int, int, int]], capacity: int, cost: AttentionCost, min_cut: int
) -> Iterator[tuple[int, int, int, int]]:
    """Greedily assign each (-length, document, start) piece to the lowest-cost sequence it fits in.

    Packing starts with the fewest sequences that could hold all pieces. Piece lengths never increase, so a
    sequence stays in a heap keyed by free space until the current piece fits, then moves to a heap keyed by cost.
    A piece that fits nowhere is split to fill the largest gap and its remainder is requeued. If no gap reaches
    ``min_cut`` tokens, a new sequence is opened instead.
    """
    heapq.heapify(pieces)
    n_sequences = -(sum(neg_length for neg_length, _, _ in pieces) // capacity)
    cost_heap = [(0.0, sequence, capacity) for sequence in range(n_sequences)]
    space_heap: list[tuple[int, float, int]] = []
    while pieces:
        neg_length, document, start = heapq.heappop(pieces)
        length = -neg_length
        while space_heap and -space_heap[0][0] >= length:
            neg_free_space, sequence_cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (sequence_cost, sequence, -neg_free_space))
        if cost_heap:
            sequence_cost, sequence, free_space = heapq.heappop(cost_heap)
        elif space_heap and -space_heap[0][0] >= min_cut:
            neg_free_space, sequence_cost, sequence = heapq.heappop(space_heap)
            free_space = -neg_free_space
            heapq.heappush(pieces, (free_space - length, document, start + free_space))
            length = free_space
        else:
            sequence_cost, sequence, free_space = 0.0, n_sequences, capacity
            n_sequences += 1
        yield sequence, document, start, length
        if free_space > length:
            heapq.heappush(
                space_heap,
                (length - free_space, sequence_cost + cost(length), sequence),
            )


def _build_sequence_batch(
    pool: _TokenizedDocs,
    placement: Placement,
    cost: AttentionCost,
    first_id: int,
    id_column: str,
) -> pa.RecordBatch:
    sequence_starts, piece_counts = runs(placement.sequence)
    piece_bounds = np.append(sequence_starts, len(placement.length))
    token_offsets = lengths_to_offsets(placement.length)
    tokens = pool.tokens[
        concat_ranges(
            lengths_to_offsets(pool.lengths)[placement.document] + placement.start,
            placement.length,
        )
    ]
    pieces = {
        id_column: pool.ids.take(placement.document),
        "start": placement.start,
        "length": placement.length,
        "doc_tokens": pool.lengths[placement.document],
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[sequence_starts], piece_counts),
    }
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequence_starts)),
            "n_tokens": np.diff(token_offsets[piece_bounds]),
            "cost": np.add.reduceat(
                cost(placement.length.astype(float)), sequence_starts
            ),
            "token_ids": to_binary_array(
                tokens.astype("<u4", copy=False), token_offsets[piece_bounds]
            ),
            "pieces": to_list_array(
                pa.record_batch(pieces).to_struct_array(), piece_bounds
            ),
        }
    )
