"""A robust-pruned flat proximity graph over one bounded shard of unit vectors (Subramanya et al. 2019)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from basketlake.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

QUERY_BATCH_SIZE = 128
MAX_BATCH_ELEMENTS = 2**18
# Each beam entry is bit-packed as (query, distance, node, expanded flag), so entries sort by query, then distance.
_NODE_BITS, _DISTANCE_BITS = 20, 26
_DISTANCE_SHIFT = 1 + _NODE_BITS
_QUERY_SHIFT = 1 + _NODE_BITS + _DISTANCE_BITS


class Graph(NamedTuple):
    """Adjacency lists in CSR format: the neighbours of node i are ``targets[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    targets: np.ndarray


def build_undirected_graph(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> Graph:
    """Build a graph with every edge in both directions, dropping duplicate edges and self-loops."""
    sources, targets = sources[sources != targets], targets[sources != targets]
    edges = np.sort(
        np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
    )
    sources, targets = np.divmod(edges[run_start_mask(edges)], n_nodes)
    return Graph(lengths_to_offsets(np.bincount(sources, minlength=n_nodes)), targets)


def build_edges(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (sources, targets) arrays with at most ``max_degree`` outgoing edges per node.

    Starting from a random graph, each pass searches for every node and prunes the results together with the node's
    current neighbours. The first pass prunes strictly; the second relaxes by ``alpha`` to keep some long edges.
    """
    n_nodes = len(vectors)
    sources = np.repeat(np.arange(n_nodes), max(1, max_degree // 2))
    targets = np.random.default_rng(0).integers(n_nodes, size=len(sources))
    for pass_alpha in (1.0, alpha):
        graph = build_undirected_graph(n_nodes, sources, targets)
        edge_batches = []
        for batch, query, candidates in greedy_search(vectors, graph, beam_width):
            degrees = np.diff(graph.offsets)[batch]
            query = np.concatenate([query, np.repeat(batch, degrees)])
            candidates = np.concatenate(
                [
                    candidates,
                    graph.targets[concat_ranges(graph.offsets[batch], degrees)],
                ]
            )
            edge_batches.append(
                robust_prune(
                    vectors,
                    query,
                    candidates,
                    max_degree,
                    beam_width + max_degree,
                    pass_alpha,
                )
            )
        sources, targets = map(np.concatenate, zip(*edge_batches, strict=True))
    return sources, targets


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    max_candidates: int,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``max_degree`` neighbours from each node's ``max_candidates`` nearest candidates.

    A candidate is pruned if an already selected neighbour is at least ``alpha`` times closer to it than the node is.
    """
    pairs = np.sort((nodes * len(vectors) + candidates)[nodes != candidates])
    nodes, candidates = np.divmod(pairs[run_start_mask(pairs)], len(vectors))
    distances = 1 - paired_cosines(vectors, nodes, candidates)
    order = np.lexsort((distances, nodes))
    unique_nodes, row, counts = np.unique(
        nodes, return_inverse=True, return_counts=True
    )
    rank = concat_ranges(np.zeros_like(counts), counts)
    top_indices = np.full((len(unique_nodes), max_candidates), -1)
    top_indices[row[rank < max_candidates], rank[rank < max_candidates]] = order[
        rank < max_candidates
    ]
    keep_mask = top_indices >= 0
    top_candidates = candidates[top_indices]
    top_distances = distances[top_indices]
    # Cosine distance is half the squared Euclidean distance for unit vectors, so alpha is squared.
    not_occluded = (
        alpha**2
        * (1 - vectors[top_candidates] @ vectors[top_candidates].transpose(0, 2, 1))
        > top_distances[:, None, :]
    )
    for i in range(max_candidates - 1):
        keep_mask[:, i + 1 :] &= not_occluded[:, i, i + 1 :] | ~keep_mask[:, i, None]
    keep_mask &= np.cumsum(keep_mask, axis=1) <= max_degree
    return unique_nodes[np.nonzero(keep_mask)[0]], top_candidates[keep_mask]


def greedy_search(
    vectors: np.ndarray, graph: Graph, beam_width: int, min_cosine: float = np.inf
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run a beam search for every node, starting from the medoid and the node itself.

    Yields each batch of query nodes along with parallel (query, result) arrays.

    A search keeps its ``beam_width`` nearest candidates and stops once all have been expanded. Candidates with a
    similarity of at least ``min_cosine`` do not count towards the width, so the beam grows to cover that whole
    range plus a margin around it.
    """
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    for batch_start in range(0, len(vectors), QUERY_BATCH_SIZE):
        batch = np.arange(
            batch_start, min(batch_start + QUERY_BATCH_SIZE, len(vectors))
        )
        visited, reached = np.zeros((2, len(batch), len(vectors)), bool)
        reached[:, medoid] = reached[batch - batch_start, batch] = True
        entries = np.empty(0, np.int64)
        widths = np.full(len(batch), beam_width)
        while len(frontier := np.flatnonzero(reached > visited)):
            visited |= reached
            query, node = np.divmod(frontier, len(vectors))
            similarity = paired_cosines(vectors, batch[query], node)
            widths += np.bincount(query[similarity >= min_cosine], minlength=len(batch))
            distance = ((1 - similarity).clip(0, 2) * 2 ** (_DISTANCE_BITS - 2)).astype(
                np.int64
            )
            entries = np.sort(
                np.append(
                    entries,
                    query << _QUERY_SHIFT | distance << _DISTANCE_SHIFT | node << 1,
                )
            )
            entry_counts = np.bincount(entries >> _QUERY_SHIFT, minlength=len(batch))
            entries = entries[
                concat_ranges(
                    lengths_to_offsets(entry_counts)[:-1],
                    np.minimum(entry_counts, widths),
                )
            ]
            query, node = _unpack(entries[entries & 1 == 0])
            entries |= 1
            for start in range(0, len(node), MAX_BATCH_ELEMENTS // 16):
                chunk = slice(start, start + MAX_BATCH_ELEMENTS // 16)
                edge_starts = graph.offsets[node[chunk]]
                degrees = np.diff(graph.offsets)[node[chunk]]
                reached[
                    np.repeat(query[chunk], degrees),
                    graph.targets[concat_ranges(edge_starts, degrees)],
                ] = True
        query, node = _unpack(entries)
        yield batch, batch[query], node


def paired_cosines(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the dot product of each indexed pair of rows, in the dtype of ``vectors``."""
    products = np.empty(len(left_idx), vectors.dtype)
    chunk_size = max(1, MAX_BATCH_ELEMENTS // vectors.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i",
            vectors.take(left_idx[chunk], axis=0),
            vectors.take(right_idx[chunk], axis=0),
        )
    return products


def _unpack(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return entries >> _QUERY_SHIFT, entries >> 1 & (2**_NODE_BITS - 1)
