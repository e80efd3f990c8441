"""Find maximal repeats in a size-bounded shard of byte strings using an enhanced suffix array.

Suffixes with a common prefix form a longest common prefix (LCP) interval of the suffix array. These intervals nest
into a tree, which is traversed bottom-up in a single stack-based pass. Every interval is right-maximal. If it is
also left-diverse (its suffixes are not all preceded by the same byte), it represents a maximal repeat and contains
all of its occurrences (Abouelhoda, Kurtz and Ohlebusch 2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from basketlake.llm.arrays import run_start_mask

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = 2**21 - 1
_DIVERSE = -1


class Repeat(NamedTuple):
    """A maximal repeat. ``branches`` holds the earliest occurrence of each distinct right extension."""

    length: int
    occurrences: np.ndarray
    branches: tuple[int, ...]


class EnhancedSuffixArray:
    """A suffix array over concatenated strings. Each suffix ends at the boundary of its own string."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        if len(data) > MAX_BYTES:
            raise ValueError(f"a shard may have {MAX_BYTES} bytes, not {len(data)}")
        self._data, self._offsets = data, offsets
        self.remaining = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        ).astype(np.int32)
        self.suffixes = np.argsort(data, kind="stable")
        self._ranks = {1: data.astype(np.uint32) + np.uint32(1)}
        self._sort_by_longer_prefixes()

    def _sort_by_longer_prefixes(self) -> None:
        """Sort suffixes by prefix doubling, packing as many ranks as fit into each key. Rank 0 marks end of string."""
        size, depth, num_classes = len(self._data), 1, 0
        position_bits = np.uint64(size.bit_length())
        positions = np.arange(size, dtype=np.uint64)
        while depth < self.remaining.max(initial=0):
            ranks = self._ranks[depth]
            rank_bits = int(ranks.max()).bit_length()
            ranks_per_key = min(8, (64 - int(position_bits)) // rank_bits)
            keys = ranks.astype(np.uint64)
            for shift in range(depth, ranks_per_key * depth, depth):
                keys <<= np.uint64(rank_bits)
                keys[:-shift] |= ranks[shift:] * (self.remaining[:-shift] > shift)
            keys <<= position_bits
            keys |= positions
            keys.sort()
            self.suffixes = (
                keys & ((np.uint64(1) << position_bits) - np.uint64(1))
            ).view(np.int64)
            sorted_ranks = np.cumsum(
                run_start_mask(keys >> position_bits), dtype=np.uint32
            )
            depth *= ranks_per_key
            self._ranks[depth] = np.empty_like(ranks)
            self._ranks[depth][self.suffixes] = sorted_ranks
            if sorted_ranks[-1] in (num_classes, size):
                return
            num_classes = sorted_ranks[-1]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes."""
        limit = np.minimum(self.remaining[left], self.remaining[right])
        lcp = np.zeros(len(left), np.int64)
        for depth, ranks in reversed(self._ranks.items()):
            active = np.flatnonzero(lcp < limit)
            while len(
                active := active[
                    ranks[left[active] + lcp[active]]
                    == ranks[right[active] + lcp[active]]
                ]
            ):
                lcp[active] += depth
                active = active[lcp[active] < limit[active]]
        return np.minimum(lcp, limit)

    def maximal_repeats(self, min_length: int) -> Iterator[Repeat]:
        """Yield every maximal repeat of at least ``min_length`` bytes, each before any repeat that is its prefix."""
        suffixes, preceding_bytes, next_lcp = self._diverse_subtrees(min_length)
        stack: list[tuple[int, list[tuple[int, int, int]]]] = []
        leaves = zip(
            range(len(suffixes)),
            suffixes.tolist(),
            preceding_bytes.tolist(),
            strict=True,
        )
        for node, lcp in zip(leaves, next_lcp.tolist(), strict=True):
            end = node[0] + 1
            while stack and stack[-1][0] > lcp:
                length, children = stack.pop()
                starts, first_positions, left_bytes = zip(*children, node, strict=True)
                left_byte = left_bytes[0] if len(set(left_bytes)) == 1 else _DIVERSE
                if left_byte == _DIVERSE:
                    yield Repeat(length, suffixes[starts[0] : end], first_positions)
                node = starts[0], min(first_positions), left_byte
            if stack and stack[-1][0] == lcp:
                stack[-1][1].append(node)
            elif lcp:
                stack.append((lcp, [node]))

    def _diverse_subtrees(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted suffixes, their preceding bytes, and each one's LCP with the next (0 across subtrees).

        A subtree of depth ``min_length`` whose suffixes are all preceded by the same byte contains no maximal
        repeat and is pruned. This skips almost all suffixes of a long repeat.
        """
        suffixes = self.suffixes[self.remaining[self.suffixes] >= min_length]
        depth = max(depth for depth in self._ranks if depth <= min_length)
        shifts = {*range(0, min_length - depth, depth), min_length - depth}
        starts_subtree = run_start_mask(
            *(self._ranks[depth][suffixes + shift] for shift in shifts)
        )
        left_bytes = np.append(_DIVERSE, self._data).astype(np.int16)
        left_bytes[self._offsets] = _DIVERSE
        preceding = left_bytes[suffixes]
        subtree_ids = np.cumsum(starts_subtree)
        is_diverse = np.zeros(len(suffixes) + 1, bool)
        is_diverse[
            subtree_ids[
                ~starts_subtree & (run_start_mask(preceding) | (preceding == _DIVERSE))
            ]
        ] = True
        diverse_indices = np.flatnonzero(is_diverse[subtree_ids])
        suffixes, inner_indices = suffixes[diverse_indices], np.flatnonzero(
            ~starts_subtree[diverse_indices]
        )
        next_lcp = np.zeros(len(diverse_indices), np.int64)
        next_lcp[inner_indices - 1] = self.common_prefixes(
            suffixes[inner_indices - 1], suffixes[inner_indices]
        )
        return suffixes, preceding[diverse_indices], next_lcp
