"""Split batches of texts into dictionary-encoded words and hash their n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketlake.llm.arrays import GOLDEN, lengths_to_offsets


class Words(NamedTuple):
    """Dictionary-encoded words. ``codes`` index ``vocabulary``; text i is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and bytes 9 to 13). Null texts yield no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_ngrams(token_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each token. N-grams are truncated at the end of each text."""
    hashes = token_hashes.copy()
    last_indices = offsets[1:][np.diff(offsets) > 0] - 1
    for _ in range(n - 1):
        next_hashes = hashes[1:] * GOLDEN
        next_hashes ^= next_hashes >> np.uint64(29)
        np.add(token_hashes[:-1], next_hashes, out=hashes[:-1])
        hashes[last_indices] = token_hashes[last_indices]
    return hashes
