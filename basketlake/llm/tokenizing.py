"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    texts_to_bytes,
)

REMEMBERED_WORDS = 500_000
MAX_CACHED_TOKENS = 4_000_000
WORDS_PER_CALL = 256
# The byte-level pre-tokenizer never splits these words, so they can be passed directly to the BPE model.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary maps bytes that are unprintable in Latin-1 to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``, without truncation or padding.

    Byte-level BPE never merges a visible character with the following whitespace, or a letter with a full stop
    or comma. For these tokenizers, texts are split at those boundaries and each distinct word is encoded once,
    which is much faster and produces the same ids. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts are treated as empty."""
        data, offsets = texts_to_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets) if self._by_word else offsets
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._entry_of: dict[bytes, int] = {}
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._entry_of) > REMEMBERED_WORDS or len(self._ids) > MAX_CACHED_TOKENS:
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._entry_of.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            pc.sort_indices(pc.starts_with(distinct_words.take(misses), " "))
        ]
        is_plain = (
            np.asarray(
                pc.match_substring_regex(
                    distinct_words.take(misses).view(pa.string()), PLAIN_WORD_PATTERN
                )
            )
            & self._by_word
        )
        for word_indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_words),
        ):
            cache_indices[word_indices] = len(self._entry_of) + np.arange(
                len(word_indices)
            )
            self._entry_of.update(
                zip(
                    words[word_indices],
                    cache_indices[word_indices].tolist(),
                    strict=True,
                )
            )
            ids, offsets = encode(*texts_to_bytes(distinct_words.take(word_indices)))
            self._offsets, self._ids = np.append(
                self._offsets, len(self._ids) + offsets[1:]
            ), np.append(self._ids, ids)
        return cache_indices

    def _encode_plain(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, token_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(mapped_text[start:end])]
            token_offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(token_offsets)

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-merging adjacent words together to reduce call overhead, then split the ids by byte length."""
        if self._by_word:
            can_join = np.isin(offsets, _find_word_boundaries(data, offsets[:0])) & (
                np.arange(len(offsets)) % WORDS_PER_CALL > 0
            )
            ids, _ = self._encode_each(data, offsets[~can_join])
            token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
            if token_byte_offsets[-1] == len(data):
                return ids, np.searchsorted(token_byte_offsets, offsets)
        return self._encode_each(data, offsets)

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            text.decode(errors="replace")
            for text in to_binary_array(data, offsets).to_pylist()
        ]
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, encoded), int)
        )


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            set(token["content"]) & set(" \n.,")
            or token["content"].isalpha()
            or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, spaces or line feeds after a visible character, and full stops or commas after a-z."""
    # UTF-8 whitespace is an ASCII byte up to 0x20, two bytes starting with 0xC2, or three starting with 0xE1 to 0xE3.
    ends_visible = data > 0x20
    ends_visible[1:] &= data[:-1] != 0xC2
    ends_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] = ends_visible[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
