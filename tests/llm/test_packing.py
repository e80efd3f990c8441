import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketlake.llm import queries, tokenizing
from basketlake.llm.packing import (
    AttentionCost,
    pack_sequences,
    place_documents,
    explode_sequence_pieces,
)
from basketlake.llm.tokenizing import BatchTokenizer
from tests.llm.corpora import prose, read_sample_rows, make_multi_file_table

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,!'s1éàí×ł語😀\x00",
    "  ",
    "\n\n",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.fixture(scope="module")
def batch_tokenizer():
    return BatchTokenizer(
        Path(queries.get_tokenizer_path()).read_text(encoding="utf-8")
    )


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def batch_encode_texts(batch_tokenizer, texts):
    token_ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, batch_tokenizer, texts
):
    assert batch_encode_texts(batch_tokenizer, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(
    tokenizer, batch_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 60)
    for text in map(prose, range(6)):
        assert batch_encode_texts(batch_tokenizer, [text]) == [
            get_token_ids(tokenizer, text)
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = Path(queries.get_tokenizer_path()).with_name("word_bpe_49k.json")
    texts = [prose(1), "", "Two  Words"]
    expected = [get_token_ids(Tokenizer.from_file(str(path)), text) for text in texts]
    assert (
        batch_encode_texts(BatchTokenizer(path.read_text(encoding="utf-8")), texts)
        == expected
    )


def test_lowest_cost_sequence_is_not_always_least_filled():
    def get_packed_lengths(cost):
        placement = place_documents(np.array([60, 35, 30, 20]), 100, cost, min_cut=1)
        return sorted(
            placement.length[placement.sequence == sequence_id].tolist()
            for sequence_id in set(placement.sequence)
        )

    assert get_packed_lengths(AttentionCost(1, 0)) == [[35, 30], [60, 20]]
    assert get_packed_lengths(AttentionCost(1, 1)) == [[35, 30, 20], [60]]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=40), st.integers(1, 5))
def test_placement_uses_each_token_once(lengths, min_cut):
    placement = place_documents(np.array(lengths), 16, AttentionCost(), min_cut)
    tokens = [
        (doc_index, start + i)
        for _, doc_index, start, length in zip(*placement)
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    sequence_lengths = np.bincount(placement.sequence, placement.length)
    assert sequence_lengths.max() <= 16
    assert min_cut > 1 or len(sequence_lengths) == -(-sum(lengths) // 16)


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, "no id", None),
        (3, "twice", "x"),
        (3, "twice", "x"),
    ]
    rows += [(4, prose(4, 60_000), "x")] + [
        (10 + i, prose(i, 3 * i), "x") for i in range(40)
    ]
    docs = make_multi_file_table(
        spark, rows, "doc_id long, text string, sequence_id string"
    )
    sequences_df = pack_sequences(
        docs, queries.get_tokenizer_path(), end_id=7, capacity=96, pool_tokens=1000
    )
    result = Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in explode_sequence_pieces(sequences_df).collect()
        for i, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    )
    assert result == Counter(
        (doc_id, *indexed_token)
        for doc_id, text, _ in rows
        for indexed_token in enumerate([*get_token_ids(tokenizer, text), 7])
    )
    coalesced_rows = (
        sequences_df.coalesce(1).select("sequence_id", "n_tokens", "padding").collect()
    )
    assert len({row.sequence_id for row in coalesced_rows}) == len(coalesced_rows)
    for _, n_tokens, padding in coalesced_rows:
        assert padding == (0 if n_tokens.bit_count() == 1 else 96 - n_tokens)


def test_sample_is_packed_without_gaps(spark, sample_folder, tokenizer):
    tokens_by_doc = {
        row["doc_id"]: [*get_token_ids(tokenizer, row["text"]), 0]
        for row in read_sample_rows(sample_folder, "documents")
    }
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.995 * 1024 * len(sequence_lengths)


def test_empty_table(spark):
    assert (
        pack_sequences(
            make_multi_file_table(spark, []), queries.get_tokenizer_path(), 0
        ).count()
        == 0
    )
