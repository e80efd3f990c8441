import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlake.llm import queries
from basketlake.llm.arrays import lengths_to_offsets
from basketlake.llm.repeats import maximal_repeats, remove_repeated_substrings
from basketlake.llm.suffix_array import EnhancedSuffixArray
from tests.llm.corpora import (
    replace_random_words,
    prose,
    read_sample_rows,
    make_multi_file_table,
)


def brute_force_remove_repeats(texts, min_length):
    """Return the removed spans and retained bytes for each text, given texts in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\x01+", removed_mask)],
                kept_bytes,
            )
        )
    return results


def collect_spans_and_kept_bytes(df):
    return [
        (list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in df.orderBy("doc_id").collect()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_interval_scan_finds_exactly_the_maximal_repeats(texts, min_length):
    offsets = lengths_to_offsets([len(text) for text in texts])
    substring_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = text[start - 1] if start else doc_id, text[
                    end : end + 1
                ] or doc_id
                substring_index[text[start:end]].append(
                    (offsets[doc_id] + start, *context)
                )
    expected = []
    for substring, occurrences in substring_index.items():
        starts, left_contexts, right_contexts = zip(*occurrences)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), sorted(starts)))
    suffix_array = EnhancedSuffixArray(
        np.frombuffer("".join(texts).encode(), np.uint8), offsets
    )
    assert sorted(
        (r.length, sorted(r.occurrences))
        for r in suffix_array.maximal_repeats(min_length)
    ) == sorted(expected)


def test_handles_boundaries_overlaps_and_long_texts(spark):
    unique_text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    long_text = prose(9, 50_000, "east")
    texts = [
        unique_text,
        f"<{unique_text[:99]}>",
        f"[{unique_text[100:200]}]",
        unique_text[200:260],
        unique_text[260:320],
        None,
        "",
    ]
    texts += [
        "z" * 100,
        "z" * 101,
        "añb" * 20_000,
        long_text,
        replace_random_words(long_text, 1, 30),
        unique_text[:100] + unique_text[300:],
    ]
    result_df = remove_repeated_substrings(
        make_multi_file_table(spark, enumerate(texts))
    )
    assert collect_spans_and_kept_bytes(result_df) == brute_force_remove_repeats(
        texts, 100
    )


@pytest.mark.parametrize("shard_bytes", [1000, 2**20])
def test_removes_shared_passage_and_duplicates_across_many_rows(
    spark, without_broadcasts, shard_bytes
):
    passage, base_text = prose(1, 12), prose(2, 30)
    texts = [
        (
            f"{prose(i, 4)} {passage} {prose(-i - 500, 4)}",
            base_text,
            replace_random_words(base_text, i, 2),
        )[i % 3]
        for i in range(120)
    ]
    result_df = remove_repeated_substrings(
        make_multi_file_table(spark, enumerate(texts)),
        min_length=24,
        shard_bytes=shard_bytes,
    )
    assert collect_spans_and_kept_bytes(result_df) == brute_force_remove_repeats(
        texts, 24
    )


def test_groups_list_all_occurrences(spark):
    short_repeat = prose(1, 20)
    long_repeat = prose(1, 20) + prose(2, 5)
    texts = [
        f"1{long_repeat}1",
        f"22{short_repeat}2",
        f"333{long_repeat}3",
        short_repeat,
    ]
    groups = defaultdict(list)
    for row in maximal_repeats(
        make_multi_file_table(spark, enumerate(texts)), min_length=40
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    assert {
        length: sorted(occurrences) for (_, length), occurrences in groups.items()
    } == {
        len(short_repeat): [(0, 1), (1, 2), (2, 3), (3, 0)],
        len(long_repeat): [(0, 1), (2, 3)],
    }


def collect_repeat_groups(spark, texts, **options):
    groups = defaultdict(list)
    for row in maximal_repeats(
        make_multi_file_table(spark, enumerate(texts)), **options
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    return sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    )


def test_repeat_spanning_many_buckets_forms_one_group(spark):
    long_text = prose(1, 4000)[:20_000]
    result = collect_repeat_groups(
        spark, [f"1{long_text}1", f"22{long_text}2", f"333{long_text[5000:12_000]}3"]
    )
    assert len(result) == 2
    assert result == [
        (7000, [(0, 5001), (1, 5002), (2, 3)]),
        (20_000, [(0, 1), (1, 2)]),
    ]


def test_groups_from_split_buckets_match_brute_force(spark, without_broadcasts):
    passage, base_text = prose(1, 6), prose(2, 14)
    texts = [
        (f"{i % 2}{passage}{i}", base_text, replace_random_words(base_text, i, 1))[
            i % 3
        ]
        for i in range(60)
    ] + ["ab" * 30, ""]
    substring_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 12, len(text) + 1):
                context = text[start - 1] if start else doc_id, text[
                    end : end + 1
                ] or doc_id
                substring_index[text[start:end]].append(((doc_id, start), *context))
    expected = []
    for substring, occurrences in substring_index.items():
        starts, left_contexts, right_contexts = zip(*occurrences)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), sorted(starts)))
    assert collect_repeat_groups(
        spark, texts, min_length=12, shard_bytes=600
    ) == sorted(expected)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text_a, text_b = prose(1, 30), prose(2, 30)
    rows = [
        (None, text_a, 1, "x"),
        (5, text_a, 2, "x"),
        (7, text_b, 3, None),
        (7, text_b, 3, None),
    ]
    result = remove_repeated_substrings(
        make_multi_file_table(
            spark, rows, "doc_id long, text string, key int, spans string"
        )
    ).collect()
    retained_texts = Counter((row.doc_id, row.kept_bytes.decode()) for row in result)
    assert retained_texts == Counter([(None, ""), (5, text_a), (7, text_b), (7, "")])


def test_sample_matches_brute_force(spark, sample_folder):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force_remove_repeats(texts, 100)
        )
    ]
    result = queries.repeated_bytes(spark, sample_folder).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in result] == expected


def test_empty_table(spark):
    assert remove_repeated_substrings(make_multi_file_table(spark, [])).count() == 0
