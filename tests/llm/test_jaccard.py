import random
from collections import Counter
from itertools import combinations

import pytest

from basketlake.llm import jaccard
from basketlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.llm.corpora import (
    collect_row_counts,
    replace_random_words,
    prose,
    label_connected_components,
    make_multi_file_table,
)


def brute_force_clusters(texts, threshold_percent=80, n=5):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return Counter(
        (i, len(shingle_sets[i]), min_id, i == min_id)
        for i, min_id in label_connected_components(range(len(texts)), edges).items()
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_handles_threshold_boundaries_transitive_matches_and_edge_case_texts(spark):
    long_text = prose(3, 120_000)
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(200, 304),
        make_numbered_words(200, 283),
    ]
    texts += [
        make_numbered_words(400 + 10 * step, 504 + 10 * step) for step in range(8)
    ]
    texts += [
        None,
        "",
        " \t",
        " \t",
        "Two words",
        "two\x0bWORDS\n",
        "two words words",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "ha " * 50,
        "ha " * 5,
        "ha " * 4,
        long_text,
        replace_random_words(long_text, 1, 1000),
        replace_random_words(long_text, 2, 9000),
    ]
    assert collect_row_counts(
        cluster_near_duplicates(make_multi_file_table(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize(("percent", "orders"), [(80, 3), (60, 1)])
def test_dense_random_sets_match_brute_force(
    spark, without_broadcasts, percent, orders
):
    rng = random.Random(percent)
    vocabulary = make_numbered_words(0, 16 if percent == 80 else 26).split()
    texts = [" ".join(rng.sample(vocabulary, rng.randint(5, 11))) for _ in range(260)]
    expected = brute_force_clusters(texts, percent, n=1)
    assert 20 < sum(kept for *_, kept in expected) < 240
    config = SimilarityConfig(percent / 100, words=1, orders=orders)
    assert (
        collect_row_counts(
            cluster_near_duplicates(
                make_multi_file_table(spark, enumerate(texts)), config
            )
        )
        == expected
    )


def test_pairs_and_identical_sets_cover_all_matches_after_repartition(spark):
    rng = random.Random(1)
    word_sets = [set(rng.sample(range(14), rng.randint(7, 11))) for _ in range(100)]
    word_sets += word_sets[:10]
    docs = make_multi_file_table(
        spark, enumerate(" ".join(map(str, words)) for words in word_sets)
    ).repartition(2, "doc_id")
    pairs_df, duplicates_df = find_near_duplicate_pairs(docs, SimilarityConfig(words=1))
    similarity_by_pair = {row[:2]: row.similarity for row in pairs_df.collect()}
    canonical_ids = dict(duplicates_df.collect())
    assert len(similarity_by_pair) > 50 and len(canonical_ids) >= 10
    for (i, a), (j, b) in combinations(enumerate(word_sets), 2):
        left_id, right_id = sorted((canonical_ids.get(i, i), canonical_ids.get(j, j)))
        similarity = len(a & b) / len(a | b)
        assert (
            1.0 if left_id == right_id else similarity_by_pair.get((left_id, right_id))
        ) == (similarity if similarity >= 0.8 else None)


def test_clusters_skewed_groups_with_linear_number_of_candidate_pairs(
    spark, monkeypatch
):
    base_text = prose(1, 150)
    passage = prose(2, 100)
    candidate_counts = []
    texts = [
        (
            replace_random_words(base_text, i, 1),
            prose(3),
            f"{passage} {prose(i, i % 60)}",
        )[i % 3]
        for i in range(600)
    ]
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    assert collect_row_counts(
        cluster_near_duplicates(make_multi_file_table(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)
    assert sum(candidate_counts) < 5 * len(texts)


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text_a, text_b = prose(1, 100), prose(2, 100)
    rows = [(None, text_a, 1, "a"), (9, replace_random_words(text_a, 1, 1), 2, "b")]
    rows += [(4, text_b, 3, None), (4, text_b, 3, None), (4, None, 4, "")]
    docs = make_multi_file_table(
        spark, rows, "doc_id long, text string, key int, component_id string"
    )
    result = collect_row_counts(
        cluster_near_duplicates(docs), "doc_id", "component_id", "kept"
    )
    assert result == Counter(
        [(None, 9, False), (9, 9, True), (4, 4, True), (4, 4, False), (4, 4, True)]
    )
    assert collect_row_counts(drop_near_duplicates(docs)) == Counter(
        [rows[1], rows[2], rows[4]]
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_multi_file_table(spark, [])).count() == 0
