from collections import Counter

import numpy as np
import pytest

from basketlake.llm import embedding_dedup, queries, vector_cells
from basketlake.llm.embedding_dedup import (
    GraphIndex,
    RecallError,
    find_near_duplicate_vectors,
)
from basketlake.llm.proximity_graph import robust_prune
from basketlake.llm.vectors import normalise_rows
from tests.llm.corpora import (
    collect_row_counts,
    read_sample_rows,
    label_connected_components,
    make_multi_file_table,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(group_sizes, dimensions=32, noise=0.022):
    rng = np.random.default_rng(5)
    centres = np.repeat(
        normalise_rows(rng.normal(size=(len(group_sizes), dimensions))),
        group_sizes,
        axis=0,
    )
    return rng.permutation(centres + noise * rng.normal(size=centres.shape))


def true_links(vectors):
    normalised = normalise_rows(vectors)
    return (normalised @ normalised.T >= 0.98) & ~np.eye(len(normalised), dtype=bool)


def search(spark, vectors, index):
    df = make_multi_file_table(
        spark, [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)], SCHEMA
    )
    return find_near_duplicate_vectors(df, index=index).orderBy("vec_id").collect()


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0, 0.1, 0.2, -0.3])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = [
        robust_prune(vectors, np.zeros(4, int), np.arange(4), 3, 4, alpha)[1].tolist()
        for alpha in (1.2, 2.5)
    ]
    assert neighbours == [[1, 3], [1, 2, 3]]


def test_recall_with_nested_cells_and_cluster_larger_than_shard(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(vector_cells, "MAX_CENTROIDS", 10)
    vectors = make_clustered_vectors([600] + [12] * 20 + [2] * 300 + [1] * 400)
    adjacency = true_links(vectors)
    result = search(spark, vectors, GraphIndex(shard_size=320))
    degrees = np.array([row.n_links for row in result])
    true_degrees = adjacency.sum(axis=1)
    assert (degrees <= true_degrees).all()
    for mask in (true_degrees == 1, true_degrees > 20):
        assert degrees[mask].sum() >= 0.95 * true_degrees[mask].sum()
    assert result[0].audit_recall == pytest.approx(
        degrees[::50].sum() / true_degrees[::50].sum()
    )
    components = label_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in result)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in result]) >= 0.98
    )


@pytest.fixture
def searched(monkeypatch):
    """Record the total row count across all shards for each search attempt."""
    row_counts = []
    original_search = embedding_dedup._search

    def search_spy(shards, *args):
        row_counts.append(shards.count())
        return original_search(shards, *args)

    monkeypatch.setattr(embedding_dedup, "_search", search_spy)
    return row_counts


def test_clusters_anisotropic_vectors(spark, searched):
    # Unrelated vectors have a cosine similarity of about 0.8.
    vectors = (
        make_clustered_vectors([2] * 1500, dimensions=64, noise=0.03)
        + 2 * np.eye(64)[0]
    )
    result = search(spark, vectors, GraphIndex(shard_size=400))
    assert sum(row.n_links for row in result) >= 0.95 * true_links(vectors).sum() > 2500
    assert sum(searched) < 3 * len(vectors)


def test_counts_links_in_large_dense_cluster_without_pairing_its_splits(
    spark, searched
):
    vectors = make_clustered_vectors([2000] + [1] * 200, noise=0.008)
    result = search(spark, vectors, GraphIndex(shard_size=100))
    assert [row.n_links for row in result] == true_links(vectors).sum(axis=1).tolist()
    assert sum(row.kept for row in result) == 201 and sum(searched) < 2 * len(vectors)


def test_failed_audit_raises_recall_error(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", 1)
    with pytest.raises(RecallError):
        search(
            spark,
            make_clustered_vectors([2] * 200),
            GraphIndex(degree=1, beam=1, overlap=1, audit_every=1),
        )


def test_retries_when_recall_is_within_error_margin_of_threshold(
    spark, searched, monkeypatch
):
    audit_results = iter([(0.92, 0.03), (0.99, 0.01)])
    monkeypatch.setattr(embedding_dedup, "_audit", lambda *_: next(audit_results))
    result = search(spark, make_clustered_vectors([2] * 10), GraphIndex())
    assert (len(searched), result[0].audit_recall) == (2, 0.99)


@pytest.fixture
def pairs_missed_at_first(monkeypatch):
    """Return a dense cluster of 200 vectors plus 50 pairs, and patch the first search to miss the pairs."""
    vectors = make_clustered_vectors([200] + [2] * 50, noise=0.008)
    keys_to_drop = [np.flatnonzero(true_links(vectors).sum(axis=1) == 1).tolist()]
    original_search = embedding_dedup._search

    def lossy_search(*args):
        result_df = original_search(*args)
        return (
            result_df.filter(~result_df.key.isin(keys_to_drop.pop()))
            if keys_to_drop
            else result_df
        )

    monkeypatch.setattr(embedding_dedup, "_search", lossy_search)
    return vectors


def test_dense_cluster_does_not_mask_missed_pairs(spark, pairs_missed_at_first):
    result = search(spark, pairs_missed_at_first, GraphIndex(audit_every=1))
    assert sum(row.n_links == 1 for row in result) == 100


def test_missed_pairs_raise_recall_error_after_last_attempt(
    spark, pairs_missed_at_first, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", 1)
    with pytest.raises(RecallError, match="0.667 by point"):
        search(spark, pairs_missed_at_first, GraphIndex(audit_every=1))


def test_handles_edge_case_vectors_labels_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    rows = [(100 + i, vector, 1, "x") for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None, "x"),
        (21, [1.0, 0.0], None, "x"),
        (22, [1.0, 0.0], 2, "x"),
    ]
    rows += [
        (23, [1.0, 0.0, 0.0], 1, "x"),
        (24, [0.97999, -((1 - 0.97999**2) ** 0.5)], 1, None),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (5, [1.0, 0.0], 1, "x"),
        (5, [1.0, 0.0], 1, "x"),
        (None, [1e300, 0.0], 1, "x"),
    ]
    rows += [(7, [0.98001, (1 - 0.98001**2) ** 0.5], 1, "x")]
    result_df = find_near_duplicate_vectors(
        make_multi_file_table(spark, rows, f"{SCHEMA}, key string"), within="label"
    )
    expected_linked = [
        (5, 3, 5, True),
        (5, 3, 5, False),
        (None, 3, 5, False),
        (7, 3, 5, False),
    ]
    assert collect_row_counts(result_df.drop("audit_recall")) == Counter(
        expected_singletons + expected_linked
    )


def test_sample_link_counts_match_brute_force(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "embeddings")
    labels = np.array([row["label"] for row in rows])
    adjacency = true_links(np.array([row["embedding"] for row in rows])) & (
        labels[:, None] == labels
    )
    expected = Counter(
        zip([row["vec_id"] for row in rows], adjacency.sum(axis=1).tolist())
    )
    assert (
        collect_row_counts(
            queries.near_vectors(spark, sample_folder), "vec_id", "n_links"
        )
        == expected
    )


def test_empty_table(spark):
    assert search(spark, [], GraphIndex()) == []
