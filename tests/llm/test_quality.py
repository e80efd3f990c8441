import zlib

import numpy as np
import pytest

from basketlake.llm import queries
from basketlake.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tests.llm.corpora import prose, read_sample_rows, make_multi_file_table, words

SCHEMA = "text string, quality int"


def make_corrupted_text(seed, n_words=60):
    """Generate synthetic low-quality text with uppercase words and excess punctuation."""
    return " ".join(f"{word.upper()}!!" for word in words(seed, n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(i), 1) for i in range(90)] + [
        (make_corrupted_text(i), 0) for i in range(100, 130)
    ]
    rows += [(None, 0), ("", 0), (prose(7), None), (prose(8), 5), rows[0]]
    return fit_quality_model(
        make_multi_file_table(spark, rows, SCHEMA), max_examples=60
    )


def scores(spark, model, texts):
    docs = make_multi_file_table(
        spark,
        [(i, text, "mine") for i, text in enumerate(texts)],
        "doc_id long, text string, score string",
    )
    return [row.score for row in score_quality(docs, model).orderBy("doc_id").collect()]


def test_log_count_ratios_favour_associated_class_and_ignore_unseen_features():
    counts = np.array([[9, 1, 0, 0], [1, 88, 0, 1]])
    negative_ratio, positive_ratio, unseen_ratio, singleton_ratio = log_count_ratios(
        counts
    )
    assert (
        negative_ratio < 0 < positive_ratio
        and unseen_ratio == 0
        and singleton_ratio > 0
    )
    assert log_count_ratios(counts, without=1)[3] == 0


def test_dual_coordinate_descent_minimises_hinge_objective():
    features = [
        np.array(indices) for indices in ([0], [0, 1], [1], [1], [0], [0, 1], [0])
    ]
    labels = [1, 1, 0, 0, 0, 0, 1]
    ratios = np.array([0.8, -0.6])
    examples = np.array(
        [[*(ratios * np.isin([0, 1], indices)), 1] for indices in features]
    )

    def objective(candidates):
        margins = candidates @ examples.T * (2 * np.array(labels) - 1)
        return (candidates**2).sum(axis=1) / 2 + 2 * (1 - margins).clip(0).sum(axis=1)

    weights, bias = dual_coordinate_descent(
        features, labels, [ratios, ratios], penalty=2
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-3, 3, 61)] * 3), axis=-1).reshape(-1, 3)
    assert objective(np.array([[*weights, bias]]))[0] <= 1.01 * objective(grid).min()


def test_scores_unseen_null_empty_and_long_texts(spark, model):
    long_text = prose(502, 100_000)
    (
        clean_score,
        duplicate_score,
        corrupted_score,
        null_score,
        empty_score,
        long_score,
        long_corrupted_score,
    ) = scores(
        spark,
        model,
        [
            prose(500),
            prose(500),
            make_corrupted_text(501),
            None,
            "",
            long_text,
            f"{long_text} {make_corrupted_text(503, 2000)}",
        ],
    )
    assert 1 >= clean_score == duplicate_score > 0.5 > corrupted_score >= 0
    assert 0 <= null_score == empty_score <= 1
    assert long_corrupted_score < long_score


def test_handles_single_class_and_empty_training_sets(spark):
    assert (
        scores(
            spark,
            fit_quality_model(make_multi_file_table(spark, [("a", 0)], SCHEMA)),
            ["b"],
        )[0]
        < 0.5
    )
    empty_model = fit_quality_model(make_multi_file_table(spark, [], SCHEMA))
    assert scores(spark, empty_model, ["b"]) == [0.5]
    assert scores(spark, empty_model, []) == []


def test_held_out_accuracy_in_both_classes(spark, sample_folder):
    predictions = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in read_sample_rows(sample_folder, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
