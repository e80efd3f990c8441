from collections import Counter

import pytest

from basketlake.llm import queries
from basketlake.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    collect_row_counts,
    prose,
    read_sample_rows,
    make_multi_file_table,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model in which the language ``both`` uses two scripts, so a single centroid cannot represent it."""
    script_labels = [("north", "north"), ("south", "both"), ("east", "both")]
    rows = [
        (i, prose(i, 100 + i % 30, script_labels[i % 3][0]), script_labels[i % 3][1])
        for i in range(120)
    ]
    rows += [
        (None, None, "north"),
        (200, "12 34", "digits"),
        (201, prose(201), None),
        rows[0],
    ]
    return fit_language_model(
        make_multi_file_table(spark, rows, SCHEMA), sample_per_language=50
    )


def collect_predictions(spark, model, texts):
    predictions = (
        identify_languages(make_multi_file_table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.rejected) for row in predictions], [
        row.score for row in predictions
    ]


def test_every_script_of_a_language_is_near_a_centroid(spark, model):
    predictions, scores = collect_predictions(
        spark, model, [prose(900, 110, script) for script in ("north", "south", "east")]
    )
    assert model.languages == ["both", "north"]
    assert predictions == [("north", False), ("both", False), ("both", False)]
    assert all(0.85 < score <= 1 for score in scores)


def test_rejects_unknown_language_but_accepts_short_text(spark, model):
    unknown_language_text = (
        "The quick brown fox jumps over the lazy dog while judges watch. " * 15
    )
    predictions, _ = collect_predictions(
        spark, model, [unknown_language_text, "Thoven."]
    )
    assert predictions[0][1] and predictions[0][0] in model.languages
    assert predictions[1] == ("north", False)


def test_handles_texts_without_letters_and_long_texts(spark, model):
    long_text = prose(1, 500, "south") + prose(2, 100_000, "north")
    predictions, scores = collect_predictions(
        spark, model, [None, "", " 12 — 😀!", long_text]
    )
    assert predictions == [("und", True)] * 3 + [("north", False)]
    assert scores[:3] == [0, 0, 0]


def test_drop_rejected_preserves_duplicate_rows_and_colliding_columns(spark, model):
    rows = [
        (None, prose(5), "mine", 1),
        (None, prose(5), "mine", 1),
        (2, "?", "mine", 2),
    ]
    docs = make_multi_file_table(
        spark, rows, "doc_id long, text string, rejected string, score int"
    )
    assert collect_row_counts(drop_rejected(docs, model)) == Counter(rows[:2])


def test_breaks_ties_by_language_sort_order(spark):
    model = fit_language_model(
        make_multi_file_table(
            spark, [(1, "same words", "b"), (2, "same words", "a")], SCHEMA
        )
    )
    assert collect_predictions(spark, model, ["same words"])[0] == [("a", False)]


def test_empty_table(spark):
    empty_df = make_multi_file_table(spark, [], SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert collect_predictions(spark, model, ["words", None])[0] == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_accuracy(spark, sample_folder):
    true_languages = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    clean_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_folder, "labels")
        if row["quality"] == 1
    }
    predictions = queries.document_languages(spark, sample_folder).collect()
    is_correct = [
        row.lang_pred == true_languages[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert (
        len(predictions) == len(true_languages)
        and sum(is_correct) >= 0.98 * len(is_correct) > 0
    )
    rejected_ids = {row.doc_id for row in predictions if row.rejected}
    assert rejected_ids and not rejected_ids & clean_ids
