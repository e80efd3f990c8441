from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlake.llm import exact_dedup
from basketlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    fold_case_and_space,
)
from tests.llm.corpora import collect_row_counts, make_multi_file_table

LONG_TEXT = "long " * 300_000


@pytest.fixture
def tiny_batches(configured):
    configured(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("colliding", [False, True])
def test_groups_duplicates_across_batches_and_partitions(
    spark, tiny_batches, monkeypatch, keep, choose, colliding
):
    if colliding:
        monkeypatch.setattr(
            exact_dedup, "_checksum", lambda content: F.length(content).cast("long") % 2
        )
    rows = [
        (i, "the same first bytes " * 5 + ("hot" if i % 2 else str(i % 22)))
        for i in range(150)
    ]
    ids_by_text = {
        text: [i for i, other_text in rows if other_text == text] for _, text in rows
    }
    expected = [
        (
            i,
            choose(ids_by_text[text]),
            len(ids_by_text[text]),
            i == choose(ids_by_text[text]),
        )
        for i, text in rows
    ]
    assert collect_row_counts(
        find_duplicates(make_multi_file_table(spark, rows), keep=keep)
    ) == Counter(expected)


def test_handles_nulls_duplicate_rows_and_long_texts(spark, tiny_batches):
    rows = [
        (1, None),
        (2, ""),
        (None, ""),
        (3, "a"),
        (3, "a"),
        (None, "b"),
        (4, LONG_TEXT),
        (5, LONG_TEXT),
        (6, LONG_TEXT + "!"),
    ]
    assert collect_row_counts(
        find_duplicates(make_multi_file_table(spark, rows))
    ) == Counter(
        [
            (1, 1, 3, True),
            (2, 1, 3, False),
            (None, 1, 3, False),
            (3, 3, 2, True),
            (3, 3, 2, False),
        ]
        + [(None, None, 1, True), (4, 4, 2, True), (5, 4, 2, False), (6, 6, 1, True)]
    )


def test_retained_rows_are_unchanged_despite_column_name_collisions(spark):
    rows = [
        (1, None, "x", 7, "r"),
        (2, "", "y", 8, "s"),
        (3, "Añ", None, 9, "t"),
        (4, "añ ", "z", None, "u"),
    ]
    docs = make_multi_file_table(
        spark, rows, "doc_id long, text string, kept string, content int, row string"
    )
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert collect_row_counts(drop_exact_duplicates(docs)) == Counter(
        [rows[0], rows[2], rows[3]]
    )
    assert collect_row_counts(
        drop_exact_duplicates(docs, normalise=fold_case_and_space, keep="largest")
    ) == Counter([rows[1], rows[3]])


def test_empty_table(spark):
    assert find_duplicates(make_multi_file_table(spark, [])).count() == 0
