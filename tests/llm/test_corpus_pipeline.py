from collections import Counter

import corpus_pipeline
from basketlake.llm.staging import store
from tests.llm.corpora import (
    collect_row_counts,
    replace_random_words,
    prose,
    make_multi_file_table,
)

SCHEMA = "doc_id long, text string, lang string, source string, key string, rejected int, position int"


def test_stages_filter_expected_rows_and_preserve_columns(spark):
    def make_row(doc_id, text, lang="north", source="hot"):
        return doc_id, text, lang, source, "mine", None, 3

    valid_rows = [
        make_row(i, prose(i, 120), source="hot" if i % 4 else "rare")
        for i in range(10, 50)
    ]
    valid_rows += [
        make_row(None, prose(60, 120), None, None),
        make_row(61, prose(61, 40_000)),
    ]
    invalid_rows = [
        make_row(1, None),
        make_row(2, ""),
        make_row(3, "12 34"),
        make_row(4, "quick jumping zebra " * 60, None),
    ]
    exact_duplicates = [make_row(5, valid_rows[0][1]), valid_rows[1]]
    near_duplicates = [make_row(70, replace_random_words(valid_rows[2][1], 1, 1))]
    docs = make_multi_file_table(
        spark, valid_rows + invalid_rows + exact_duplicates + near_duplicates, SCHEMA
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = store(stage(spark, docs, ""))

    assert collect_row_counts(results["language_id"]) == Counter(
        valid_rows + exact_duplicates + near_duplicates
    )
    assert collect_row_counts(results["exact_dedup"]) == Counter(
        valid_rows + near_duplicates
    )
    assert collect_row_counts(results["near_dedup"]) == Counter(valid_rows)
    mixed_counts = collect_row_counts(results["mixing"])
    assert mixed_counts < Counter(valid_rows) and {
        dropped_row[3] for dropped_row in Counter(valid_rows) - mixed_counts
    } == {"hot"}
    assert set(collect_row_counts(results["packing"], "doc_id")) == {
        row[:1] for row in mixed_counts
    }


def test_empty_corpus(spark, tmp_path):
    make_multi_file_table(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
