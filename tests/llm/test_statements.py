from collections import Counter

import duckdb
import pytest

from basketlake.llm import queries, statements
from tests.llm.corpora import collect_row_counts


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, statements.EXACT_DEDUP_SQL),
        (queries.near_copies, statements.NEAR_DEDUP_SQL),
    ],
    ids=["exact_copies", "near_copies"],
)
def test_corpus_query_matches_reference_sql(spark, sample_folder, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(sql)
    result_df = query(spark, sample_folder)
    assert result_df.columns == expected.columns
    assert collect_row_counts(result_df) == Counter(expected.fetchall())
