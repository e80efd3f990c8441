"""Compare queries with their reference SQL concurrently, since one small query leaves most cores idle."""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from basketlake.queries.catalogue import QUERIES
from basketlake.queries.sql import load_statement
from basketlake.storage.scratch import scratch_scope
from tests.awkward_tables import make_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.sessions import get_sample_data_path, start_session

# Dataset name -> function that takes an empty writable folder and returns the path to the tables.
TABLES = {
    "awkward": lambda folder: write_tables(folder, make_edge_case_tables()),
    "empty": lambda folder: write_tables(
        folder, {name: [] for name in make_edge_case_tables()}
    ),
    "sample": lambda _: get_sample_data_path("sf0.01"),
}


def _assert_no_cross_joins(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan


def compare_with_sql(
    query_names: list[str], dataset: str, temp_folder: Path
) -> dict[str, str | None]:
    """Map each query to its failure traceback, or None if it matches its SQL and no step plans a cross join."""
    spark = start_session()
    folder = TABLES[dataset](temp_folder)
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        _assert_no_cross_joins(writer._df)
        original_write(writer, *args, **kwargs)

    def check_query(name: str) -> str | None:
        try:
            with scratch_scope():
                result_df = QUERIES[name](spark, folder)
                _assert_no_cross_joins(result_df)
                assert_matches_sql(result_df, load_statement(name), folder)
        except Exception:
            return traceback.format_exc()
        return None

    with patch.object(DataFrameWriter, "parquet", check_and_write), ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        return dict(zip(query_names, pool.map(check_query, query_names), strict=True))
