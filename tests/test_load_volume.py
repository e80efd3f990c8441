"""Test that large loads limit shuffle volume, sort lines once, and publish the same rows as small loads."""

import pytest
from pyspark.sql import functions as F

from basketlake.operators import blocks, consolidation, frames, recommend
from basketlake.operators.recommend import RuleIndex, holdings, stored_holdings
from basketlake.operators.summaries import build_customer_profiles
from basketlake.plans.lake import Lake
from basketlake.plans.load import Load, Mode, run_load
from tests.building import make_purchases, source
from tests.comparing import assert_rows_equal
from tests.shuffles import (
    get_executed_plan_nodes,
    measure_shuffle_bytes,
    get_shuffle_schemas,
    get_write_shuffle_schemas,
)
from tests.test_shuffle_volume import TYPICAL_LINES, REVENUE, EDGE_CASE_LINES


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(consolidation, "ROWS_PER_PART", 60)
    monkeypatch.setattr(frames, "MAX_GROUP_ROWS", 40)


@pytest.mark.parametrize("count", [0, 300])
def test_block_shuffle_preserves_values_and_routes_rows_to_target_partition(
    spark, monkeypatch, configured, count
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    monkeypatch.setattr(blocks, "BUFFER_BYTES", 5000)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 7)
    # The invalid UTF-8 string is synthetic test data.
    df = spark.range(count).selectExpr(
        "get(array('', ' Ñ ', string(X'FF00'), repeat('x', 900)), int(id % 5)) AS text",
        "int(id % 3 * 2) AS part",
        "get(array(double('nan'), double('-inf'), double('-0.0'), 0d, 0.1d), int(id % 7)) AS number",
        "CAST(nullif(id % 4, 0) - 2 AS decimal(1,0)) * 9999999999999.99 AS amount",
        "get(array(DATE '0001-01-01', DATE '1582-10-10', DATE '9999-12-31'), int(id % 4)) AS day",
        "get(array(TIMESTAMP_NTZ '2026-03-08 02:30:00.000001', TIMESTAMP_NTZ '0001-01-01'), int(id % 4)) AS posted",
        "timestamp_micros(id % 100) AS seen",
        "string(NULL) AS nothing",
    )
    repartitioned_df = blocks.repartition_in_blocks(df, 5, "part")
    hex_exprs = [f"hex(string({name})) AS {name}" for name in df.columns]
    assert repartitioned_df.dtypes == df.dtypes
    assert_rows_equal(
        repartitioned_df.selectExpr(*hex_exprs, "spark_partition_id() AS task"),
        df.selectExpr(*hex_exprs, "part AS task"),
    )
    assert (
        len(get_shuffle_schemas(repartitioned_df.groupBy("text", "part").count())) == 1
    )


def test_block_shuffle_preserves_duplicate_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 5)
    df = spark.range(40).selectExpr("int(id % 2) AS part", "'same' AS text")
    assert_rows_equal(
        blocks.repartition_in_blocks(df, 2, "part"), [(0, "same"), (1, "same")] * 20
    )


def test_block_shuffle_uses_less_than_half_the_bytes_of_row_shuffle(spark):
    code_exprs = (f"string(pmod(hash(id, {i}), 50)) AS code_{i}" for i in range(6))
    df = spark.range(40_000).selectExpr("int(id % 4) AS part", *code_exprs)
    block_shuffled_df = blocks.repartition_in_blocks(df, 4, "part")
    row_shuffled_df = df.repartitionById(4, "part")
    assert (
        0
        < 2 * measure_shuffle_bytes(block_shuffled_df)
        < measure_shuffle_bytes(row_shuffled_df)
    )


@pytest.mark.parametrize("rows_per_part", [60, consolidation.ROWS_PER_PART])
def test_fact_write_sorts_lines_once(spark, tmp_path, monkeypatch, rows_per_part):
    monkeypatch.setattr(consolidation, "ROWS_PER_PART", rows_per_part)
    extract = source(spark, TYPICAL_LINES)
    Load(Lake(spark, tmp_path), extract).stage_silver(extract.sales)
    plan_nodes, block_sort_prefix = (
        get_executed_plan_nodes(spark),
        f"Sort [{consolidation.PARTITION_COLUMN}#",
    )
    (line_sort,) = (
        node
        for node in plan_nodes
        if node.startswith("Sort [") and not node.startswith(block_sort_prefix)
    )
    assert "WriteFiles" in plan_nodes and "nu_factura" in line_sort


def test_multi_partition_load_uses_block_shuffle_and_publishes_same_rows(
    spark, tmp_path, request
):
    lake = Lake(spark, tmp_path)
    extract = source(spark, TYPICAL_LINES + EDGE_CASE_LINES)
    baseline_checks = run_load(lake, extract).checks
    baseline_snapshot = lake.snapshots()
    request.getfixturevalue("small_parts")
    rebuild = Load(lake, extract, mode=Mode.REBUILD)
    block_shuffles = [
        set(columns)
        for columns in get_write_shuffle_schemas("", rebuild.run)
        if "binary" in columns.values()
    ]
    for expected_columns in (
        {REVENUE},
        {"client_ds_ciudad"},
        {"date", "revenue"},
        {"page", "product_id"},
    ):
        assert (
            len([columns for columns in block_shuffles if expected_columns <= columns])
            == 1
        )
    assert rebuild.record.checks == baseline_checks
    for name in baseline_snapshot.table_names():
        assert_rows_equal(
            lake.snapshots().read(name).drop("generated_at"),
            baseline_snapshot.read(name).drop("generated_at"),
        )


def test_gold_computes_customer_holdings_once(spark, tmp_path):
    shuffles = get_write_shuffle_schemas(
        "", lambda: run_load(Lake(spark, tmp_path), source(spark, TYPICAL_LINES))
    )
    holdings_shuffles = [
        columns for columns in shuffles if {"customer_id", "product_id"} <= set(columns)
    ]
    assert [
        sorted(columns) for columns in holdings_shuffles if "date" not in columns
    ] == [
        [consolidation.PARTITION_COLUMN, "customer_id", "product_id"],
        ["customer_id", "product_id"],
    ]


def test_profiles_from_stored_holdings_match_with_skewed_customers_and_null_products(
    spark, small_parts
):
    lines_df = spark.range(400).selectExpr(
        "DATE '2026-05-01' + int(id % 7) AS date",
        "string(if(id < 200, 0, nullif(id % 11, 10))) AS customer_id",
        "if(id % 11 = 3, NULL, string(nullif(id % 6, 5))) AS product_id",
        "string(id div 25) AS invoice_id",
        "id AS quantity",
        "nullif(id % 5, 0) AS revenue",
    )
    holdings_df = stored_holdings(lines_df)
    assert_rows_equal(holdings_df, holdings(lines_df))
    assert_rows_equal(
        build_customer_profiles(lines_df, holdings_df),
        build_customer_profiles(lines_df),
    )


def test_recommendation_partition_count_scales_with_stored_holdings(
    spark, monkeypatch, configured
):
    configured({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(recommend, "HOLDINGS_PER_TASK", 2)
    lines_df = make_purchases(
        spark, [*[("usual", "ABC")] * 3, *[(None, "D")] * 3, ("new", "AB")]
    )
    rule_index = RuleIndex.mine(lines_df)
    holdings_df = stored_holdings(lines_df)
    recommendations_df = rule_index.recommend(holdings_df, 10, stored=True)
    assert recommendations_df.rdd.getNumPartitions() == 3
    assert_rows_equal(recommendations_df, rule_index.recommend(holdings(lines_df), 10))
