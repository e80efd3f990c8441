"""Test the physical plans and hot-key distribution that keep jobs parallel on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from basketlake.operators.frames import number_rows
from basketlake.operators.tiles import tiled_join
from basketlake.queries.recommendations import customer_recommendations
from basketlake.session import create_small_dataframe
from basketlake.sources.deliveries import filter_valid_records, parse_records
from basketlake.sources.tables import Tables
from tests.comparing import assert_rows_equal, get_physical_plan


@pytest.fixture
def tables(spark, awkward_folder):
    return Tables(spark, awkward_folder)


@pytest.fixture
def many_partitions(configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_consolidation_prunes_columns_and_deduplicates_before_single_shuffle(tables):
    plan = get_physical_plan(tables.sale_lines().select("invoice_id", "product_id"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "cd_centro" not in plan and "cd_solicitante" not in plan


def test_recommendations_do_not_shuffle_after_joining_rules_to_holdings(
    spark, awkward_folder
):
    plan = get_physical_plan(customer_recommendations(spark, awkward_folder))
    post_join_plan, *_ = plan.partition("BroadcastHashJoin [product_id")
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_filtering_parsed_records_does_not_repeat_parsing(tables):
    parsed_df = parse_records(tables["ventas_json"])
    filtered_df = filter_valid_records(parsed_df).filter(
        "ts_movimiento IS NOT NULL AND ct_facturada_signo > 0"
    )
    for parse_func in ("from_json", "regexp_extract"):
        assert (
            0
            < get_physical_plan(filtered_df).count(parse_func)
            == get_physical_plan(parsed_df).count(parse_func)
        )


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, many_partitions):
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS key", "id")
    joined_df = tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
    stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum(F.col("id") * F.col("other")))
        .collect()
    )
    _, row_counts, checksums = zip(*stats, strict=True)
    assert sum(row_counts) == 1000**2 + 2000
    assert sum(checksums) == sum(range(1000)) ** 2 + sum(
        i**2 for i in range(1000, 3000)
    )
    assert max(row_counts) < sum(row_counts) / 4


def test_row_numbers_are_consecutive_across_partitions_of_large_group(
    spark, many_partitions
):
    group_sizes = {"large": 500, "": 3, None: 200, "single": 1}
    expected = [
        (group, -rank, rank)
        for group, size in group_sizes.items()
        for rank in range(1, size + 1)
    ]
    df = create_small_dataframe(
        spark, [row[:2] for row in expected], "team string, value int"
    )
    assert_rows_equal(number_rows(df, ["team"], [F.desc("value")], "place"), expected)
