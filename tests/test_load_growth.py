"""Test that large-load optimizations avoid unnecessary shuffling and match the unoptimized results."""

import pytest
from pyspark.sql import functions as F
from basketlake.operators import baskets, blocks
from basketlake.plans.lake import Lake
from basketlake.plans.load import Load, land_sales
from basketlake.storage.bronze import Landing
from tests.building import make_purchases, source, table, version
from tests.comparing import assert_rows_equal
from tests.shuffles import (
    measure_shuffle_bytes,
    get_shuffle_schemas,
    get_write_shuffle_schemas,
)


@pytest.mark.parametrize(("every", "shuffles"), [(2, 0), (1000, 1)])
def test_only_sparse_increments_are_shuffled_before_bronze_write(
    spark, tmp_path, configured, every, shuffles
):
    configured({"spark.sql.files.openCostInBytes": "1g"})
    num_files = spark.sparkContext.defaultParallelism
    lines_df = spark.range(0, 30_000 * num_files, 1, num_files).selectExpr(
        "string(id div 5) nu_factura", "id nu_item_factura"
    )
    schema = table(spark, "ventas", []).schema
    lines_df.write.parquet(str(tmp_path / "export"))
    increment_df = (
        spark.read.schema(schema)
        .parquet(str(tmp_path / "export"))
        .filter(f"nu_item_factura % {every} = 0")
    )
    lake = Lake(spark, tmp_path / "lake")
    landing = Landing.new()
    assert (
        len(
            get_write_shuffle_schemas(
                "bronze", lambda: land_sales(lake, increment_df, landing, "incremental")
            )
        )
        == shuffles
    )
    checksum_exprs = F.count("*"), F.bit_xor(F.xxhash64(*schema.names))
    assert_rows_equal(
        lake.bronze.read_run("ventas", landing).agg(*checksum_exprs),
        increment_df.agg(*checksum_exprs),
    )


def test_block_shuffle_bytes_per_row_do_not_grow_as_rows_and_partitions_scale(
    spark, monkeypatch, configured
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    monkeypatch.setattr(blocks, "BUFFER_BYTES", 60_000)

    def measure_bytes_per_row(num_partitions):
        df = spark.range(0, 300 * num_partitions, 1, 1).selectExpr(
            f"int(id % {num_partitions}) AS part", "id % 7 AS item"
        )
        return measure_shuffle_bytes(
            blocks.repartition_in_blocks(df, num_partitions, "part").coalesce(4)
        ) / (300 * num_partitions)

    assert 0 < measure_bytes_per_row(192) <= 1.1 * measure_bytes_per_row(64)


@pytest.mark.parametrize("by", [[], ["customer_id"]])
def test_pair_counts_use_integer_encoding_for_many_stored_invoices(
    spark, monkeypatch, by
):
    monkeypatch.setattr(baskets, "MIN_INVOICES_TO_NUMBER", 5, raising=False)
    monkeypatch.setattr(baskets, "MAX_SHORT_BASKET", 4)
    lines_df = make_purchases(
        spark,
        [
            ("C1", "ABC"),
            ("C1", "BAA"),
            ("C2", "FEDCBA"),
            ("C2", ["", "a", "Ñ", None, "A"]),
            ("C2", [None]),
        ],
    )
    pair_counts_df = baskets.Baskets(lines_df, by, stored=True).together()
    assert not any(
        {"product_a", "product_b"} <= set(columns)
        for columns in get_shuffle_schemas(pair_counts_df)
    )
    assert_rows_equal(pair_counts_df, baskets.Baskets(lines_df, by).together())


def test_customers_are_shuffled_to_fact_partitions_by_partition_id_only(
    spark, tmp_path
):
    extract = source(
        spark,
        [
            version("F1", 1, "A"),
            version("F2", 1, "B", day=None),
            version("F3", 1, "B", None),
        ],
    )
    load = Load(Lake(spark, tmp_path), extract)
    staged_tables = {}
    shuffles = get_write_shuffle_schemas(
        "silver/fact_sales",
        lambda: staged_tables.update(load.stage_silver(extract.sales)),
    )
    customer_shuffles = [
        columns
        for columns in shuffles
        if "cd_solicitante" in columns and "nu_factura" not in columns
    ]
    assert customer_shuffles and not any(
        "month" in str(columns) for columns in customer_shuffles
    )
    cities_df = staged_tables["fact_sales"].select(
        "nu_factura", "client_ds_ciudad", "recipient_ds_ciudad"
    )
    assert_rows_equal(
        cities_df,
        [("F1", "Tacna", "Piura"), ("F2", "Tacna", "Piura"), ("F3", None, "Piura")],
    )


def test_block_shuffle_uses_under_two_bytes_per_sequential_timestamp(spark):
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "int(id % 2) AS part",
        "timestamp_seconds(1780000000 + 5 * id + pmod(hash(id), 2)) AS posted",
    )
    assert (
        0
        < measure_shuffle_bytes(blocks.repartition_in_blocks(df, 2, "part"))
        < 2 * 40_000
    )


def test_block_shuffle_preserves_numeric_and_timestamp_boundary_values(spark):
    df = spark.range(60).selectExpr(
        "int(id % 2) AS part",
        f"get(array({2**63 - 1}L, {-(2**63)}L, 0L), int(id % 5)) AS item",
        "get(array(127Y, -128Y), int(id % 3)) AS tiny",
        f"get(array({'9' * 15}.999, -{'9' * 15}.999), int(id % 3)) AS amount",
        f"get(array({'9' * 35}.999, -{'9' * 35}.999), int(id % 3)) AS wide",
        "get(array(TIMESTAMP_NTZ '9999-12-31 23:59:59.999999', TIMESTAMP_NTZ '0001-01-01'), int(id % 3)) AS posted",
        "bigint(NULL) AS no_item",
        "CAST(NULL AS timestamp_ntz) AS no_time",
    )
    string_exprs = [f"string({name}) AS {name}" for name in df.columns]
    assert_rows_equal(
        blocks.repartition_in_blocks(df, 2, "part").selectExpr(*string_exprs),
        df.selectExpr(*string_exprs),
    )
