"""Test that optimized jobs minimize shuffles of wide rows and match the unoptimized results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from basketlake.errors import DataQualityError
from basketlake.models import lookalikes
from basketlake.operators import consolidation, frames, silver
from basketlake.operators.lines import get_current_lines
from basketlake.operators.recommend import RuleIndex, holdings
from basketlake.operators.recommend_reports import explain_recommendations
from basketlake.operators.summaries import sales_summary
from basketlake.plans import maintenance
from basketlake.plans.lake import Lake
from basketlake.plans.load import run_load
from basketlake.plans.running import CurrentLines
from basketlake.session import create_small_dataframe
from basketlake.storage import scratch
from basketlake.storage.store import Store
from tests.building import timestamp_at_hour, make_purchases, source, table, version
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.shuffles import get_shuffle_schemas, get_write_shuffle_schemas

REVENUE = "vr_venta_soles_sin_flete"
TYPICAL_LINES = [
    version(f"F{i}", item, "ABC"[item], f"C{i % 4 + 1}")
    for i in range(40)
    for item in range(3)
]
EDGE_CASE_LINES = [
    *[version("copied", 1, "A")] * 300,
    *(version("revised", 1, "AB"[posted % 2], posted=posted) for posted in range(24)),
    *(version("long", item * 5000, "B") for item in range(100)),
    version("moved", 1, "A"),
    version("moved", 1, "B", "C2", posted=2, day=date(2026, 6, 1)),
    version("undated", 1, "A"),
    version("undated", 1, None, None, posted=None, day=None),
    version(None, None, "A", cd_destinatario_mercancia=None),
    version(None, None, "C", posted=0, day=date(2026, 4, 1)),
]


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(consolidation, "ROWS_PER_PART", 60)
    monkeypatch.setattr(frames, "MAX_GROUP_ROWS", 20)


def test_load_shuffles_full_lines_once_before_enrichment(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    shuffles = get_write_shuffle_schemas(
        "silver/fact_sales", lambda: run_load(lake, source(spark, TYPICAL_LINES))
    )
    (line_columns,) = (columns for columns in shuffles if REVENUE in columns)
    assert not any(
        name.startswith(("client_", "recipient_", "product_")) for name in line_columns
    )
    assert lake.read("silver", "fact_sales").filter(
        "client_ds_ciudad = 'Tacna'"
    ).count() == len(TYPICAL_LINES)


@pytest.mark.parametrize("broadcast_bytes", [0, scratch.MAX_BROADCAST_BYTES])
def test_monthly_fact_matches_baseline_with_bounded_partitions(
    spark, small_parts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    extract = source(spark, TYPICAL_LINES + EDGE_CASE_LINES)
    holidays = create_small_dataframe(
        spark, [(date(2026, 5, 1), "May Day")], "date date, name string"
    )
    dimensions = {
        "dim_client": extract.masters["clientes"],
        "dim_recipient": extract.masters["destinatarios"],
        "dim_product": silver.build_product_dimension(
            extract.masters["productos"], extract.masters["jerarquia"]
        ),
        "dim_calendar": silver.build_calendar(
            silver.get_sales_years(extract.sales), holidays
        ),
    }
    fact_df = silver.build_sales_fact(
        consolidation.MonthlyLines(extract.sales), dimensions
    )
    assert not any(
        {REVENUE, "client_ds_ciudad"} <= set(columns)
        for columns in get_shuffle_schemas(fact_df)
    )
    assert_rows_equal(
        fact_df.drop("month"),
        silver.build_sales_fact(get_current_lines(extract.sales), dimensions),
    )
    partition_ids, months, sizes = zip(
        *fact_df.groupBy(F.spark_partition_id(), "month").count().collect(), strict=True
    )
    assert set(months) == {"2026-05", "2026-06", "undated"}
    assert (
        len(set(partition_ids)) == len(partition_ids)
        and max(sizes) <= consolidation.ROWS_PER_PART
    )


def test_load_shuffles_summary_input_once(spark, tmp_path):
    shuffles = get_write_shuffle_schemas(
        "gold/sales_summary",
        lambda: run_load(Lake(spark, tmp_path), source(spark, TYPICAL_LINES)),
    )
    assert (
        len(
            [
                columns
                for columns in shuffles
                if "date" in columns and "invoice_count" not in columns
            ]
        )
        == 1
    )


def test_summary_of_stored_lines_matches_baseline_for_skewed_and_null_dates(
    spark, small_parts
):
    lines = spark.range(400).selectExpr(
        "DATE '2026-05-01' + int(if(id < 200, 0, nullif(id % 7, 6))) AS date",
        "string(nullif(id % 3, 2)) AS customer_id",
        "string(nullif(id % 4, 3)) AS product_id",
        "string(id div 25) AS invoice_id",
        "id AS quantity",
        "nullif(id % 5, 0) AS revenue",
    )
    products = create_small_dataframe(
        spark,
        [("1", "Tools")],
        "cd_numero_material string, ds_jerarquia_nivel_1 string",
    )
    assert_rows_equal(
        sales_summary(lines, products, stored=True), sales_summary(lines, products)
    )


def test_batch_is_split_into_bounded_partitions_before_sorting(
    spark, tmp_path, small_parts, monkeypatch
):
    lines = CurrentLines(Store(spark, tmp_path))
    monkeypatch.setattr(lines, "upsert", lambda df, **_: df)
    *_, pre_shuffle_plan = get_physical_plan(
        lines.apply(table(spark, "ventas", TYPICAL_LINES))
    ).rpartition("Exchange")
    assert "Sort" not in pre_shuffle_plan
    batch = table(spark, "ventas", TYPICAL_LINES + EDGE_CASE_LINES)
    changed_df = lines.apply(batch)
    assert_rows_equal(changed_df.select(*batch.columns), get_current_lines(batch))
    assert (
        max(
            row_count
            for _, row_count in changed_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 60
    )


def test_write_parallelism_depends_on_batch_size_not_session_config(
    spark, tmp_path, small_parts, configured
):
    configured({"spark.sql.shuffle.partitions": "1"})
    written_df = CurrentLines(Store(spark, tmp_path)).apply(
        table(spark, "ventas", TYPICAL_LINES)
    )
    rows_per_file = [
        row_count
        for _, row_count in written_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == len(TYPICAL_LINES) and max(rows_per_file) <= 60


def test_compaction_colocates_lines_by_invoice(spark, tmp_path, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history = table(
        spark,
        "ventas_bronze",
        [row | {"_ingested_at": timestamp_at_hour(2)} for row in TYPICAL_LINES],
    )
    compacted_df = maintenance.compact(
        history, str(tmp_path / "copy"), keep_all_from=timestamp_at_hour(5)
    )
    assert_rows_equal(compacted_df, history)
    assert len(compacted_df.inputFiles()) > 1
    assert (
        compacted_df.select("nu_factura", F.input_file_name()).distinct().count() == 40
    )


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(119), lambda df: df.replace("C4", "C3")]
)
def test_compaction_detects_missing_or_changed_line_in_any_partition(
    spark, tmp_path, small_parts, monkeypatch, damage
):
    # Simulate corruption of the compacted copy.
    monkeypatch.setattr(
        maintenance, "write_parquet", lambda df, path: damage(df).write.parquet(path)
    )
    history = table(
        spark,
        "ventas_bronze",
        [row | {"_ingested_at": timestamp_at_hour(2)} for row in TYPICAL_LINES],
    )
    with pytest.raises(DataQualityError, match="other current lines"):
        maintenance.compact(
            history, str(tmp_path / "copy"), keep_all_from=timestamp_at_hour(5)
        )


def test_explanations_do_not_shuffle_joined_rules_and_holdings(spark):
    lines = make_purchases(
        spark, [*[("usual", "ABC")] * 3, *[(None, "D")] * 3, ("new", "AB")]
    )
    rule_index = RuleIndex.mine(lines)
    holdings_df = holdings(lines)
    result = explain_recommendations(
        rule_index.recommend(holdings_df, 10), rule_index, holdings_df
    )
    assert not any(
        {"customer_id", "score"} <= set(columns)
        for columns in get_shuffle_schemas(result)
    )
    assert_rows_equal(
        result.drop("confidence", "lift"),
        [("new", "C", 1, "A", 1, 0.5), ("new", "C", 1, "B", 2, 0.5)],
    )


def test_lookalikes_shuffle_product_sets_as_smallint_arrays(spark):
    holdings_df = holdings(
        make_purchases(
            spark, [("one", "ABCDE"), ("two", "ABCDEFGH"), ("other", "VWXYZ")]
        )
    )
    results = []
    shuffles = get_write_shuffle_schemas(
        "", lambda: results.append(lookalikes.find_similar_customers(holdings_df))
    )
    assert {columns["products"] for columns in shuffles if "products" in columns} == {
        "array<smallint>"
    }
    assert_rows_equal(
        *results, [("one", "two", 1, 5, 0.625), ("two", "one", 1, 5, 0.625)]
    )


def test_lookalikes_are_exact_when_product_count_exceeds_smallint_range(spark):
    df = spark.range(60_000).selectExpr(
        "string(id div 30000) AS customer_id", "string(id % 40000) AS product_id"
    )
    assert_rows_equal(
        lookalikes.find_similar_customers(df),
        [("0", "1", 1, 20_000, 0.5), ("1", "0", 1, 20_000, 0.5)],
    )
