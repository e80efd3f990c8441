"""End-to-end load tests against an on-disk lake."""

import json
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from basketlake.errors import MissingHolidaysError, EmptyBronzeError, NotPublishedError
from basketlake.functions.times import utc_now
from basketlake.plans import maintenance
from basketlake.plans.lake import Lake
from basketlake.plans.load import Load, Mode, next_landing, run_load
from basketlake.settings import Thresholds
from basketlake.storage.cursors import CursorTable
from tests.building import get_file_mtimes, timestamp_at_hour, source, table, version
from tests.comparing import assert_rows_equal
from tests.scanning import count_scanned_rows

INITIAL_SALES = [
    *(
        version(invoice, item, product)
        for invoice in ("F1", "F2")
        for item, product in enumerate("AB")
    ),
    version("F3", 0, "A", customer="C2", posted=2),
    version("F4", 0, "B", customer="C2", posted=None, amount=-10),
]
INCREMENTAL_SALES = [
    version("F2", 1, "C", posted=3),
    version("F5", 0, "C", customer="C3", posted=4),
]
PAIRS_AT_FIRST = [("A", "B", 2)]
PAIRS_LATER = [("A", "B", 1), ("A", "C", 1)]


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    return root, run_load(Lake(spark, root), source(spark, INITIAL_SALES))


@pytest.fixture
def lake(spark, first_load, tmp_path):
    """Return a copy of the lake after its initial load."""
    return Lake(spark, shutil.copytree(first_load[0], tmp_path / "lake"))


def assert_state(lake, expected_pairs, cursor):
    assert_rows_equal(
        lake.read("gold", "product_pairs").select(
            "product_a", "product_b", "invoices_together"
        ),
        expected_pairs,
    )
    assert lake.cursors.position("lake_main") == timestamp_at_hour(cursor)


def test_initial_load_publishes_fifteen_datasets(lake, first_load):
    _, record = first_load
    assert_state(lake, PAIRS_AT_FIRST, cursor=2)
    assert (record.outcome, record.rows_extracted, len(record.datasets)) == (
        "succeeded",
        6,
        15,
    )
    assert {
        f"{layer}/{name}": row_count
        for layer, name, row_count in lake.inventory().collect()
    } == record.datasets
    logged_run = lake.runs().first()
    assert (logged_run.datasets, logged_run.rejected_holiday_files) == (
        record.datasets,
        {"pe_2027": "not_json"},
    )
    assert_rows_equal(
        lake.read("gold", "recommendations").select(
            "customer_id", "recommended_product_id"
        ),
        [("C2", "B")],
    )
    fact_df = lake.read("silver", "fact_sales").select(
        "holiday_name", "client_ds_ciudad", "_extract_type"
    )
    assert_rows_equal(fact_df.distinct(), [("Día del Trabajo", "Tacna", "full")])


def test_incremental_load_corrects_history_without_modifying_existing_files(
    spark, lake
):
    mtimes_before = get_file_mtimes(Path(lake.root))
    record = run_load(lake, source(spark, INITIAL_SALES + INCREMENTAL_SALES))
    assert_state(lake, PAIRS_LATER, cursor=4)
    assert mtimes_before.items() <= get_file_mtimes(Path(lake.root)).items()
    ingested_df = lake.bronze.history("ventas").filter(f"run_id = '{record.run_id}'")
    assert_rows_equal(
        ingested_df.select("_extract_type", "_watermark_value"),
        [("incremental", "2026-08-01 02:00:00+00:00")] * 2,
    )
    assert lake.snapshots(version=1).read("gold/product_pairs").count() == 1


def test_load_without_new_sales_writes_no_data(spark, lake):
    mtimes_before = get_file_mtimes(Path(lake.root))
    record = run_load(lake, source(spark, INITIAL_SALES))
    assert (record.outcome, record.datasets) == ("no_changes", {})
    assert get_file_mtimes(Path(lake.root)) == mtimes_before


def test_overlap_captures_late_rows_at_cursor_timestamp(spark, lake):
    updated_source = source(
        spark, [*INITIAL_SALES, version("F3", 1, "C", customer="C2", posted=2)]
    )
    assert run_load(lake, updated_source).outcome == "no_changes"
    assert (
        run_load(lake, updated_source, overlap=timedelta(minutes=5)).rows_extracted == 2
    )
    assert_state(lake, [("A", "B", 2), ("A", "C", 1)], cursor=2)


@pytest.mark.parametrize(
    ("owner", "step", "visible"),
    [(Load, "stage_gold", PAIRS_AT_FIRST), (CursorTable, "advance", PAIRS_LATER)],
)
def test_failed_load_can_be_retried(spark, lake, monkeypatch, owner, step, visible):
    def inject_failure(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(owner, step, inject_failure)
        run_load(lake, source(spark, INITIAL_SALES + INCREMENTAL_SALES))
    assert_state(lake, visible, cursor=2)
    assert lake.read("silver", "fact_sales").count() == (
        6 if visible == PAIRS_AT_FIRST else 7
    )
    run_load(Lake(spark, lake.root), source(spark, INITIAL_SALES + INCREMENTAL_SALES))
    assert_state(lake, PAIRS_LATER, cursor=4)
    assert (
        lake.sales_history().count(),
        lake.read("silver", "fact_sales").count(),
    ) == (10, 7)
    assert_rows_equal(
        lake.runs().select("outcome", "error"),
        [("failed", "OSError: stopped"), *[("succeeded", None)] * 2],
    )


def test_full_refresh_ignores_cursor_and_never_rewinds_it(spark, lake):
    lake.cursors.advance("lake_main", timestamp_at_hour(9))
    record = run_load(
        lake, source(spark, INITIAL_SALES + INCREMENTAL_SALES), mode=Mode.FULL_REFRESH
    )
    assert (record.rows_extracted, record.cursor_after) == (8, timestamp_at_hour(9))
    assert_state(lake, PAIRS_LATER, cursor=9)


@pytest.mark.parametrize("mode", [Mode.FORCED, Mode.REBUILD])
def test_new_thresholds_are_applied_without_writing_to_bronze(spark, lake, mode):
    bronze_mtimes = get_file_mtimes(Path(lake.root, "bronze"))
    run_load(
        lake,
        source(spark, INITIAL_SALES) if mode is Mode.FORCED else None,
        mode=mode,
        thresholds=Thresholds(min_lift=5),
    )
    assert_state(lake, PAIRS_AT_FIRST, cursor=2)
    assert lake.read("gold", "recommendations").isEmpty()
    assert lake.read("silver", "dim_calendar").first().is_holiday
    assert get_file_mtimes(Path(lake.root, "bronze")) == bronze_mtimes


def test_empty_lake_cannot_be_rebuilt_or_read(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    with pytest.raises(EmptyBronzeError):
        run_load(lake, None, mode=Mode.REBUILD)
    with pytest.raises(ValueError, match="needs a source"):
        run_load(lake, None)
    with pytest.raises(NotPublishedError):
        lake.read("gold", "customer_360")


def test_ingestion_timestamp_is_monotonic_despite_clock_skew(spark, tmp_path):
    tomorrow = utc_now() + timedelta(days=1)
    history_df = table(
        spark, "ventas_bronze", [version("F1", 1, "A", _ingested_at=tomorrow)]
    )
    assert next_landing(Lake(spark, tmp_path, history_df)).ingested_at > tomorrow


def test_backfill_is_idempotent_and_uses_separate_cursor(spark, lake):
    missing_row = version("F0", 0, "C", posted=0)
    out_of_range_row = version("F9", 0, "C", day=date(2026, 6, 1))
    sales_df = table(
        spark,
        "ventas",
        [
            *INITIAL_SALES[1:],
            version("F1", 0, "A", amount=25),
            missing_row,
            out_of_range_row,
        ],
    )
    date_range = date(2026, 5, 1), date(2026, 5, 31)
    changes_df = maintenance.backfill(lake, sales_df, *date_range).selectExpr(
        "nu_factura", "change_type", "int(old_revenue)"
    )
    assert_rows_equal(changes_df, [("F0", "added", None), ("F1", "changed", 10)])
    assert maintenance.backfill(lake, sales_df, *date_range).isEmpty()
    assert {row.pipeline_name for row in lake.cursors.read().collect()} == {
        "lake_main",
        "backfill_2026-05-01_2026-05-31",
    }


def test_compaction_drops_only_old_superseded_rows_and_is_idempotent(spark, tmp_path):
    superseded_row = version("F1", 1, "A", _ingested_at=timestamp_at_hour(2))
    current_row = version("F2", 1, "A", _ingested_at=timestamp_at_hour(2))
    recent_rows = [version("F1", 1, "B", _ingested_at=timestamp_at_hour(5))] * 2 + [
        version("F2", 1, "B", posted=0, _ingested_at=timestamp_at_hour(5))
    ]
    history_df = table(
        spark, "ventas_bronze", [superseded_row, current_row, current_row, *recent_rows]
    )
    compacted_df = maintenance.compact(
        history_df, str(tmp_path / "once"), keep_all_from=timestamp_at_hour(5)
    )
    assert_rows_equal(
        compacted_df, table(spark, "ventas_bronze", [current_row, *recent_rows])
    )
    assert_rows_equal(
        maintenance.compact(
            compacted_df, str(tmp_path / "twice"), keep_all_from=timestamp_at_hour(5)
        ),
        compacted_df,
    )
    assert len(get_file_mtimes(tmp_path / "once")) == 1


def test_load_without_new_sales_does_not_scan_history(spark, lake):
    def create_landing_and_run_load():
        next_landing(lake)
        assert run_load(lake, source(spark, INITIAL_SALES)).outcome == "no_changes"

    assert (
        count_scanned_rows(
            spark, Path(lake.root, "bronze"), create_landing_and_run_load
        )
        == 0
    )
    assert count_scanned_rows(
        spark, Path(lake.root, "bronze"), lambda: lake.sales_history().collect()
    ) == len(INITIAL_SALES)


def test_missing_holiday_year_is_recorded_and_fails_load_when_required(spark, lake):
    fractional_sales = [
        version("F9", item, "A", "C3", posted=3, amount="0.1", day=date(2025, 1, 2))
        for item in range(3)
    ]
    with pytest.raises(MissingHolidaysError, match="2025"):
        run_load(
            lake, source(spark, INITIAL_SALES + fractional_sales), require_holidays=True
        )
    assert_state(lake, PAIRS_AT_FIRST, cursor=2)
    assert run_load(
        lake, source(spark, INITIAL_SALES + fractional_sales)
    ).years_without_holidays == [2025]
    # Requires decimal arithmetic: summing three doubles of 0.1 would not give exactly 0.3.
    assert (
        lake.read("gold", "customer_360")
        .filter("customer_id = 'C3'")
        .first()
        .total_revenue
        == 0.3
    )
    january_df = lake.sales_in(["2025-01"])
    assert january_df.count() == 3 and all(
        "month=2025-01" in file for file in january_df.inputFiles()
    )


def test_current_datasets_are_registered_as_views_with_stable_names(spark, lake):
    assert len(lake.register_views()) == 9
    assert_rows_equal(
        spark.sql(
            "SELECT product_a, product_b, invoices_together FROM gold_product_pairs"
        ),
        PAIRS_AT_FIRST,
    )
