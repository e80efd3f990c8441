"""Test that incremental updates scan about the same number of rows regardless of stored state size."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketlake.plans.monthly import MonthlyFact
from basketlake.plans.running import CurrentLines, IncrementalPairs
from basketlake.session import create_small_dataframe
from basketlake.storage import ranges
from basketlake.storage.store import Store
from basketlake.streaming.sales import DailyMovements
from tests.building import table, version
from tests.comparing import assert_rows_equal
from tests.scanning import count_scanned_rows

LINES_PER_DAY = 500
SMALL, LARGE = 20_000, 200_000
# Two new invoices and a correction to one of the earliest invoices.
BATCH = [
    version("F9000001", 0, "A"),
    version("F9000002", 0, "A"),
    version("F0000010", 0, "corrected"),
]


def history(spark, num_lines):
    """Generate a sales history of two-line invoices, numbered in date order."""
    date_expr = f"DATE '2024-01-01' + int(id DIV {LINES_PER_DAY})"
    column_exprs = {
        "nu_factura": "format_string('F%07d', id DIV 2)",
        "nu_item_factura": "id % 2",
        "cd_numero_material": "string(id % 4)",
        "fc_movimiento": date_expr,
        "ts_movimiento": f"CAST({date_expr} AS timestamp_ntz)",
    }
    generated_df = spark.range(num_lines).select(
        *(F.expr(sql).alias(name) for name, sql in column_exprs.items())
    )
    return table(spark, "ventas", []).unionByName(
        generated_df, allowMissingColumns=True
    )


def test_incremental_pairs_scan_only_batch_key_ranges(spark, tmp_path):
    scanned_rows = []
    for num_lines in (SMALL, LARGE):
        pairs = IncrementalPairs(Store(spark, tmp_path / str(num_lines)))
        pairs.apply(history(spark, num_lines))
        scanned_rows.append(
            count_scanned_rows(
                spark, tmp_path, lambda: pairs.apply(table(spark, "ventas", BATCH))
            )
        )
        assert_rows_equal(
            pairs.pairs.read(),
            [
                ("0", "1", num_lines // 4 - 1),
                ("2", "3", num_lines // 4),
                ("1", "corrected", 1),
            ],
        )
        assert CurrentLines(pairs.store).read().count() == num_lines + 2
    assert 0 < scanned_rows[1] <= 1.2 * scanned_rows[0] < SMALL / 2


def test_single_day_batch_scans_only_postings_near_that_day(spark, tmp_path):
    movements = DailyMovements(Store(spark, tmp_path))
    day = datetime(2024, 1, 3)
    movements.apply(history(spark, LARGE))
    batch_df = table(
        spark,
        "ventas",
        [
            version(invoice_id, 0, "A", ts_movimiento=day)
            for invoice_id in ("F0000500", "late")
        ],
    )
    assert (
        0
        < count_scanned_rows(
            spark, tmp_path / "postings", lambda: movements.apply(batch_df)
        )
        < 10 * LINES_PER_DAY
    )
    counts = {row.window_start: row.posting_count for row in movements.read().collect()}
    assert counts[day] == LINES_PER_DAY + 1


def test_monthly_merge_scans_only_affected_partitions(spark, tmp_path):
    scanned_rows = []
    for num_lines in (SMALL, LARGE):
        fact = MonthlyFact(Store(spark, tmp_path / str(num_lines)))
        fact.build(history(spark, num_lines))
        scanned_rows.append(
            count_scanned_rows(
                spark, tmp_path, lambda: fact.merge(table(spark, "ventas", BATCH))
            )
        )
        assert fact.read().count() == num_lines + 2
    assert 0 < scanned_rows[1] <= 1.2 * scanned_rows[0]


@pytest.mark.parametrize("most", [1, 3, 64])
def test_key_range_filter_matches_every_key(spark, monkeypatch, most):
    monkeypatch.setattr(ranges, "MAX_RANGES", most)
    keys = [
        None,
        "",
        "é",
        "😀",
        "￿",
        "it's",
        *(f"{'k' * (i % 20)}{i * 37}" for i in range(300)),
    ]
    keys_df = create_small_dataframe(spark, zip(keys), "key string")
    assert keys_df.filter(ranges.build_key_range_filter(keys_df, "key")).count() == len(
        keys
    )
