"""Tests for incremental refresh of materialized tables."""

from datetime import date
from decimal import Decimal

import pytest

from basketlake.plans.monthly import MonthlyFact, MonthlySummary
from basketlake.plans.running import IncrementalPairs, IncrementalProfiles
from basketlake.storage.store import Store
from tests.building import make_master_rows, table, version
from tests.comparing import assert_rows_equal

JANUARY, FEBRUARY, MARCH = (date(2026, month, 15) for month in (1, 2, 3))
STORED_LINES = [
    version("F1", 1, "A", day=JANUARY),
    version("F2", 1, "A", day=FEBRUARY),
    version("F3", 1, "B", day=None),
]
INCREMENT = [
    version("F1", 1, "too old", posted=0, day=JANUARY),
    version("F2", 1, "A", posted=2, day=MARCH),
    version("F4", 1, "B", posted=2, day=None),
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    spark, store, tmp_path
):
    MonthlyFact(store).build(table(spark, "ventas", STORED_LINES))
    store.commit()
    partitions_before = store.parts("fact_sales")
    increment_df = table(spark, "ventas", INCREMENT)
    MonthlyFact(store).merge(increment_df)
    reopened_store = Store(spark, tmp_path)
    assert reopened_store.parts("fact_sales") == partitions_before
    fact = MonthlyFact(reopened_store)
    fact.merge(increment_df)
    reopened_store.commit()
    partitions_after = reopened_store.parts("fact_sales")
    assert {
        month: path == partitions_before.get(month)
        for month, path in partitions_after.items()
    } == {
        "2026-01": True,
        "2026-03": False,
        "undated": False,
    }
    lines_df = fact.read().select("nu_factura", "fc_movimiento", "cd_numero_material")
    assert_rows_equal(
        lines_df,
        [
            ("F1", JANUARY, "A"),
            ("F2", MARCH, "A"),
            ("F3", None, "B"),
            ("F4", None, "B"),
        ],
    )
    fact.merge(increment_df)
    assert reopened_store.parts("fact_sales") == partitions_after


def test_summary_refresh_applies_historical_corrections_idempotently(spark, store):
    summary = MonthlySummary(
        store, table(spark, "jerarquia", make_master_rows()["jerarquia"])
    )
    summary.build(table(spark, "ventas", STORED_LINES))
    january_path = store.parts("sales_summary")["2026-01"]
    increment_df = table(spark, "ventas", INCREMENT)
    changes_df = summary.refresh(increment_df).select("date", "change_type", "revenue")
    assert_rows_equal(
        changes_df,
        [
            (FEBRUARY, "delete", None),
            (MARCH, "insert", Decimal(10)),
            (None, "update", Decimal(20)),
        ],
    )
    assert_rows_equal(
        summary.read().select("date", "invoice_count"),
        [(JANUARY, 1), (MARCH, 1), (None, 2)],
    )
    assert store.parts("sales_summary")["2026-01"] == january_path
    assert summary.refresh(increment_df).isEmpty()


def test_pair_is_retracted_only_when_last_supporting_line_is_removed(spark, store):
    pairs = IncrementalPairs(store)
    pairs.apply(
        table(
            spark,
            "ventas",
            [version("F1", item, product) for item, product in enumerate("ABB")],
        )
    )
    assert pairs.apply(
        table(spark, "ventas", [version("F1", 1, "B", posted=2, amount=0)])
    ).isEmpty()
    updates_df = table(
        spark, "ventas", [version("F1", 2, "C", posted=2), version("F2", 1, None)]
    )
    changes_df = pairs.apply(updates_df).select(
        "product_b", "previous.invoices_together", "invoices_together"
    )
    assert_rows_equal(changes_df.collect(), [("B", 1, 0), ("C", None, 1)])
    assert pairs.apply(updates_df).isEmpty()
    assert_rows_equal(
        pairs.read().select("product_a", "product_b", "invoices_b", "total_invoices"),
        [("A", "C", 1, 2)],
    )


def test_profile_is_updated_or_deleted_when_its_lines_are_removed(spark, store):
    profiles = IncrementalProfiles(store)
    profiles.apply(
        table(
            spark,
            "ventas",
            [*STORED_LINES[:2], version("F3", 1, "B", customer="leaves")],
        )
    )
    corrections = [
        version("F1", 1, "A", posted=2, amount=-1),
        version("F3", 1, "B", posted=2, day=MARCH),
    ]
    profiles.apply(table(spark, "ventas", corrections))
    (profile,) = profiles.read().collect()
    assert (profile.first_purchase_date.date(), profile.last_purchase_date.date()) == (
        FEBRUARY,
        MARCH,
    )
    assert (profile.customer_id, *profile[3:]) == ("C1", 2, 2, 20.0, 20.0, 10.0)
