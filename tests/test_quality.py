from datetime import datetime

import pytest

from basketlake.contracts import contract, list_declared_datasets
from basketlake.operators.audits import (
    completeness_by_run,
    check_declared_constraints,
    audit_gold,
)
from basketlake.session import create_small_dataframe
from tests.building import make_purchases, source, table, version
from tests.comparing import assert_rows_equal


def test_gold_audit_detects_each_violation_type(spark):
    earlier = datetime(2026, 1, 1)
    later = datetime(2026, 1, 2)
    invalid_datasets = {
        "sales_summary": [
            (None, "C1", "A", None, 1.0, 1.0, 1),
            (None, "C1", "A", None, -1.0, 1.0, 1),
        ],
        "product_pairs": [
            ("9", "10", 1, 0.1, 0.5, 0.5, 1.0),
            ("A", "B", 1, 0.6, 0.5, 1.0, 1.0),
        ],
        "recommendations": [
            ("C1", product, rank, 1.0, "A", 0.1, 0.5, 1.0, earlier)
            for product, rank in (("A", 1), ("B", 2), ("C", 11))
        ],
        "customer_360": [("C1", later, earlier, 1, 1, 1.0, 1.0, None, 3)],
    }
    gold_tables = {
        name: create_small_dataframe(spark, rows, contract("gold", name).ddl)
        for name, rows in invalid_datasets.items()
    }
    assert_rows_equal(
        audit_gold(gold_tables, make_purchases(spark, [("C1", "AA")]), list_length=10),
        [
            ("sales_summary", 2, 1, 2, 4, 1),
            ("product_pairs", 2, 0, 0, 0, 2),
            ("recommendations", 3, 0, 0, 0, 2),
            ("customer_360", 1, 0, 0, 1, 1),
        ],
    )


def test_declared_silver_constraints_are_checked(spark):
    silver_tables = {
        name: create_small_dataframe(spark, [], contract("silver", name).ddl)
        for name in list_declared_datasets("silver")
    }
    invalid_row = {"nu_factura": "F1", "cd_solicitante": "C9", "movement_type": "gift"}
    fact_contract = contract("silver", "fact_sales")
    silver_tables["fact_sales"] = create_small_dataframe(
        spark,
        [[invalid_row.get(column) for column in fact_contract.columns]] * 2,
        fact_contract.ddl,
    )
    failed_checks = {
        row.check_name
        for row in check_declared_constraints("silver", silver_tables).collect()
        if not row.passed
    }
    assert failed_checks == {
        "unique_fact_sales",
        "fk_fact_sales_dim_client",
        "values_fact_sales_movement_type",
    }


def test_completeness_flags_only_run_with_null_rate_spike(spark):
    counts_by_run = {
        "usual": (400, 4),
        "also usual": (300, 5),
        "tiny": (2, 1),
        "lost": (60, 60),
    }
    bronze_rows = [
        {"_pipeline_run_id": run_id, "cd_centro": None if i < null_count else "P1"}
        for run_id, (row_count, null_count) in counts_by_run.items()
        for i in range(row_count)
    ]
    report_df = completeness_by_run(
        table(spark, "ventas_bronze", bronze_rows), ["cd_centro", "cd_deposito"]
    )
    assert_rows_equal(
        report_df.filter("suspicious"),
        [("lost", "cd_centro", 60, 60, 1.0, 10 / 702, True)],
    )
