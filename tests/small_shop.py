"""A synthetic sales dataset small enough to verify by hand, and a helper to run catalogue queries on a few rows.

There are 8 invoices; the last has a null product. A and B each appear on 3 invoices and X on 5.
A and B each co-occur with X on 2.
"""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from basketlake.queries.catalogue import QUERIES
from tests.awkward_tables import make_edge_case_tables
from tests.building import timestamp_at_hour, version, write_tables

BASKETS = [
    *[("C1", "AX")] * 2,
    *[("C2", "BX")] * 2,
    ("C3", "A"),
    ("C3", "B"),
    ("C4", "X"),
    (None, [None]),
]
DAY = date(2025, 6, 30)
LIFT = 2 * 8 / (3 * 5)
SCORE_TO_X = 2 / 3 * LIFT * math.log(3)
SCORE_FROM_X = 2 / 5 * LIFT * math.log(3)


def invoice(name: str, customer: str | None, products, **overrides) -> list[dict]:
    return [
        version(name, line_number, product, customer, **{"day": DAY} | overrides)
        for line_number, product in enumerate(products)
    ]


def make_shop_lines(**overrides: dict) -> list[dict]:
    """Build the lines of invoices F1 to F8, with optional overrides keyed by invoice ID."""
    invoices = {f"F{i}": basket for i, basket in enumerate(BASKETS, start=1)}
    return [
        line
        for invoice_id, basket in invoices.items()
        for line in invoice(invoice_id, *basket, **overrides.get(invoice_id, {}))
    ]


def make_landed_rows(rows: list[dict], hour: int = 2, **lineage) -> list[dict]:
    """Add lineage columns as if pipeline run ``r<hour>`` had ingested the rows at that hour."""
    return [
        row
        | {"_ingested_at": timestamp_at_hour(hour), "_pipeline_run_id": f"r{hour}"}
        | lineage
        for row in rows
    ]


def run_query(
    spark: SparkSession, folder: Path, name: str, **tables: list[dict]
) -> DataFrame:
    """Run the named query on the given tables. Omitted tables default to empty."""
    return QUERIES[name](
        spark, write_tables(folder, dict.fromkeys(make_edge_case_tables(), []) | tables)
    )
