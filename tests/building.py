"""Builders for small test tables. All values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlake.session import create_small_dataframe
from basketlake.sources.tables import DataFrameSource, Tables

HOLIDAY = {
    "date": "2026-05-01",
    "localName": "Día del Trabajo",
    "name": "Labour Day",
    "countryCode": "PE",
}


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the source table's full schema, filling missing columns with null."""
    schema = StructType.fromDDL(Tables.schema(name))
    return create_small_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(Tables.schema(name)))
        ),
        path,
    )


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def timestamp_at_hour(hour: int | None) -> datetime | None:
    return None if hour is None else datetime(2026, 8, 1, hour)


def version(
    invoice_id,
    item,
    product,
    customer="C1",
    posted=1,
    amount=10,
    day=date(2026, 5, 1),
    **overrides,
) -> dict:
    """Build one version of an invoice line. ``posted`` is the posting hour on 1 August 2026."""
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "nu_factura": invoice_id,
        "nu_item_factura": item,
        "fc_movimiento": day,
        "ts_movimiento": timestamp_at_hour(posted),
        "cd_solicitante": customer,
        "cd_destinatario_mercancia": "D1",
        "cd_numero_material": product,
        "ct_facturada_signo": decimal_amount,
        "vr_neto_factura_posicion_signo": decimal_amount,
        "vr_venta_soles_sin_flete": decimal_amount,
        **overrides,
    }


def make_purchases(
    spark: SparkSession,
    baskets: Iterable[tuple[str | None, Iterable[str | None]]],
    line_step: int = 10,
) -> DataFrame:
    """Create sale lines with one invoice per (customer, products) basket and line numbers in steps of ``line_step``."""
    rows = [
        (f"I{invoice_index}", line_index * line_step, customer, product)
        for invoice_index, (customer, products) in enumerate(baskets)
        for line_index, product in enumerate(products)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "invoice_id string, line_number bigint, customer_id string, product_id string",
    )


def make_master_rows(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build master data for customers C1 to C4, one recipient and products A, B and C."""
    return {
        "clientes": [
            {"cd_numero_cliente": f"C{number}", "ds_ciudad": "Tacna"}
            for number in range(1, 5)
        ],
        "destinatarios": [{"cd_destinatario_mercancia": "D1", "ds_ciudad": "Piura"}],
        "productos": [
            {"cd_numero_material": code, "cd_jerarquia_productos": f"H{code}"}
            for code in "ABC"
        ],
        "jerarquia": [
            {
                "cd_numero_material": code,
                "cd_jerarquia_completa": f"H{code}",
                "ds_jerarquia_nivel_1": "Tools",
            }
            for code in "ABC"
        ],
    } | overrides


def make_holiday_rows() -> list[dict]:
    """Build one valid and one truncated holiday response."""
    return [
        {
            "file_name": f"pe_{year}",
            "country_code": "PE",
            "holiday_year": year,
            "payload": payload,
        }
        for year, payload in ((2026, json.dumps([HOLIDAY])), (2027, "[{"))
    ]


def source(
    spark: SparkSession, versions: Iterable[Mapping], **masters: list[dict]
) -> DataFrameSource:
    return DataFrameSource(
        table(spark, "ventas", versions),
        {
            name: table(spark, name, rows)
            for name, rows in make_master_rows(**masters).items()
        },
        table(spark, "feriados_json", make_holiday_rows()),
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob("*.parquet")
        if path.is_file()
    }
