"""Shared keys, measures and column expressions for invoice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_KEY = ("nu_factura", "nu_item_factura")

# Signed measures: quantity, net amount and revenue excluding freight.
MEASURES = (
    "ct_facturada_signo",
    "vr_neto_factura_posicion_signo",
    "vr_venta_soles_sin_flete",
)

# Master data tables: customers, delivery points, products and the product hierarchy.
MASTER_TABLES = ("clientes", "destinatarios", "productos", "jerarquia")

# Master table -> (foreign key in sales, primary key in the master table).
MASTER_JOIN_KEYS = {
    "clientes": ("cd_solicitante", "cd_numero_cliente"),
    "destinatarios": ("cd_destinatario_mercancia", "cd_destinatario_mercancia"),
    "productos": ("cd_numero_material", "cd_numero_material"),
}


def movement_type() -> Column:
    """Classify a line as ``return`` if any measure is negative, else ``zero_value`` if any is zero, else ``sale``.

    Uses the minimum measure. ``least`` skips nulls, so a line with all-null measures is classified as a sale.
    """
    min_measure = f"least({', '.join(MEASURES)})"
    return F.expr(
        f"CASE WHEN {min_measure} < 0 THEN 'return' WHEN {min_measure} = 0 THEN 'zero_value' ELSE 'sale' END"
    )


def total(expression: str) -> Column:
    """Sum in the input's precision and cast to double, returning 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({expression}), 0) AS double)")


def score_sort_key(score: str = "score") -> Column:
    """Scale the score by 1e9 and round it so floating-point noise does not affect tie-breaking."""
    return F.expr(f"rint({score} * 1e9)")
