"""Match returns to their original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.sales import LINE_KEY
from basketlake.operators.lines import with_movement_type
from basketlake.storage.scratch import materialize

# Join key between a return and its sale: order, order line and product.
ORDER_ITEM_KEY = ("nu_documento_ventas", "nu_item_doc_ventas", "cd_numero_material")


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return in the current lines to its sale, adding ``days_to_return`` and ``fully_returned``.

    The match is the latest sale of the same order item on or before the return date, with ties broken by the
    smallest invoice and line. Null keys or dates never match, and unmatched returns have nulls in all sale-derived
    columns. Only negative quantities count as returned, so a price credit has a returned quantity of 0.
    """
    quantity_type = dict(lines.dtypes)["ct_facturada_signo"]
    movements = materialize(
        with_movement_type(lines)
        .filter("movement_type <> 'zero_value'")
        .selectExpr(
            *LINE_KEY,
            *ORDER_ITEM_KEY,
            "CAST(fc_movimiento AS date) AS day",
            "movement_type = 'return' AS is_return",
            "ct_facturada_signo AS quantity",
            f"CAST(greatest(-ct_facturada_signo, 0) AS {quantity_type}) AS returned_quantity",
        )
    )
    matched_sales = materialize(_get_sales_as_of_return_dates(movements))
    return (
        movements.filter("is_return")
        .join(matched_sales, [*ORDER_ITEM_KEY, "day"], "left")
        .select(
            *LINE_KEY,
            "returned_quantity",
            "sale_invoice",
            "sale_item",
            "days_to_return",
            "fully_returned",
        )
    )


def _get_sales_as_of_return_dates(movements: DataFrame) -> DataFrame:
    """Find the latest sale of each order item as of each of its return dates.

    Lines are first aggregated to one row per item and day. This bounds each window partition by the number of days,
    however many lines share an order, and avoids joining a return to all of its candidate sales.
    """
    daily_movements = (
        movements.dropna(subset=[*ORDER_ITEM_KEY, "day"])
        .groupBy(*ORDER_ITEM_KEY, "day")
        .agg(
            F.min(
                F.when(~F.col("is_return"), F.struct(*LINE_KEY, "day", "quantity"))
            ).alias("first_sale"),
            F.expr("sum(returned_quantity) FILTER (WHERE is_return) AS returned"),
        )
    )
    as_of_window = Window.partitionBy(*ORDER_ITEM_KEY).orderBy("day")
    return (
        daily_movements.withColumn(
            "sale", F.last("first_sale", ignorenulls=True).over(as_of_window)
        )
        .filter("returned IS NOT NULL AND sale IS NOT NULL")
        .withColumn(
            "returned_in_all",
            F.sum("returned").over(Window.partitionBy(*ORDER_ITEM_KEY, "sale.day")),
        )
        .selectExpr(
            *ORDER_ITEM_KEY,
            "day",
            "sale.nu_factura AS sale_invoice",
            "sale.nu_item_factura AS sale_item",
            "datediff(day, sale.day) AS days_to_return",
            "returned_in_all >= sale.quantity AS fully_returned",
        )
    )
