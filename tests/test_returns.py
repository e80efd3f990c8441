from datetime import date

from pyspark.sql import functions as F

from basketlake.operators.returns import match_returns
from tests.building import version
from tests.comparing import assert_rows_equal


def line(invoice, day, amount, item=1, order="O1", product="A", **overrides):
    order_fields = {"nu_documento_ventas": order, "nu_item_doc_ventas": 10}
    return version(
        invoice,
        item,
        product,
        amount=amount,
        day=day and date(2026, 5, day),
        **order_fields | overrides,
    )


def test_returns_match_latest_preceding_sale(query):
    sales = [
        line("F1", 1, 5),
        line("F9", 4, 9),
        line("F10", 4, 3, item=2),
        line("F10", 4, 9, item=3),
    ]
    sales.append(line("F3", 20, 1))
    corrected = [line("F4", 5, 7), line("F4", 5, 0, posted=2)]
    null_quantity = [
        line("F5", 2, 5, order="O2", ct_facturada_signo=None),
        line("R5", 3, -1, order="O2"),
    ]
    returns = [line("R1", 3, -4), *[line("R2", 4, -1)] * 2, line("R3", 9, -2)]
    returns.append(line("R4", 2, -1, ct_facturada_signo=None))
    unmatched = [
        line("R6", None, -1),
        line("R7", 9, -1, product="B"),
        line("R8", 1, -1, order="O2"),
    ]
    without_order = [line("F6", 1, 1, order=None), line("R9", 9, -1, order=None)]
    result = query(
        "return_matching",
        ventas=sales + corrected + null_quantity + returns + unmatched + without_order,
    )
    assert_rows_equal(
        result.drop("nu_item_factura").withColumn(
            "returned_quantity", F.col("returned_quantity").cast("int")
        ),
        [
            ("R1", 4, "F1", 1, 2, False),
            ("R2", 1, "F10", 2, 0, True),
            ("R3", 2, "F10", 2, 5, True),
            ("R4", 0, "F1", 1, 1, False),
            ("R5", 1, "F5", 1, 1, None),
            *(
                (invoice, 1, None, None, None, None)
                for invoice in ("R6", "R7", "R8", "R9")
            ),
        ],
    )


def test_return_matching_scales_to_skewed_order(spark):
    lines = spark.range(400_000).selectExpr(
        "format_string('F%06d', id) AS nu_factura",
        "1L AS nu_item_factura",
        "'O1' AS nu_documento_ventas",
        "10L AS nu_item_doc_ventas",
        "'A' AS cd_numero_material",
        "date_add(DATE '2026-01-01', int(id DIV 4000)) AS fc_movimiento",
        "CAST(if(id % 2 = 0, 2000, -1) AS decimal(13, 3)) AS ct_facturada_signo",
        "if(id % 2 = 0, 'sale', 'return') AS movement_type",
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT sale_invoice)",
        "max(days_to_return)",
        "bool_and(fully_returned)",
    )
    assert_rows_equal(
        match_returns(lines).selectExpr(*agg_exprs), [(200_000, 100, 0, True)]
    )
