"""Test the market basket analysis queries against hand-computed results on small tables."""

from datetime import date

from tests.comparing import assert_rows_equal
from tests.small_shop import LIFT, invoice, make_shop_lines


def make_invoices(*baskets, **overrides):
    invoices = {
        f"{overrides.get('day')}-{i}": basket for i, basket in enumerate(baskets)
    }
    return [
        line
        for invoice_id, basket in invoices.items()
        for line in invoice(invoice_id, "C1", basket, **overrides)
    ]


def test_support_counts_product_once_per_invoice_and_includes_empty_baskets_in_total(
    query,
):
    assert_rows_equal(
        query("product_support", ventas=make_shop_lines() + invoice("F9", None, "AA")),
        [("A", 4, 9, 4 / 9, 2), ("B", 3, 9, 3 / 9, 2), ("X", 5, 9, 5 / 9, 3)],
    )


def test_top_pairs_break_lift_ties_by_invoice_count_then_product(query):
    assert_rows_equal(
        query(
            "top_affinity_pairs",
            ventas=make_invoices("AX", "AX", "BX", "BX", "CX", "CX", "CX", "YZ"),
        ),
        [
            (1, "C", "X", "C → X", 3, 8 / 7),
            (2, "A", "X", "A → X", 2, 8 / 7),
            (3, "B", "X", "B → X", 2, 8 / 7),
        ],
    )


def test_frequent_pairs_at_both_bounds(query):
    assert_rows_equal(
        query(
            "approx_frequent_pairs",
            ventas=make_invoices(*["AB"] * 4, "AC", *["C"] * 995),
        ),
        [("A", "B", 4, 1000)],
    )


def test_category_affinity_counts_once_per_invoice_and_ignores_null_codes(query):
    category_codes = {
        "A": ("tools", "awls"),
        "B": ("tools", None),
        "X": ("glue", "paste"),
    }
    hierarchy = [
        {
            "cd_numero_material": product,
            "cd_jerarquia_nivel_1": level_1,
            "cd_jerarquia_nivel_2": level_2,
        }
        for product, (level_1, level_2) in category_codes.items()
    ]
    assert_rows_equal(
        query(
            "category_affinity",
            ventas=make_shop_lines() + make_invoices("AB", "Z"),
            jerarquia=hierarchy,
        ),
        [
            (1, "glue", "tools", 4, 0.4, 0.8, 4 / 7, 8 / 7),
            (2, "awls", "paste", 2, 0.2, 0.5, 0.4, 1.0),
        ],
    )


def test_channel_rules_include_lift_of_exactly_one(query):
    channels = {"F1": "web", "F2": "web", "F3": "counter"}
    sales = make_shop_lines(
        **{
            invoice_id: {"cd_canal_distribucion": channel}
            for invoice_id, channel in channels.items()
        }
    )
    assert_rows_equal(
        query("channel_rules", ventas=sales),
        [
            ("web", "A", "X", 2, 1.0, 1.0, 1.0, LIFT),
            ("web", "X", "A", 2, 1.0, 1.0, 1.0, LIFT),
        ],
    )


def test_affinity_drift_across_year_boundary(query):
    sales = make_invoices(
        "AB", "AB", "CD", "CD", day=date(2024, 12, 31)
    ) + make_invoices("CD", day=None)
    sales += make_invoices("AB", "AB", "CD", "EF", "EF", day=date(2025, 1, 1))
    assert_rows_equal(
        query("affinity_drift", ventas=sales),
        [("A", "B", "held", 2, 2, 2.0, 2.5), ("C", "D", "faded", 2, 1, 2.0, 5.0)]
        + [("E", "F", "appeared", 0, 2, None, 2.5)],
    )


def test_basket_size_profile_includes_empty_baskets(query):
    assert_rows_equal(
        query("basket_size_profile", ventas=make_shop_lines() + make_invoices("ABCDD")),
        [(0, 1, 0, 1.0), (1, 3, 0, 1.0), (2, 4, 4, 1.0), (4, 1, 6, 0.6)],
    )


def test_same_day_purchases_are_ordered_lexicographically_by_invoice_id(query):
    sequences = {
        "C1": ("A", "B"),
        "C2": ("A", "AB"),
        "C3": ("AB", "B"),
        None: ("A", "B"),
    }
    sales = [
        line
        for customer, (earlier, later) in sequences.items()
        for line in invoice(f"{customer}-10", customer, earlier)
        + invoice(f"{customer}-9", customer, later)
    ]
    assert_rows_equal(
        query("next_purchase_rules", ventas=sales), [("A", "B", 2, 2 / 3, 2)]
    )


def test_bundle_rules_require_at_least_three_invoices_and_lift_of_one(query):
    assert_rows_equal(
        query(
            "bundle_rules",
            ventas=make_invoices(*["ABC"] * 3, *["AB"] * 3, "AC", "CYZ", "CYZ", "C"),
        ),
        [
            ("A", "C", "B", 3, 0.3, 0.75, 1.25, 6 / 7),
            ("B", "C", "A", 3, 0.3, 1.0, 10 / 7, 1.0),
        ],
    )


def test_product_families_link_transitively_and_use_lexicographic_min_id(query):
    assert_rows_equal(
        query(
            "product_families",
            ventas=make_shop_lines() + make_invoices(["9", "10"], ["9", "10"], "YZ"),
        ),
        [
            ("A", "A", 3, 1),
            ("B", "A", 3, 1),
            ("X", "A", 3, 2),
            ("10", "10", 2, 1),
            ("9", "10", 2, 1),
        ],
    )


def test_account_groups_link_by_tax_id_or_delivery_point_and_ignore_blanks(query):
    tax_ids = {"C1": "7", "C2": "7", "C3": None, "C4": "", "C5": "", "C6": None}
    delivery_points = {"F1": None, "F2": None, "F7": None}
    assert_rows_equal(
        query(
            "account_groups",
            ventas=make_shop_lines(
                **{
                    invoice_id: {"cd_destinatario_mercancia": point}
                    for invoice_id, point in delivery_points.items()
                }
            ),
            clientes=[
                {"cd_numero_cliente": customer, "cd_cnpj": tax_id}
                for customer, tax_id in tax_ids.items()
            ],
        ),
        [(customer, "C1", 3, 3, 100.0) for customer in ("C1", "C2", "C3")]
        + [("C4", "C4", 1, 1, 10.0), ("C5", "C5", 1, 0, 0.0), ("C6", "C6", 1, 0, 0.0)],
    )
