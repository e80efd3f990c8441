"""Tests for recommendation reports. The small_shop recommendations are C1: B, C2: A, C3: X, and C4: A and B."""

import math
from datetime import timedelta

from basketlake.settings import DEFAULT_THRESHOLDS
from tests import brute_force
from tests.building import timestamp_at_hour
from tests.comparing import assert_rows_equal
from tests.small_shop import (
    DAY,
    LIFT,
    SCORE_FROM_X,
    SCORE_TO_X,
    invoice,
    make_landed_rows,
    make_shop_lines,
)

# With these sales, A appears on 5 of 11 invoices and its rules no longer qualify; B's still do. The return is ignored.
LATER_SALES = [
    *invoice("F9", "C4", "A"),
    *invoice("F10", "C5", "A"),
    *invoice("F11", "C5", "B"),
]
LATER_SALES += invoice("N1", "C1", "B", amount=-10)


def days_ago(days):
    return {"day": DAY - timedelta(days)}


def test_tied_evidence_ranks_by_product_with_equal_score_share(query):
    supported_by_x = [("C1", "B", 1), ("C2", "A", 1), ("C4", "A", 1), ("C4", "B", 2)]
    assert_rows_equal(
        query("recommendation_evidence", ventas=make_shop_lines()),
        [(*entry, "X", 1, 0.4, LIFT, 1.0) for entry in supported_by_x]
        + [
            ("C3", "X", 1, "A", 1, 2 / 3, LIFT, 0.5),
            ("C3", "X", 1, "B", 2, 2 / 3, LIFT, 0.5),
        ],
    )


def test_null_revenue_invoice_lowers_opportunity_value(query):
    assert_rows_equal(
        query("opportunity_value", ventas=make_shop_lines(F7={"amount": None})),
        [("C1", 1, 4.0, 40.0, 0.1), ("C2", 1, 4.0, 40.0, 0.1)]
        + [("C3", 1, 16 / 3, 20.0, 4 / 15), ("C4", 2, 8.0, 0.0, None)],
    )


def test_refreshed_recommendations_match_brute_force_rebuild(query):
    final_purchases = brute_force.random_purchases(seed=3)
    stale_purchases = brute_force.random_purchases(seed=4)
    initial_rows = invoice("cancelled", *stale_purchases[-1])
    new_rows = invoice("cancelled", *stale_purchases[-1], posted=3, amount=0)
    for i, (customer, products) in enumerate(final_purchases):
        if i % 3 == 1:
            initial_rows += invoice(
                f"F{i}", stale_purchases[i][0], stale_purchases[i][1][: len(products)]
            )
        (new_rows if i % 3 else initial_rows).extend(
            invoice(f"F{i}", customer, products, posted=1 + i % 3)
        )
    cursor_rows = [
        {"pipeline_name": "lake_main", "last_processed_at": timestamp_at_hour(1)}
    ]
    recommendations_df = query(
        "recommendations_refresh",
        ventas=initial_rows + new_rows,
        ventas_bronze=make_landed_rows(initial_rows),
        cursores=cursor_rows,
    )
    assert_rows_equal(
        recommendations_df.select(recommendations_df.columns[:5]),
        brute_force.recommendations(final_purchases, DEFAULT_THRESHOLDS),
    )


def test_backtest_counts_only_known_customers_with_new_products(query):
    purchases = [("C4", "B"), ("C1", "Z"), ("C9", "A"), ("C2", "X")]
    holdout_sales = [
        line
        for i, basket in enumerate(purchases)
        for line in invoice(f"T{i}", *basket, **days_ago(-1))
    ]
    assert_rows_equal(
        query(
            "recommendation_backtest",
            ventas=make_shop_lines()
            + holdout_sales
            + invoice("undated", "C3", "X", day=None),
        ),
        [
            (1, 2, 2, 2, 0, 0, 0.0, 0.0),
            *((k, 2, 2, 3, 1, 1, 1 / 3, 0.5) for k in range(2, 11)),
        ],
    )


def test_detects_each_recommendation_change_type(query):
    assert_rows_equal(
        query(
            "recommendation_changes",
            ventas_bronze=make_landed_rows(make_shop_lines()),
            ventas=make_shop_lines() + LATER_SALES,
        ),
        [
            ("C2", "A", "dropped", 1, None),
            ("C4", "A", "bought", 1, None),
            ("C4", "B", "moved", 2, 1),
        ]
        + [("C5", "X", "added", None, 1)],
    )


def test_owned_product_audit_ignores_returns(query):
    audit_df = query(
        "owned_product_audit",
        ventas_bronze=make_landed_rows(make_shop_lines()),
        ventas=make_shop_lines() + LATER_SALES,
    )
    assert_rows_equal(audit_df, [("C4", "A", 1, DAY, 1)])


def test_coverage_includes_null_region_and_region_without_buyers(query):
    regions = {"C1": "north", "C8": "north", "C4": None, "C9": "south"}
    customers = [
        {"cd_numero_cliente": customer, "cd_region": region}
        for customer, region in regions.items()
    ]
    assert_rows_equal(
        query(
            "recommendation_coverage",
            ventas=make_shop_lines() + invoice("F9", "C8", "Z"),
            clientes=customers,
        ),
        [
            ("north", 2, 2, 1, 1, 0.5),
            (None, 1, 1, 1, 2, 1.0),
            ("south", 1, 0, 0, 0, None),
        ],
    )


def test_serving_arrays_stay_aligned_when_description_is_missing(query):
    products = [
        {"cd_numero_material": "B", "ds_texto_breve_material": "Bolt"},
        {"cd_numero_material": "X"},
    ]
    customers = [{"cd_numero_cliente": "C4", "nm_nombre_1": "Cuatro"}]
    assert_rows_equal(
        query(
            "recommendation_serving_table",
            ventas=make_shop_lines(),
            productos=products,
            clientes=customers,
        ),
        [
            ("C1", None, ["B"], ["Bolt"], ["X"], [""], SCORE_FROM_X),
            ("C2", None, ["A"], [""], ["X"], [""], SCORE_FROM_X),
            ("C3", None, ["X"], [""], ["A"], [""], SCORE_TO_X),
            (
                "C4",
                "Cuatro",
                ["A", "B"],
                ["", "Bolt"],
                ["X", "X"],
                ["", ""],
                SCORE_FROM_X,
            ),
        ],
    )


def test_count_distribution_excludes_customers_without_recommendations(query):
    assert_rows_equal(
        query(
            "recommendation_count_distribution",
            ventas=make_shop_lines() + invoice("F9", "C8", "Z"),
        ),
        [(1, 3), (2, 1)],
    )


def test_recency_weighting_decays_scores_and_ignores_undated_evidence(query):
    sales = make_shop_lines(
        F3=days_ago(360), F4=days_ago(180), F5=days_ago(1), F7={"day": None}
    )
    assert_rows_equal(
        query("recency_weighted_recommendations", ventas=sales),
        [
            ("C1", "B", 1, SCORE_FROM_X, "X", 0),
            ("C2", "A", 1, SCORE_FROM_X / 2, "X", 180),
        ]
        + [("C3", "X", 1, SCORE_TO_X, "B", 0)],
    )


def test_recent_recommendations_use_180_day_window_but_exclude_all_owned_products(
    query,
):
    sales = make_shop_lines(F1=days_ago(179), F3=days_ago(180)) + invoice(
        "old", "C4", "A", **days_ago(400)
    )
    weighted_lift = 2 * 7 / (3 * 4) * math.log(3)
    assert_rows_equal(
        query("recent_recommendations", ventas=sales),
        [
            ("C2", "A", 1, weighted_lift / 2, "X"),
            ("C3", "X", 1, weighted_lift * 2 / 3, "A"),
        ],
    )


def test_recipient_recommendations_include_products_customer_receives_elsewhere(query):
    recipient_by_invoice = {"F3": None, "F4": None, "F6": None, "F7": "D2"}
    sales = make_shop_lines(
        **{
            invoice_id: {"cd_destinatario_mercancia": recipient}
            for invoice_id, recipient in recipient_by_invoice.items()
        }
    )
    assert_rows_equal(
        query("recipient_recommendations", ventas=sales),
        [("D1", "B", 1, SCORE_FROM_X, "X", True)]
        + [
            ("D2", "A", 1, SCORE_FROM_X, "X", False),
            ("D2", "B", 2, SCORE_FROM_X, "X", False),
        ],
    )


def test_campaign_audience_breaks_score_ties_by_revenue_then_id(query):
    assert_rows_equal(
        query(
            "campaign_audiences",
            ventas=make_shop_lines(F1={"amount": None}, F7={"amount": 40}),
        ),
        [
            ("A", "C2", 1, SCORE_FROM_X, 40.0, 2),
            ("A", "C4", 2, SCORE_FROM_X, 40.0, 2),
            ("B", "C4", 1, SCORE_FROM_X, 40.0, 2),
            ("B", "C1", 2, SCORE_FROM_X, 20.0, 2),
            ("X", "C3", 1, SCORE_TO_X, 20.0, 1),
        ],
    )
