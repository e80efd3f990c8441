import math

import pytest

from basketlake.operators.recommend import recommend_for_customers
from basketlake.operators.recommend_reports import sweep_thresholds
from basketlake.operators.recommend_variants import recommend_with_best_seller_fallback
from basketlake.session import create_small_dataframe
from basketlake.settings import Thresholds
from basketlake.storage import scratch
from tests import brute_force
from tests.building import make_purchases
from tests.comparing import assert_rows_equal, get_physical_plan

RECOMMENDATION_COLUMNS = (
    "customer_id",
    "recommended_product_id",
    "recommendation_rank",
    "score",
    "supporting_product_id",
)


def test_recommendations_exclude_already_purchased_products(spark):
    lines_df = make_purchases(
        spark, [("both", "AB"), ("both", "AB"), ("first", "A"), ("second", "B")]
    )
    score = 2 / 3 * 8 / 9 * math.log(3)
    recommendations_df = recommend_for_customers(
        lines_df, Thresholds(min_lift=0)
    ).select(*RECOMMENDATION_COLUMNS)
    assert_rows_equal(
        recommendations_df,
        [("first", "B", 1, score, "A"), ("second", "A", 1, score, "B")],
    )
    assert recommend_for_customers(lines_df).isEmpty()


def test_ties_are_broken_by_lexicographically_smallest_id(spark):
    all_products = [str(i) for i in range(1, 15)]
    lines_df = make_purchases(
        spark, [(None, all_products), (None, all_products), ("C1", ["9", "10"])]
    )
    recommendations = (
        recommend_for_customers(lines_df).orderBy("recommendation_rank").collect()
    )
    assert [row.recommended_product_id for row in recommendations] == [
        "1",
        "11",
        "12",
        "13",
        "14",
        "2",
        "3",
        "4",
        "5",
        "6",
    ]
    assert {row.supporting_product_id for row in recommendations} == {"10"}


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize(
    "limits", [Thresholds(), Thresholds(1, 0, 0.1, 1.5, list_length=3)]
)
def test_recommendations_match_brute_force(
    spark, monkeypatch, configured, limits, broadcast
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if not broadcast:
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 100)
    purchases = brute_force.random_purchases(seed=3)
    recommendations_df = recommend_for_customers(
        make_purchases(spark, purchases), limits
    ).select(*RECOMMENDATION_COLUMNS)
    assert ("Broadcast" in get_physical_plan(recommendations_df)) == broadcast
    assert_rows_equal(
        recommendations_df, brute_force.recommendations(purchases, limits)
    )


def test_best_seller_fallback_fills_list_until_catalog_is_exhausted(spark):
    lines_df = make_purchases(
        spark,
        [
            ("all", "AB"),
            ("all", "AB"),
            *[("all", "C")] * 4,
            ("some", "A"),
            ("unlisted", "A"),
        ],
    )
    customers_df = create_small_dataframe(
        spark, [("all",), ("some",), ("new",)], "customer_id string"
    )
    assert_rows_equal(
        recommend_with_best_seller_fallback(lines_df, customers_df),
        [
            ("some", "B", 1, "rule"),
            ("some", "C", 2, "best_seller"),
            *(
                ("new", product, rank, "best_seller")
                for rank, product in enumerate("ACB", start=1)
            ),
        ],
    )


def test_threshold_sweep_matches_separate_runs(spark):
    purchases = brute_force.random_purchases(seed=4)
    sweep_df = sweep_thresholds(
        make_purchases(spark, purchases),
        (0, 0.025, 0.05, 1),
        (0.01, 0.25, 0.5),
        (0.5, 1, 1.5, 2, 4),
    )
    rows = sweep_df.collect()
    assert len(rows) == 60
    for support, confidence, lift, *counts in rows:
        thresholds = Thresholds(
            2, float(support), float(confidence), float(lift), list_length=1000
        )
        rules, recommendations = brute_force.rule_scores(
            purchases, thresholds
        ), brute_force.recommendations(purchases, thresholds)
        assert counts == [
            len(rules),
            len({consequent for _, consequent in rules}),
            len(recommendations),
            len({row[0] for row in recommendations}),
        ]


@pytest.mark.parametrize(
    "limit",
    [{"min_support": 2}, {"min_confidence": -1}, {"min_lift": -1}, {"list_length": 0}],
)
def test_rejects_invalid_thresholds(limit):
    with pytest.raises(ValueError, match="must"):
        Thresholds(**limit)
