"""Test sketches and ML models against exact results and held-out future sales."""

from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlake.models import lookalikes, substitutes, uptake
from basketlake.operators.baskets import Baskets
from basketlake.operators.recommend import RuleIndex, holdings
from basketlake.queries import models, sales, sql
from basketlake.queries.catalogue import QUERIES
from basketlake.sources.tables import Tables
from tests.building import make_purchases, table
from tests.comparing import assert_rows_equal, connect_duckdb

JULY = date(2025, 7, 1)
OCTOBER = date(2025, 10, 1)


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_sale_lines(folder: str, query: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql.with_views(["sale_lines"], query)).fetchall()


def get_products_by_customer(
    folder: str, condition: str = "true"
) -> dict[str, set[str]]:
    not_null_filter = "customer_id IS NOT NULL AND product_id IS NOT NULL"
    query = f"SELECT customer_id, list(product_id) FROM sale_lines WHERE {not_null_filter} AND {condition} GROUP BY 1"
    return {
        customer: set(products)
        for customer, products in query_sale_lines(folder, query)
    }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not sql.has_statement(name)]
)
def test_empty_tables_return_no_rows(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).isEmpty()


def test_uptake_auc_and_calibration_on_next_quarter(spark, large_sample_folder):
    forecast = uptake.forecast_uptake(
        Tables(spark, large_sample_folder).sale_lines(), OCTOBER
    )
    predictions = forecast.predictions.toPandas()
    positives = predictions.bought.sum()
    negatives = (~predictions.bought).sum()
    auc = (
        predictions.probability.rank()[predictions.bought].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert (
        positives >= 300 and auc >= 0.62 and predictions.probability.between(0, 1).all()
    )
    assert 0.6 <= predictions.probability.mean() / predictions.bought.mean() <= 1.6
    assert forecast.report.first().area_under_roc == pytest.approx(auc, abs=0.002)


def test_substitutes_share_co_purchases_but_are_not_bought_together(spark):
    purchases = [
        *[
            ("usual", [product, "brush", "tape"])
            for product in ("matt", "gloss", "glue")
        ]
        * 3,
        *[(None, ["other", None])] * 10,
        ("painter", ["matt", "brush"]),
    ]
    categories = {
        "matt": "paint",
        "gloss": "paint",
        "glue": None,
        "brush": "tools",
        "tape": "tools",
    }
    hierarchy = [
        {"cd_numero_material": product, "cd_jerarquia_nivel_2": code}
        for product, code in categories.items()
    ]
    lines = make_purchases(spark, purchases)
    baskets = Baskets(lines)
    substitutes_df = substitutes.find_product_substitutes(
        baskets, table(spark, "jerarquia", hierarchy)
    )
    assert_rows_equal(
        substitutes_df.select("product_id", "substitute_id"),
        [("matt", "gloss"), ("gloss", "matt")],
    )
    recommendations_df = RuleIndex(baskets.rules()).recommend(
        substitutes.with_substitutes_as_owned(holdings(lines), substitutes_df), 10
    )
    assert_rows_equal(
        recommendations_df.select("customer_id", "recommended_product_id"),
        [("painter", "tape"), ("painter", "glue")],
    )


def test_finds_low_similarity_lookalikes_among_many_customers(spark):
    """Groups of six customers share 6 of their 22 products (out of 6,000): Jaccard 6 / 38, just above the threshold."""
    num_customers = 24_000
    seed_expr = "if(id % 22 < 6, id DIV 22 DIV 6, id DIV 22)"
    holdings_df = spark.range(22 * num_customers).selectExpr(
        "string(id DIV 22) AS customer_id",
        f"string(pmod(xxhash64({seed_expr}, id % 22), 6000)) AS product_id",
    )
    product_sets = (
        holdings_df.toPandas().groupby("customer_id").product_id.agg(set).to_dict()
    )
    groups = (
        [product_sets[str(start + offset)] for offset in range(6)]
        for start in range(0, num_customers, 6)
    )
    in_group_pairs = (pair for group in groups for pair in permutations(group, 2))
    expected_total = sum(
        similarity
        for a, b in in_group_pairs
        if (similarity := len(a & b) / len(a | b)) >= 0.15
    )
    assert (
        lookalikes.find_similar_customers(holdings_df.distinct())
        .agg(F.sum("similarity"))
        .first()[0]
        >= 0.95 * expected_total
    )
