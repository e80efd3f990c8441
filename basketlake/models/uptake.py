"""Propensity model for whether a rule-based recommendation is purchased within the next period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.operators.recommend import (
    recommend_for_customers,
    materialize_purchases,
)
from basketlake.session import run_concurrently
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import materialize

# Features cover rule strength, customer activity and product popularity.
FEATURES = {
    "log_score": "ln(score)",
    "log_confidence": "ln(confidence)",
    "log_rule_count": "ln(rule_count)",
    "log_customer_lines": "ln(customer_lines)",
    "log_recent_customer_lines": "log1p(recent_customer_lines)",
    "log_idle_days": "ln(idle_days)",
    "log_product_lines": "ln(product_lines)",
    "log_recent_product_lines": "log1p(recent_product_lines)",
}


@dataclass(frozen=True)
class Forecast:
    """Recommendations with their ``probability`` and outcome, and a one-row ranking and calibration report."""

    predictions: DataFrame
    report: DataFrame


def forecast_uptake(
    lines: DataFrame,
    cutoff: date,
    period_days: int = 92,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Forecast:
    """Predict uptake of the recommendations made at ``cutoff``, training on those made one period earlier.

    To avoid leakage, lines on or after the cutoff never reach the model; they only populate ``bought``.
    """
    purchases = materialize_purchases(lines.filter("date IS NOT NULL"), "date")
    period = timedelta(period_days)
    probability, scoring_examples = run_concurrently(
        lines.sparkSession,
        lambda: _fit_uptake_model(
            _build_examples(purchases, cutoff - period, period, thresholds)
        ),
        lambda: _build_examples(purchases, cutoff, period, thresholds),
    )
    predictions = scoring_examples.select(
        "customer_id",
        "recommended_product_id",
        "recommendation_rank",
        probability.alias("probability"),
        "bought",
    )
    return Forecast(predictions, evaluate_forecast(predictions))


def _build_examples(
    lines: DataFrame, cutoff: date, period: timedelta, thresholds: Thresholds
) -> DataFrame:
    """Build recommendations and features as of ``cutoff``, labelled by whether they were bought in the next period."""
    history = lines.filter(F.col("date") < cutoff).withColumn(
        "recent", F.col("date") >= cutoff - period
    )
    customer_features = history.groupBy("customer_id").agg(
        F.expr("count(*) AS customer_lines"),
        F.expr("count_if(recent) AS recent_customer_lines"),
        F.datediff(F.lit(cutoff), F.max("date")).alias("idle_days"),
    )
    product_features = history.groupBy(
        F.col("product_id").alias("recommended_product_id")
    ).agg(
        F.expr("count(*) AS product_lines"),
        F.expr("count_if(recent) AS recent_product_lines"),
    )
    outcomes = lines.filter(
        (F.col("date") >= cutoff) & (F.col("date") < cutoff + period)
    ).selectExpr(
        "customer_id", "product_id AS recommended_product_id", "true AS bought"
    )
    return materialize(
        recommend_for_customers(history, thresholds)
        .join(customer_features, "customer_id")
        .join(product_features, "recommended_product_id")
        .join(outcomes.distinct(), ["customer_id", "recommended_product_id"], "left")
        .selectExpr(
            "customer_id",
            "recommended_product_id",
            "recommendation_rank",
            "bought IS NOT NULL AS bought",
            *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        )
    )


def _fit_uptake_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over the features.

    Falls back to a Laplace-smoothed purchase rate if all labels are the same.
    """
    example_count, positive_count = examples.selectExpr(
        "count(*)", "count_if(bought)"
    ).first()
    if positive_count in (0, example_count):
        return F.lit((positive_count + 1) / (example_count + 2))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    regression = LogisticRegression(regParam=0.002, maxIter=50)
    model = regression.fit(vectors.selectExpr("features", "double(bought) AS label"))
    # Round the weights to six decimals because their trailing digits depend on summation order.
    terms = (
        f"{weight:.6f}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC from a 10,000-bin histogram, along with the predicted and actual uptake rates."""
    histogram = predictions.groupBy(F.expr("floor(probability * 10000) AS step")).agg(
        F.expr("count_if(bought) AS hits"),
        F.expr("count_if(NOT bought) AS misses"),
        F.expr("sum(probability) AS expected"),
    )
    return histogram.selectExpr(
        "*", "sum(misses) OVER (ORDER BY step) - misses / 2 AS misses_below"
    ).selectExpr(
        "coalesce(sum(hits + misses), 0) AS recommendations",
        "coalesce(sum(hits), 0) AS bought",
        "try_divide(sum(hits * misses_below), double(sum(hits)) * sum(misses)) AS area_under_roc",
        "sum(expected) / sum(hits + misses) AS mean_probability",
        "sum(hits) / sum(hits + misses) AS share_bought",
    )
