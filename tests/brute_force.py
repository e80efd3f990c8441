"""Pure-Python reference implementations of product pairs, association rules and recommendations for small inputs."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

from basketlake.settings import Thresholds
from tests.awkward_tables import EDGE_CASE_CODES

Purchase = tuple[str | None, list[str | None]]


def random_purchases(seed: int, count: int = 120) -> list[Purchase]:
    """Generate baskets with null customers and products, duplicate products and ids that sort differently as numbers."""
    rng = random.Random(seed)
    products = [None, *EDGE_CASE_CODES, *map(str, range(20, 40))]
    weights = [1 / (1 + rank) for rank in range(len(products))]
    customers = [None, "", *(f"C{number}" for number in range(30))]
    return [
        (rng.choice(customers), rng.choices(products, weights, k=rng.randint(1, 9)))
        for _ in range(count)
    ]


def count_itemsets(purchases: list[Purchase], size: int) -> Counter:
    baskets = (sorted(set(products) - {None}) for _, products in purchases)
    return Counter(
        itemset
        for basket in baskets
        for itemset in itertools.combinations(basket, size)
    )


def pairs(purchases: list[Purchase]) -> list[tuple]:
    """Return each product pair with its invoice count, support, both confidences and lift. Ratios are exact fractions."""
    invoice_count = len(purchases)
    product_counts = {
        product: count for (product,), count in count_itemsets(purchases, 1).items()
    }
    return [
        (
            a,
            b,
            pair_count,
            *(
                Fraction(pair_count) / denominator
                for denominator in (invoice_count, product_counts[a], product_counts[b])
            ),
        )
        + (Fraction(pair_count * invoice_count, product_counts[a] * product_counts[b]),)
        for (a, b), pair_count in count_itemsets(purchases, 2).items()
    ]


def rule_scores(
    purchases: list[Purchase], thresholds: Thresholds
) -> dict[tuple[str, str], float]:
    bounds = [
        Fraction(str(bound))
        for bound in (
            thresholds.min_support,
            thresholds.min_confidence,
            thresholds.min_lift,
        )
    ]
    return {
        (antecedent, consequent): float(confidence * lift) * math.log1p(pair_count)
        for a, b, pair_count, support, confidence_ab, confidence_ba, lift in pairs(
            purchases
        )
        for antecedent, consequent, confidence in (
            (a, b, confidence_ab),
            (b, a, confidence_ba),
        )
        if pair_count >= thresholds.min_pair_invoices
        and all(
            value >= bound
            for value, bound in zip((support, confidence, lift), bounds, strict=True)
        )
    }


def recommendations(purchases: list[Purchase], thresholds: Thresholds) -> list[tuple]:
    """Return (customer, recommended product, rank, score, supporting product) rows."""
    scores = rule_scores(purchases, thresholds)
    products_by_customer = defaultdict(set)
    for customer, products in purchases:
        if customer is not None:
            products_by_customer[customer].update(products)
    rows = []
    for customer, products in products_by_customer.items():
        best_antecedents = {}
        for antecedent, consequent in sorted(
            scores, key=lambda rule: (-round(scores[rule], 9), rule[1], rule[0])
        ):
            if antecedent in products and consequent not in products:
                best_antecedents.setdefault(consequent, antecedent)
        for rank, (consequent, antecedent) in enumerate(
            list(best_antecedents.items())[: thresholds.list_length], start=1
        ):
            rows.append(
                (customer, consequent, rank, scores[antecedent, consequent], antecedent)
            )
    return rows
