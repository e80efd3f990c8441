"""Test that count ratios compare exactly, like Python's Fraction, even where doubles lack the precision."""

import random
from fractions import Fraction

from basketlake.functions.exact import (
    fraction_at_least,
    fraction_sort_key,
    ratio_at_least,
)
from basketlake.operators.affinity import association_rules
from basketlake.operators.affinity_studies import significant_pairs
from basketlake.session import create_small_dataframe

COUNTS_SCHEMA = (
    "product_a string, product_b string, invoices_together bigint, invoices_a bigint, invoices_b bigint,"
    " total_invoices bigint"
)


def test_threshold_is_treated_as_exact_decimal(spark):
    ratios = create_small_dataframe(
        spark, [(7, 100), (7 * 10**16 - 1, 10**18)], "top bigint, bottom bigint"
    )
    assert [
        row[0] for row in ratios.select(ratio_at_least("top", "bottom", 0.07)).collect()
    ] == [True, False]


def test_nearly_equal_fractions(spark):
    rng = random.Random(1)
    rows = [
        (10**12 - rng.randrange(9), 10**12 - rng.randrange(1, 9)) for _ in range(60)
    ] + [(2, 4), (1, 2)]
    fractions = create_small_dataframe(spark, rows, "top bigint, bottom bigint")
    sorted_rows = fractions.orderBy(fraction_sort_key("top", "bottom"), "top").collect()
    assert sorted_rows == sorted(rows, key=lambda row: (Fraction(*row), row[0]))
    threshold = rows[0]
    filtered_rows = fractions.filter(
        fraction_at_least("top", "bottom", *map(str, threshold))
    ).collect()
    assert filtered_rows == [
        row for row in rows if Fraction(*row) >= Fraction(*threshold)
    ]


def test_lift_of_exactly_one_yields_rules_despite_floating_point_error(spark):
    pair_count = 2
    count_a = 10
    count_b = 10
    total = 50
    assert (pair_count / total) / ((count_a / total) * (count_b / total)) < 1
    assert (
        association_rules(
            create_small_dataframe(
                spark, [("a", "b", pair_count, count_a, count_b, total)], COUNTS_SCHEMA
            )
        ).count()
        == 2
    )


def test_chi_square_is_exact_for_counts_in_the_billions(spark):
    count_a = 3 * 10**9
    count_b = 2 * 10**9
    total = 9 * 10**9

    def is_significant(pair_count: int) -> bool:
        denominator = count_a * count_b * (total - count_a) * (total - count_b)
        return Fraction(
            total * (pair_count * total - count_a * count_b) ** 2, denominator
        ) >= Fraction("10.83")

    pair_counts = range(666_727_800, 666_727_900)
    expected = [pair_count for pair_count in pair_counts if is_significant(pair_count)]
    assert 0 < len(expected) < len(pair_counts)
    pairs = create_small_dataframe(
        spark,
        [("a", "b", pair_count, count_a, count_b, total) for pair_count in pair_counts],
        COUNTS_SCHEMA,
    )
    assert (
        sorted(row.invoices_together for row in significant_pairs(pairs).collect())
        == expected
    )


def test_chi_square_threshold_is_inclusive(spark):
    pairs = create_small_dataframe(
        spark, [("a", "b", 2_500_100_000, 5 * 10**9, 5 * 10**9, 10**10)], COUNTS_SCHEMA
    )
    assert significant_pairs(pairs, min_chi_square=16).count() == 1
    assert significant_pairs(pairs, min_chi_square=16.00001).count() == 0
