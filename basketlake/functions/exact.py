"""Exact comparisons of count ratios, avoiding floating-point errors at thresholds.

Arguments are integer SQL expressions. Products are computed in ``decimal(38,0)``, which is
exact for counts of up to a trillion.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def product(*factors: str | int) -> str:
    """Build a SQL expression for the exact product of integers."""
    return (
        "(" + " * ".join(f"CAST({factor} AS decimal(38,0))" for factor in factors) + ")"
    )


def ratio_at_least(numerator: str, denominator: str, threshold: float) -> Column:
    """Check whether numerator / denominator >= threshold, treating the threshold as an exact decimal."""
    fraction = Fraction(str(threshold))
    return F.expr(
        f"{product(numerator, fraction.denominator)} >= {product(denominator, fraction.numerator)}"
    )


def _integer_div_sql(numerator: str, denominator: str) -> str:
    return f"CAST(({numerator} - {numerator} % {denominator}) / {denominator} AS decimal(38,0))"


def fraction_at_least(
    left_num: str, left_den: str, right_num: str, right_den: str
) -> Column:
    """Check whether left_num / left_den >= right_num / right_den when cross-multiplying would overflow.

    Compares integer quotients first, then remainders, so only ``left_den * right_den`` must fit the decimal type.
    """
    left = f"struct({_integer_div_sql(left_num, left_den)}, {product(f'{left_num} % {left_den}', right_den)})"
    right = f"struct({_integer_div_sql(right_num, right_den)}, {product(f'{right_num} % {right_den}', left_den)})"
    return F.expr(f"{left} >= {right}")


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build a sort key that orders fractions exactly and is identical for equivalent fractions.

    Distinct fractions with denominators below 10^12 differ within their first 25 decimal places.
    """
    fractional_digits = _integer_div_sql(
        product(f"{numerator} % {denominator}", 10**25), denominator
    )
    return F.expr(
        f"struct({_integer_div_sql(numerator, denominator)}, {fractional_digits})"
    )
