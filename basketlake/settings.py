"""Configurable thresholds for association rule mining and recommendations."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Inclusive lower bounds for association rules, and the maximum number of recommendations per customer.

    Thresholds are interpreted as exact decimals, so a rule whose support is exactly
    1/10000 meets ``min_support=0.0001``.
    """

    min_pair_invoices: int = 2
    min_support: float = 0.0001
    min_confidence: float = 0.01
    min_lift: float = 1.0
    list_length: int = 10

    def __post_init__(self) -> None:
        if self.min_pair_invoices < 1 or self.list_length < 1:
            raise ValueError("min_pair_invoices and list_length must be at least 1")
        if not (0 <= self.min_support <= 1 and 0 <= self.min_confidence <= 1):
            raise ValueError("min_support and min_confidence must lie between 0 and 1")
        if self.min_lift < 0:
            raise ValueError("min_lift must not be negative")


DEFAULT_THRESHOLDS = Thresholds()
