"""Build baskets of distinct products per invoice and compute the exact counts used for affinity metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.affinity import (
    PAIR_KEY,
    association_rules,
    is_frequent,
    with_product_counts,
)
from basketlake.operators.consolidation import PARTITION_COLUMN, repartition_by_group
from basketlake.operators.frames import number_rows
from basketlake.operators.tiles import tiled_join
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.scratch import (
    LookupTable,
    materialize,
    materialize_with_metrics,
)

LINES_PER_PAGE = 10_000
MAX_SHORT_BASKET = 512
# Below this invoice count, the extra jobs that index the products cost more than they save.
MIN_INVOICES_TO_NUMBER = 100_000


class Baskets:
    """Baskets built from sales lines, materialized once and reused for all counts.

    Lines are grouped by invoice and page (a range of ``LINES_PER_PAGE`` line numbers), which bounds the group size
    regardless of invoice length. Nearly all invoices are *short*: they have few products, whatever their line
    numbers, and their pairs are generated from a single row. *Long* invoices are exploded to one row per product
    and paired with a distributed tiled join. Both paths are exact, and no basket is truncated or dropped.

    With ``by``, each combination of those non-null columns is a separate segment with its own totals.
    An invoice with no products is an empty basket and still counts toward ``invoice_count``.
    Set ``stored`` if the lines are materialized; they are then counted up front to reduce shuffle size.
    """

    def __init__(self, lines: DataFrame, by: Sequence[str] = (), stored: bool = False):
        self.by, self._stored = list(by), stored
        self._key = key = [*by, "invoice_id"]
        items = lines.filter("invoice_id IS NOT NULL").selectExpr(
            *key, f"coalesce(line_number div {LINES_PER_PAGE}, 0) AS page", "product_id"
        )
        if stored:
            by_page = repartition_by_group(items, [*key, "page"]).groupBy(
                *key, "page", PARTITION_COLUMN
            )
        else:
            # Deduplication spreads an invoice's lines across partitions, so partial aggregation would not help.
            by_page = items.repartition(*key, "page").groupBy(*key, "page")
        pages, metrics = materialize_with_metrics(
            by_page.agg(F.expr("sort_array(collect_set(product_id)) AS products")).drop(
                PARTITION_COLUMN
            ),
            pages="count(*)",
            paged="count_if(page <> 0)",
            long=f"count_if(size(products) > {MAX_SHORT_BASKET})",
        )
        self._short, self._long = pages, None
        self._invoices = pages.select(*key)
        self.invoice_count = metrics["pages"]
        if metrics["paged"] or metrics["long"]:
            basket_sizes = pages.select(*key, F.size("products").alias("size"))
            if metrics["paged"]:
                basket_sizes = basket_sizes.groupBy(*key).agg(
                    F.sum("size").alias("size")
                )
            long_invoices = LookupTable(
                basket_sizes.filter(f"size > {MAX_SHORT_BASKET}").drop("size")
            )
            self._short = pages.join(
                long_invoices.for_join(long_invoices.rows), key, "left_anti"
            )
            if metrics["paged"]:
                products = F.expr(
                    "sort_array(array_distinct(flatten(collect_list(products)))) AS products"
                )
                self._short = materialize(self._short.groupBy(*key).agg(products))
            self._long = materialize(
                self._unpacked(
                    pages.join(
                        long_invoices.for_join(long_invoices.rows), key, "left_semi"
                    )
                ).distinct()
            )
            self._invoices = self._short.select(*key).unionByName(long_invoices.rows)
            if metrics["paged"]:
                self.invoice_count = self._invoices.count()

    def _unpacked(self, pages: DataFrame) -> DataFrame:
        return pages.selectExpr(*self._key, "explode(products) AS product_id")

    def items(self) -> DataFrame:
        """Return one row per invoice and product."""
        short_items = self._unpacked(self._short)
        return (
            short_items if self._long is None else short_items.unionByName(self._long)
        )

    @cached_property
    def _product_counts(self) -> LookupTable:
        counts = (
            self.items()
            .groupBy(*self.by, "product_id")
            .agg(F.expr("count(*) AS invoice_count"))
        )
        if not self.by:
            return LookupTable(
                counts.selectExpr("*", f"{self.invoice_count}L AS total_invoices")
            )
        return LookupTable(
            counts.join(
                self._invoices.groupBy(*self.by).agg(
                    F.expr("count(*) AS total_invoices")
                ),
                self.by,
            )
        )

    def product_counts(self) -> DataFrame:
        """Return each product's ``invoice_count`` and its segment's ``total_invoices``, materialized on first use."""
        return self._product_counts.rows

    def frequent_products(self, min_invoices: int, min_support: float = 0) -> DataFrame:
        """Return the products that meet both thresholds. By the Apriori property, frequent itemsets contain only these."""
        frequent = self.product_counts().filter(
            is_frequent(min_invoices, min_support, "invoice_count")
        )
        return frequent.select(*self.by, "product_id")

    def together(self, needed: DataFrame | None = None) -> DataFrame:
        """Return the co-occurrence count (``invoices_together``) of each product pair that shares an invoice.

        ``needed`` is the subset of products from ``product_counts`` that the caller requires. If it is small enough
        to broadcast, pairs containing any other product are filtered out before aggregation.
        """
        pairs = self._short.selectExpr(
            *self.by, "products", "posexplode(products) AS (place, product_a)"
        ).selectExpr(
            *self.by,
            "product_a",
            "explode(slice(products, place + 2, size(products))) AS product_b",
        )
        long_items = self._long
        if needed is not None and (
            self._product_counts.is_small or LookupTable(needed).is_small
        ):
            for side in PAIR_KEY:
                product_filter = F.broadcast(
                    needed.withColumnRenamed("product_id", side)
                )
                pairs = pairs.join(product_filter, product_filter.columns, "left_semi")
            if long_items is not None:
                long_items = long_items.join(
                    F.broadcast(needed), needed.columns, "left_semi"
                )
        if long_items is not None:
            left, right = (
                long_items.withColumnRenamed("product_id", side) for side in PAIR_KEY
            )
            long_pairs = tiled_join(left, right, self._key).filter(
                "product_a < product_b"
            )
            pairs = pairs.unionByName(long_pairs.drop("invoice_id"))
        if (
            self._stored
            and self.invoice_count >= MIN_INVOICES_TO_NUMBER
            and self._product_counts.is_small
        ):
            return self._counted_as_numbers(pairs)
        return pairs.groupBy(*self.by, *PAIR_KEY).agg(
            F.expr("count(*) AS invoices_together")
        )

    def _counted_as_numbers(self, pairs: DataFrame) -> DataFrame:
        """Count pairs by a packed integer key, which shuffles about half as many bytes as two product codes."""
        products = self.product_counts().select("product_id").distinct()
        index = materialize(number_rows(products, [], ["product_id"], "number"))
        index_a, index_b = (
            F.broadcast(index.selectExpr(f"product_id {side}", f"number _{side}"))
            for side in PAIR_KEY
        )
        counts = (
            pairs.join(index_a, "product_a")
            .join(index_b, "product_b")
            .groupBy(*self.by, F.expr(f"_product_a * {2**32} + _product_b AS _pair"))
            .agg(F.expr("count(*) AS invoices_together"))
            .selectExpr(
                "*",
                f"_pair div {2**32} AS _product_a",
                f"_pair % {2**32} AS _product_b",
            )
        )
        decoded = counts.join(index_a, "_product_a", "left").join(
            index_b, "_product_b", "left"
        )
        return decoded.select(*self.by, *PAIR_KEY, "invoices_together")

    def pair_counts(self, needed: DataFrame | None = None) -> DataFrame:
        """Return the pairs from ``together`` with their co-occurrence, per-product and total invoice counts."""
        return self.with_counts(self.together(needed))

    def with_counts(self, together: DataFrame) -> DataFrame:
        """Add per-product and total invoice counts to pairs from these baskets."""
        return with_product_counts(
            together, self._product_counts.for_join(self.product_counts()), self.by
        )

    def frequent_pairs(self, min_invoices: int, min_support: float = 0) -> DataFrame:
        """Return the pairs that meet both ``min_invoices`` and ``min_support``."""
        pairs = self.pair_counts(self.frequent_products(min_invoices, min_support))
        return pairs.filter(is_frequent(min_invoices, min_support))

    def rules(self, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        """Return the directed association rules that meet the thresholds."""
        pairs = self.frequent_pairs(
            thresholds.min_pair_invoices, thresholds.min_support
        )
        return association_rules(pairs, thresholds, self.by)
