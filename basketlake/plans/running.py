"""Incrementally maintained aggregates. Applying batches of line versions is idempotent and order-independent.

Each class stores the current lines alongside its result, so it can retract corrected values and ignore
duplicates. ``apply`` stages its writes in a store and leaves the commit to the caller, which may be a
scheduled job or a streaming query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.sales import LINE_KEY
from basketlake.operators.affinity import (
    PAIR_KEY,
    association_rules,
    with_product_counts,
)
from basketlake.operators.baskets import Baskets
from basketlake.operators.consolidation import (
    PARTITION_COLUMN,
    get_partitioned_current_lines,
    choose_partition_count,
)
from basketlake.operators.lines import (
    with_movement_type,
    filter_sales,
    get_previous_lines,
    supersedes,
    get_version_columns,
)
from basketlake.operators.recommend import RuleIndex
from basketlake.operators.summaries import format_profiles
from basketlake.operators.tiles import tiled_join
from basketlake.session import run_concurrently
from basketlake.settings import DEFAULT_THRESHOLDS, Thresholds
from basketlake.storage.keyed import KeyedTable
from basketlake.storage.scratch import materialize
from basketlake.storage.store import Store


class CurrentLines(KeyedTable):
    """The latest version of each invoice line with its movement type, optionally projected to ``columns``."""

    def __init__(self, store: Store, columns: Sequence[str] | None = None):
        super().__init__(store, "lines", LINE_KEY)
        self.columns = columns

    def apply(self, versions: DataFrame) -> DataFrame:
        """Upsert a batch and return only new or changed lines, with their old values in the ``previous`` struct."""
        num_partitions = choose_partition_count(versions)
        incoming = get_partitioned_current_lines(
            with_movement_type(versions), num_partitions
        ).drop(PARTITION_COLUMN)
        if self.columns is not None:
            incoming = incoming.select(
                *LINE_KEY,
                *get_version_columns(versions),
                *self.columns,
                "movement_type",
            )
        values = F.struct(
            *(column for column in incoming.columns if column not in LINE_KEY)
        )
        has_changed = ~values.eqNullSafe(F.col("previous"))
        return self.upsert(
            self.with_previous(incoming).filter(supersedes(incoming) & has_changed),
            tasks=num_partitions,
        )


def to_sales_deltas(changes: DataFrame) -> DataFrame:
    """Convert changed lines to sale line additions (``sign`` 1) and retractions (``sign`` -1)."""
    additions = filter_sales(changes)
    retractions = filter_sales(get_previous_lines(changes))
    return additions.withColumn("sign", F.lit(1)).unionByName(
        retractions.withColumn("sign", F.lit(-1))
    )


class IncrementalPairs:
    """Incrementally maintained pair counts, product counts and total invoice count."""

    def __init__(self, store: Store, lines: CurrentLines | None = None):
        self.store = store
        self.lines = lines or CurrentLines(store, ["cd_numero_material"])
        self.pairs = KeyedTable(store, "pair_counts", PAIR_KEY)
        self.products = KeyedTable(store, "product_counts", ["product_id"])

    def apply(self, versions: DataFrame) -> DataFrame:
        """Apply a batch and return pairs whose ``invoices_together`` changed, with the old count in ``previous``."""
        return self.follow(self.lines.apply(versions))

    def follow(self, changes: DataFrame) -> DataFrame:
        """Like ``apply``, but for changes already upserted into ``lines``."""
        pair_deltas, product_deltas, invoice_delta = (
            self._count_changes(changes)
            if self.pairs.exists
            else self._first_counts(changes)
        )
        changed_pairs, _ = run_concurrently(
            self.store.spark,
            lambda: self.pairs.add(pair_deltas, count="invoices_together"),
            lambda: self.products.add(product_deltas, count="invoice_count"),
        )
        self.store.notes["total_invoices"] = (
            self.store.notes.get("total_invoices", 0) + invoice_delta
        )
        return changed_pairs

    def with_counts(self, pairs: DataFrame) -> DataFrame:
        """Enrich pairs with the current per-product and total invoice counts."""
        total = F.lit(self.store.notes["total_invoices"]).cast("bigint")
        return with_product_counts(
            pairs, self.products.read().withColumn("total_invoices", total)
        )

    def read(self) -> DataFrame:
        return self.with_counts(self.pairs.read())

    @staticmethod
    def _first_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        baskets = Baskets(filter_sales(lines))
        product_counts = (
            baskets.items()
            .groupBy("product_id")
            .agg(F.expr("count(*) AS invoice_count"))
        )
        return baskets.together(), product_counts, baskets.invoice_count

    def _count_changes(self, changes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Compute count deltas. Pairing only added or removed products keeps updates to large invoices cheap."""
        current_lines = filter_sales(
            self.lines.read(wanted=changes.select("nu_factura"))
        )
        lines = current_lines.selectExpr(
            "invoice_id", "product_id", "1 AS now", "1 AS before"
        ).unionByName(
            to_sales_deltas(changes).selectExpr(
                "invoice_id", "product_id", "0 AS now", "-sign AS before"
            )
        )
        basket_items = materialize(
            lines.groupBy("invoice_id", "product_id").agg(
                F.expr("int(sum(now) > 0) AS now"),
                F.expr("int(sum(before) > 0) AS before"),
            )
        )
        non_null_items = basket_items.filter("product_id IS NOT NULL")
        changed_items = non_null_items.filter("now <> before")
        partner_items = non_null_items.selectExpr(
            "invoice_id",
            "product_id partner",
            "now partner_now",
            "before partner_before",
        )
        pair_deltas = (
            tiled_join(changed_items, partner_items, ["invoice_id"])
            .filter("partner_now = partner_before OR product_id < partner")
            .groupBy(
                F.expr("least(product_id, partner) product_a"),
                F.expr("greatest(product_id, partner) product_b"),
            )
            .agg(
                F.expr(
                    "sum(now * partner_now - before * partner_before) AS invoices_together"
                )
            )
            .filter("invoices_together <> 0")
        )
        product_deltas = changed_items.groupBy("product_id").agg(
            F.expr("sum(now - before) AS invoice_count")
        )
        invoice_deltas = basket_items.groupBy("invoice_id").agg(
            F.expr("max(now) - max(before) AS change")
        )
        return (
            pair_deltas,
            product_deltas.filter("invoice_count <> 0"),
            invoice_deltas.agg(F.sum("change")).first()[0] or 0,
        )


class IncrementalProfiles:
    """Incrementally maintained customer profiles with exact distinct counts and first and last purchase dates.

    These aggregates do not support retraction, so line counts are tracked for each customer's invoices,
    products and days. The cost of a batch is therefore the same for large and small customers.
    """

    _COLUMNS = (
        "fc_movimiento",
        "cd_solicitante",
        "cd_numero_material",
        "ct_facturada_signo",
        "vr_venta_soles_sin_flete",
    )
    _TOTALS = ("invoice_count", "products_purchased", "total_quantity", "total_revenue")

    def __init__(self, store: Store):
        self.lines = CurrentLines(store, self._COLUMNS)
        self.tallies = KeyedTable(store, "tallies", ["customer_id", "facet", "value"])
        self.profiles = KeyedTable(store, "profiles", ["customer_id"])

    def apply(self, versions: DataFrame) -> None:
        self.follow(self.lines.apply(versions))

    def follow(self, changes: DataFrame) -> None:
        """Like ``apply``, but for changes already upserted into ``lines``."""
        sales_deltas = to_sales_deltas(changes).filter("customer_id IS NOT NULL")
        unpivot_expr = "stack(3, 'invoice', invoice_id, 'product', product_id, 'day', string(unix_date(date)))"
        updated_counts = self.tallies.add(
            sales_deltas.selectExpr(
                "customer_id", f"{unpivot_expr} AS (facet, value)", "sign"
            )
            .filter("value IS NOT NULL")
            .groupBy("customer_id", "facet", "value")
            .agg(F.expr("sum(sign) AS lines"))
            .filter("lines <> 0"),
            count="lines",
        )
        distinct_deltas = updated_counts.selectExpr(
            "customer_id",
            "facet",
            "int(lines > 0) - int(previous IS NOT NULL) AS change",
        )
        purchase_days = self.tallies.read(
            sales_deltas.select("customer_id"), within=F.col("facet") == "day"
        )
        contributions = sales_deltas.select(
            "customer_id", "sign", "quantity", "revenue"
        )
        for df in (
            distinct_deltas,
            purchase_days.selectExpr(
                "customer_id", "date_from_unix_date(int(value)) AS day"
            ),
        ):
            contributions = contributions.unionByName(df, allowMissingColumns=True)
        profile_updates = contributions.groupBy("customer_id").agg(
            F.expr("min(day) AS first_purchase_date"),
            F.expr("max(day) AS last_purchase_date"),
            F.expr("sum(sign) AS line_count"),
            F.expr("sum(if(facet = 'invoice', change, 0)) AS invoice_count"),
            F.expr("sum(if(facet = 'product', change, 0)) AS products_purchased"),
            F.expr(
                "coalesce(sum(if(sign > 0, quantity, -quantity)), 0) AS total_quantity"
            ),
            F.expr(
                "coalesce(sum(if(sign > 0, revenue, -revenue)), 0) AS total_revenue"
            ),
        )
        self.profiles.add(profile_updates, count="line_count", summed=self._TOTALS)

    def read(self) -> DataFrame:
        return format_profiles(self.profiles.read())

    def holdings(self) -> DataFrame:
        """Return the distinct products purchased by each customer."""
        return self.tallies.read(within=F.col("facet") == "product").selectExpr(
            "customer_id", "value AS product_id"
        )


class IncrementalRecommendations:
    """Recommendations from pair counts and purchases maintained from the same lines, without scanning the history.

    A new invoice changes the total invoice count and thus every rule, so recommendations are always recomputed.
    The cost scales with distinct product pairs and customer purchases, which plateau long before sales volume does.
    """

    def __init__(self, store: Store):
        self.store = store
        self.profiles = IncrementalProfiles(store)
        self.pairs = IncrementalPairs(store, self.profiles.lines)

    def apply(self, versions: DataFrame) -> None:
        changes = self.profiles.lines.apply(versions)
        run_concurrently(
            self.store.spark,
            lambda: self.pairs.follow(changes),
            lambda: self.profiles.follow(changes),
        )

    def recommend(self, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
        rule_index = RuleIndex(association_rules(self.pairs.read(), thresholds))
        return rule_index.recommend(self.profiles.holdings(), thresholds.list_length)
