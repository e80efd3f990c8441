"""Read-only data quality audits for ingested and published datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.contracts import contract
from basketlake.functions.sales import LINE_KEY, MASTER_JOIN_KEYS
from basketlake.operators.frames import union_all
from basketlake.operators.lines import (
    get_current_lines,
    filter_posted_after,
    version_order_sql,
)
from basketlake.operators.quality import (
    allowed_values,
    evaluate,
    foreign_key,
    unique_compound_key,
    unique_key,
)
from basketlake.operators.recommend import holdings
from basketlake.storage.scratch import LookupTable


def find_duplicate_keys(dataset: str, bronze_df: DataFrame) -> DataFrame:
    """Count the duplicate keys in each run, and how many of them have conflicting rows."""
    return (
        bronze_df.groupBy(*bronze_df.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("_pipeline_run_id", *contract("bronze", dataset).key)
        .agg(F.expr("sum(copies) AS row_count"), F.expr("count(*) AS variants"))
        .groupBy(
            F.lit(dataset).alias("dataset"), F.col("_pipeline_run_id").alias("run_id")
        )
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(*) AS key_count"),
            F.expr("count_if(row_count > 1) AS duplicate_keys"),
            F.expr("count_if(variants > 1) AS conflicting_keys"),
        )
    )


def extract_foreign_keys(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot the non-null customer, recipient and product keys into (``master``, ``orphan_key``) rows."""
    stack_args = ", ".join(
        f"'{master}', {column}" for master, (column, _) in MASTER_JOIN_KEYS.items()
    )
    stacked = sales.selectExpr(
        *extra_columns,
        f"stack({len(MASTER_JOIN_KEYS)}, {stack_args}) AS (master, orphan_key)",
    )
    return stacked.filter("orphan_key IS NOT NULL")


def filter_orphans(
    foreign_keys: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Filter the output of ``extract_foreign_keys``, or an aggregate of it, to keys missing from their master table."""
    master_keys = union_all(
        masters[master].selectExpr(f"'{master}' AS master", f"{key} AS orphan_key")
        for master, (_, key) in MASTER_JOIN_KEYS.items()
    )
    return foreign_keys.join(master_keys, ["master", "orphan_key"], "left_anti")


def find_orphan_keys(
    bronze_sales: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys in each run's sales that are missing from their master table.

    Distinct keys are checked first, so only rows with an orphan key are shuffled.
    """
    orphans = LookupTable(
        filter_orphans(extract_foreign_keys(bronze_sales).distinct(), masters)
    )
    return (
        extract_foreign_keys(bronze_sales, "_pipeline_run_id AS run_id", "nu_factura")
        .join(orphans.for_join(orphans.rows), ["master", "orphan_key"], "left_semi")
        .groupBy("run_id", "master", "orphan_key")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT nu_factura) AS invoice_count"),
        )
    )


def find_hierarchy_mismatches(
    bronze_products: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return the products in each snapshot that have no hierarchy row or a mismatched hierarchy code."""
    codes = hierarchy.selectExpr(
        "cd_numero_material product_id",
        "cd_jerarquia_completa hierarchy_code",
        "true known",
    )
    return (
        bronze_products.selectExpr(
            "_ingested_at snapshot_at",
            "cd_numero_material product_id",
            "cd_jerarquia_productos product_code",
        )
        .join(codes, "product_id", "left")
        .filter("known IS NULL OR product_code <> hierarchy_code")
        .selectExpr(
            "snapshot_at",
            "product_id",
            "if(known, 'code_mismatch', 'no_hierarchy') AS problem",
            "product_code",
            "hierarchy_code",
        )
        .distinct()
    )


def run_lineage(bronze_sales: DataFrame) -> DataFrame:
    """Summarize each run, including how many lines it ingested first and how many of its versions are still current."""
    per_line_and_run = bronze_sales.groupBy(
        *LINE_KEY, F.col("_pipeline_run_id").alias("run_id")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(_ingested_at) AS ingested_at"),
        F.expr("max(_extract_type = 'full') AS full_extract"),
        F.expr("min(ts_movimiento) AS first_ts"),
        F.expr("max(ts_movimiento) AS last_ts"),
        F.expr(f"max({version_order_sql(bronze_sales)}) AS version"),
    )
    line_window = f"PARTITION BY {', '.join(LINE_KEY)}"
    return (
        per_line_and_run.selectExpr(
            "*",
            f"ingested_at = min(ingested_at) OVER ({line_window}) AS is_first",
            f"row_number() OVER ({line_window} ORDER BY version DESC, run_id) = 1 AS is_current",
        )
        .groupBy("run_id")
        .agg(
            F.expr("min(ingested_at) AS ingested_at"),
            F.expr("max(full_extract) AS full_extract"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(*) AS line_count"),
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            F.expr("count_if(is_first) AS new_lines"),
            F.expr("count_if(is_current) AS current_lines"),
        )
    )


def completeness_by_run(
    bronze_df: DataFrame,
    columns: Sequence[str],
    min_z_score: float = 5.0,
    min_increase: float = 0.2,
) -> DataFrame:
    """Compare each column's null rate in each run with its null rate across all other runs.

    A column that an export silently stops populating passes all schema and key checks. It is flagged as
    ``suspicious`` if its null rate exceeds the baseline by at least ``min_increase`` and a two-proportion z-test
    reaches ``min_z_score``. The first threshold ignores trivial changes in large runs, the second noise in small runs.
    """
    per_run = bronze_df.groupBy(F.col("_pipeline_run_id").alias("run_id")).agg(
        F.expr("count(*) AS row_count"),
        *(F.count_if(F.isnull(column)).alias(column) for column in columns),
    )
    # Each window partition has only one row per run.
    null_counts = per_run.unpivot(
        ["run_id", "row_count"], list(columns), "column_name", "null_rows"
    ).selectExpr(
        "*",
        "sum(row_count) OVER (PARTITION BY column_name) - row_count AS other_rows",
        "sum(null_rows) OVER (PARTITION BY column_name) - null_rows AS other_nulls",
    )
    run_rate = F.expr("null_rows / row_count")
    baseline_rate = F.try_divide("other_nulls", "other_rows")
    pooled_rate = F.expr("(null_rows + other_nulls) / (row_count + other_rows)")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.expr("1 / row_count + try_divide(1, other_rows)")
    )
    is_significant = (
        F.try_divide(run_rate - baseline_rate, F.sqrt(variance)) >= min_z_score
    )
    return null_counts.select(
        "run_id",
        "column_name",
        "row_count",
        "null_rows",
        run_rate.alias("null_share"),
        baseline_rate.alias("usual_null_share"),
        (is_significant & (run_rate - baseline_rate >= min_increase))
        .eqNullSafe(True)
        .alias("suspicious"),
    )


def diff_lines(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] | None = None,
    how: str = "full",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the differences between two sets of current lines as ``old`` and ``new`` structs, null where missing.

    Compares ``columns``, which defaults to the source columns. ``how="right"`` ignores lines missing from ``new``.
    ``within`` lists extra join keys that are determined by the line key and on which both sides are co-partitioned.
    """
    values = ", ".join(
        f"`{name}`"
        for name in columns or contract("source", "ventas").columns
        if name not in LINE_KEY
    )
    return (
        old.selectExpr(*LINE_KEY, *within, f"struct({values}) AS old")
        .join(
            new.selectExpr(*LINE_KEY, *within, f"struct({values}) AS new"),
            [*LINE_KEY, *within],
            how,
        )
        .filter("old IS DISTINCT FROM new")
    )


def reconcile(source_versions: DataFrame, bronze_versions: DataFrame) -> DataFrame:
    """Return the lines that are missing from the lake, purged from the source, or different between the two."""
    return diff_lines(
        get_current_lines(bronze_versions), get_current_lines(source_versions)
    ).selectExpr(
        *LINE_KEY,
        "CASE WHEN old IS NULL THEN 'missing_in_lake' WHEN new IS NULL THEN 'missing_in_source'"
        " WHEN old.ts_movimiento IS DISTINCT FROM new.ts_movimiento THEN 'other_version'"
        " ELSE 'other_values' END AS status",
        "new.ts_movimiento AS source_ts",
        "old.ts_movimiento AS lake_ts",
        "new.vr_venta_soles_sin_flete AS source_revenue",
        "old.vr_venta_soles_sin_flete AS lake_revenue",
    )


def cursor_backlog(control: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each cursor's ``pending_rows`` and next watermark (``candidate``) in a single pass over sales.

    The control table has only one row per load, so its watermarks are collected to the driver. Each sale is bucketed
    by the latest watermark before it, and a cursor's backlog is the sum of its own bucket and all later ones.
    """
    watermarks = [
        row[0] for row in control.select("last_processed_at").distinct().collect()
    ]
    min_watermark = None if None in watermarks else min(watermarks, default=None)
    watermark_array = F.lit(
        [str(watermark) for watermark in watermarks if watermark]
    ).cast("array<timestamp_ntz>")
    previous_watermark = F.array_max(
        F.filter(watermark_array, lambda watermark: watermark < F.col("ts_movimiento"))
    )
    buckets = (
        filter_posted_after(versions, min_watermark)
        .groupBy(previous_watermark.alias("last_processed_at"))
        .agg(F.expr("count(*) AS sales"), F.expr("max(ts_movimiento) AS latest"))
    )
    # This unpartitioned window covers only two rows per cursor.
    window = "OVER (ORDER BY last_processed_at DESC NULLS LAST)"
    backlog_exprs = (
        f"coalesce(sum(sales) {window}, 0) AS pending_rows",
        f"max(latest) {window} AS candidate",
    )
    combined = control.unionByName(buckets, allowMissingColumns=True)
    return (
        combined.selectExpr("*", *backlog_exprs)
        .filter("sales IS NULL")
        .drop("sales", "latest")
    )


def audit_dataset(
    layer: str, dataset: str, df: DataFrame, violation_sql: str
) -> DataFrame:
    """Return a one-row summary counting rows, key violations, null cells and rows that match ``violation_sql``."""
    dataset_contract = contract(layer, dataset)
    null_key_sql = " OR ".join(f"`{column}` IS NULL" for column in dataset_contract.key)
    null_count_sql = " + ".join(
        f"int(`{column}` IS NULL)" for column in dataset_contract.columns
    )
    per_key = df.groupBy(*dataset_contract.key).agg(
        F.expr("count(*) AS key_rows"),
        F.expr(f"sum({null_count_sql}) AS nulls"),
        F.expr(f"count_if({violation_sql}) AS broken"),
    )
    return per_key.selectExpr(
        f"'{dataset}' AS dataset",
        "coalesce(sum(key_rows), 0) AS row_count",
        "count_if(key_rows > 1) AS duplicate_keys",
        f"coalesce(sum(key_rows) FILTER (WHERE {null_key_sql}), 0) AS null_key_rows",
        "coalesce(sum(nulls), 0) AS null_cells",
        "coalesce(sum(broken), 0) AS broken_rows",
    )


def audit_gold(
    gold: Mapping[str, DataFrame], lines: DataFrame, list_length: int
) -> DataFrame:
    """Audit the keys and invariants of the four Gold datasets, using ``lines`` to find products customers already own."""
    owned = holdings(lines).selectExpr(
        "customer_id", "product_id AS recommended_product_id", "true AS owned"
    )
    flagged_recommendations = gold["recommendations"].join(
        owned, ["customer_id", "recommended_product_id"], "left"
    )
    violations = {
        "sales_summary": "quantity < 0 OR revenue < 0",
        "product_pairs": "product_a >= product_b OR confidence_a_to_b NOT BETWEEN support AND 1"
        " OR confidence_b_to_a NOT BETWEEN support AND 1",
        "recommendations": f"owned OR recommendation_rank NOT BETWEEN 1 AND {list_length}",
        "customer_360": "first_purchase_date > last_purchase_date",
    }
    datasets = {**gold, "recommendations": flagged_recommendations}
    return union_all(
        audit_dataset("gold", name, datasets[name], condition)
        for name, condition in violations.items()
    )


def check_declared_constraints(
    layer: str, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate the unique key, foreign key and allowed-value constraints declared in each dataset's contract."""
    rules, reports = [], []
    for name, df in datasets.items():
        dataset_contract = contract(layer, name)
        if len(dataset_contract.key) > 1:
            reports.append(
                unique_compound_key(f"unique_{name}", df, dataset_contract.key)
            )
        else:
            rules.append(unique_key(f"unique_{name}", df, dataset_contract.key))
        for column, parent in dataset_contract.foreign_keys.items():
            (key,) = contract(layer, parent).key
            rules.append(
                foreign_key(f"fk_{name}_{parent}", df, column, datasets[parent], key)
            )
        for column, values in dataset_contract.allowed_values.items():
            rules.append(allowed_values(f"values_{name}_{column}", df, column, values))
    return union_all([evaluate(rules), *reports] if rules else reports)
