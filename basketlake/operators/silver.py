"""Silver layer: dimension tables, the calendar and the denormalised sales fact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.parsing import parse_date, parse_number, parse_utc_time
from basketlake.functions.sales import MASTER_JOIN_KEYS, MEASURES
from basketlake.functions.times import to_utc_ntz
from basketlake.operators.consolidation import PARTITION_COLUMN, MonthlyLines
from basketlake.operators.lines import with_movement_type
from basketlake.session import run_concurrently
from basketlake.storage.scratch import LookupTable

# Dimension attributes that are denormalised onto every fact row.
PARTY_ATTRIBUTES = ("nm_nombre_1", "nm_cliente_2", "ds_ciudad", "cd_region", "cd_pais")
PRODUCT_ATTRIBUTES = (
    "ds_texto_breve_material",
    "cd_tipo_material",
    "cd_grupo_mercancias",
    "nm_marca",
    *(
        f"{prefix}_jerarquia_nivel_{level}"
        for level in (1, 2, 3)
        for prefix in ("cd", "ds")
    ),
)


def build_product_dimension(products: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Join products to their hierarchy, suffixing shared non-key columns with their source table."""
    join_key = "cd_numero_material"
    shared_columns = set(products.columns) & set(hierarchy.columns) - {join_key}
    return products.withColumnsRenamed(
        {name: f"{name}_product" for name in shared_columns}
    ).join(
        hierarchy.withColumnsRenamed(
            {name: f"{name}_hierarchy" for name in shared_columns}
        ),
        join_key,
    )


def get_sales_years(lines: DataFrame) -> DataFrame:
    """Return each ``year`` with sales and its range of business dates, ``first_day`` to ``last_day``."""
    days = lines.selectExpr("CAST(fc_movimiento AS date) AS day").filter(
        "day IS NOT NULL"
    )
    return days.groupBy(F.year("day").alias("year")).agg(
        F.expr("min(day) first_day"), F.expr("max(day) last_day")
    )


def filter_holidays_by_year(holidays: DataFrame, years: DataFrame) -> DataFrame:
    """Filter holidays to the years that have sales."""
    return holidays.join(years, F.year("date") == F.col("year"), "left_semi")


def build_calendar(years: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last sale, using local holiday names if the feed provides them."""
    name_column = "localName" if "localName" in holidays.columns else "name"
    holiday_names = (
        holidays.filter(f"{name_column} IS NOT NULL")
        .groupBy(F.expr("CAST(date AS date) AS date"))
        .agg(
            F.expr(
                f"array_join(array_sort(collect_set({name_column})), ' | ') AS holiday_name"
            )
        )
    )
    days = years.agg(
        F.expr("sequence(min(first_day), max(last_day)) AS days")
    ).selectExpr("explode(days) AS date")
    return days.join(holiday_names, "date", "left").selectExpr(
        "CAST(date AS timestamp_ntz) AS date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "date_format(date, 'EEEE') AS day_of_week",
        "weekday(date) >= 5 AS is_weekend",
        "holiday_name",
        "holiday_name IS NOT NULL AS is_holiday",
    )


def normalize_line_types(lines: DataFrame) -> DataFrame:
    """Convert dates to midnight timestamps, timestamps to UTC and measures to doubles, regardless of source type.

    Blank strings and NaN become null. An unparseable date, timestamp or number fails the job.
    """
    dtypes = dict(lines.dtypes)

    def parse_or_raise(column: str, parser) -> Column:
        text = F.nullif(F.trim(column), F.lit(""))
        parse_error = F.raise_error(
            F.concat(F.lit(f"{column} cannot be converted: "), text)
        )
        return F.when(text.isNotNull(), F.coalesce(parser(text), parse_error))

    def to_timestamp(column: str) -> Column:
        if dtypes[column] == "string":
            return parse_or_raise(
                column,
                lambda text: F.coalesce(
                    parse_utc_time(text), parse_date(text).cast("timestamp_ntz")
                ),
            )
        return (
            to_utc_ntz(column)
            if dtypes[column] == "timestamp"
            else F.expr(f"CAST({column} AS timestamp_ntz)")
        )

    def to_double(column: str) -> Column:
        if dtypes[column] == "string":
            return parse_or_raise(column, parse_number)
        return F.expr(
            f"nanvl(double({column}), NULL)"
            if dtypes[column] in ("float", "double")
            else f"double({column})"
        )

    return lines.withColumns(
        {
            "fc_movimiento": to_timestamp("fc_movimiento")
            .cast("date")
            .cast("timestamp_ntz"),
            "ts_movimiento": to_timestamp("ts_movimiento"),
            **{measure: to_double(measure) for measure in MEASURES},
        }
    )


def build_sales_fact(
    lines: DataFrame | MonthlyLines, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Cast and classify current lines, and enrich them with customer, recipient, product and calendar attributes.

    The dimensions must have passed the key checks, so no join fans out. ``MonthlyLines`` keep their ``month``
    column and partitioning: customer and recipient rows, which grow with the business, are shuffled to the
    partitions that reference them. So are product and calendar rows, unless their measured size allows a broadcast.
    """
    clients, recipients, products = (
        _select_dimension_attributes(
            dimensions[dimension], *MASTER_JOIN_KEYS[master], prefix, attributes
        )
        for dimension, master, prefix, attributes in (
            ("dim_client", "clientes", "client_", PARTY_ATTRIBUTES),
            ("dim_recipient", "destinatarios", "recipient_", PARTY_ATTRIBUTES),
            ("dim_product", "productos", "product_", PRODUCT_ATTRIBUTES),
        )
    )
    calendar_columns = ("is_weekend", "is_holiday", "holiday_name")
    calendar = _select_dimension_attributes(
        dimensions["dim_calendar"], "fc_movimiento", "date", "", calendar_columns
    )
    if isinstance(lines, DataFrame):
        return _join_lookup_tables(
            [clients, recipients, products, calendar],
            with_movement_type(normalize_line_types(lines)),
        )

    def join_by_partition(fact: DataFrame, *tables: DataFrame) -> DataFrame:
        return lines.look_up(
            fact,
            [table.columns[0] for table in tables],
            partial(_join_lookup_tables, tables),
        )

    fact = join_by_partition(
        with_movement_type(normalize_line_types(lines.by_month())), clients, recipients
    )
    for table in run_concurrently(
        fact.sparkSession,
        partial(LookupTable, products),
        partial(LookupTable, calendar),
    ):
        fact = (
            _join_lookup_tables([F.broadcast(table.rows)], fact)
            if table.is_small
            else join_by_partition(fact, table.rows)
        )
    return fact.drop(PARTITION_COLUMN)


def _select_dimension_attributes(
    dimension: DataFrame,
    fact_key: str,
    dim_key: str,
    prefix: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Select the dimension key, aliased to the fact's join key, and the available attributes with ``prefix`` added."""
    attribute_exprs = [
        f"{name} AS {prefix}{name}" for name in attributes if name in dimension.columns
    ]
    return dimension.selectExpr(f"{dim_key} AS {fact_key}", *attribute_exprs)


def _join_lookup_tables(tables: Sequence[DataFrame], rows: DataFrame) -> DataFrame:
    """Left join each lookup table to ``rows``, using the table's first column as the join key."""
    for table in tables:
        join_key = table.columns[0]
        rows = rows.join(
            table.withColumnRenamed(join_key, "_key"),
            F.expr(f"{join_key} = _key"),
            "left",
        ).drop("_key")
    return rows
