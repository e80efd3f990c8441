"""Parse and validate JSON invoice lines, one record per row of ``record_id``, ``file_name`` and ``payload``.

Records are processed independently, so both batch and streaming DataFrames are supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.contracts import Contract, contract
from basketlake.functions.parsing import (
    PARSERS,
    is_json_type,
    json_fields,
    json_keys,
    json_string,
    evaluate_once,
    parse_json_object,
    parse_tagged_json,
)
from basketlake.functions.sales import LINE_KEY, MEASURES
from basketlake.operators.frames import ensure_min_parallelism

# A record is rejected if any of these fields has a value that cannot be parsed.
VALIDATED_FIELDS = ("nu_item_factura", "fc_movimiento", "ts_movimiento", *MEASURES)


def parse_records(df: DataFrame) -> DataFrame:
    """Parse each payload into typed sales columns and an ``error`` column; sales columns are null on error.

    Error codes are ``unreadable``, ``bad_value`` and ``missing_key``. Values may be quoted, and blanks become
    null. Code columns are not trimmed, so a padded code surfaces as an orphan key instead of being silently fixed.
    """
    columns = contract("source", "ventas").columns
    parsers = {
        name: PARSERS[logical_type]
        for name, logical_type in columns.items()
        if logical_type in PARSERS
    }
    parsed_struct = F.struct(
        *(
            parse(F.expr(f"trim(texts.{name})")).alias(name)
            for name, parse in parsers.items()
        )
    )
    field_paths = {
        name: f"converted.{name}" if name in parsers else f"texts.{name}"
        for name in columns
    }
    bad_value = " OR ".join(
        f"{field_paths[name]} IS NULL AND trim(texts.{name}) <> ''"
        for name in VALIDATED_FIELDS
    )
    missing_key = " OR ".join(f"{field_paths[name]} IS NULL" for name in LINE_KEY)
    error = F.expr(
        f"CASE WHEN texts IS NULL THEN 'unreadable' WHEN {bad_value} THEN 'bad_value'"
        f" WHEN {missing_key} THEN 'missing_key' END"
    )
    return (
        ensure_min_parallelism(df)
        .withColumn("texts", parse_json_object(F.col("payload"), columns))
        .withColumn("converted", evaluate_once(parsed_struct))
        .withColumn("error", evaluate_once(error))
        .selectExpr(
            *df.columns,
            "error",
            *(
                f"if(error IS NULL, {field_paths[name]}, NULL) {name}"
                for name in columns
            ),
        )
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("error IS NULL").drop("error", "payload")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records with their raw payload and error code."""
    return parsed_df.filter("error IS NOT NULL").select(
        *contract("source", "ventas_json").columns, "error"
    )


def _matches_type(logical_type: str, value: Column) -> Column:
    """Check whether a tagged JSON value matches a logical type without coercion."""
    if logical_type in ("date", "timestamp"):
        return PARSERS[logical_type](json_string(value)).isNotNull()
    return is_json_type(value, logical_type)


def find_contract_violations(df: DataFrame, table_contract: Contract) -> DataFrame:
    """Count records with ``missing``, ``unexpected`` or ``wrong_type`` violations per file and column.

    JSON null is valid for every type. A record that is not a JSON object is ``unreadable`` under column name ``*``.
    """
    actual_names = F.col("names")
    fields = F.col("fields")
    expected_names = F.lit(list(table_contract.columns))
    type_mismatches = (
        F.when(
            fields[name].isNotNull() & ~_matches_type(logical_type, fields[name]), name
        )
        for name, logical_type in table_contract.columns.items()
    )
    violations = {
        "unreadable": F.when(actual_names.isNull(), F.lit(["*"])),
        "missing": F.array_except(expected_names, actual_names),
        "unexpected": F.array_except(actual_names, expected_names),
        "wrong_type": F.array(*type_mismatches),
    }
    violation_map = F.map_from_arrays(
        F.lit(list(violations)), F.array(*violations.values())
    )
    return (
        ensure_min_parallelism(df)
        .select("file_name", parse_tagged_json(F.col("payload")).alias("document"))
        .withColumn("names", evaluate_once(json_keys(F.col("document"))))
        .withColumn(
            "fields",
            evaluate_once(json_fields(F.col("document"), table_contract.columns)),
        )
        .select("file_name", F.explode_outer(violation_map).alias("problem", "columns"))
        .select("file_name", F.explode("columns").alias("column_name"), "problem")
        .filter("column_name IS NOT NULL")
        .groupBy("file_name", "column_name", "problem")
        .agg(F.expr("count(*) AS record_count"))
    )
