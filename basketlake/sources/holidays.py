"""Read public holidays from saved holiday API responses, one file per country and year."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.parsing import (
    is_json_type,
    json_elements,
    json_fields,
    json_string,
    parse_date,
    parse_tagged_json,
)
from basketlake.operators.frames import top_per_group
from basketlake.session import create_small_dataframe


def _parse_string_array(value: Column) -> Column:
    elements = json_elements(value)
    all_strings = F.forall(
        elements, lambda element: element.isNull() | is_json_type(element, "string")
    )
    return F.when(all_strings, F.transform(elements, json_string))


# Maps each holiday field to the parser for its tagged JSON value. Values of the wrong JSON type become null.
HOLIDAY_SCHEMA = {
    "date": lambda value: parse_date(json_string(value)),
    "localName": json_string,
    "name": lambda value: F.coalesce(json_string(value), value),
    "countryCode": json_string,
    "global": lambda value: F.when(is_json_type(value, "boolean"), value == "true"),
    "counties": _parse_string_array,
}


def read_holiday_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``holidays_<country>_<year>.json`` files as rows of the ``feriados_json`` table."""
    pattern = r"r'holidays_([A-Za-z]+)_(\d+)\.json'"
    return spark.read.text(
        folder, wholetext=True, pathGlobFilter="holidays_*_*.json"
    ).selectExpr(
        "_metadata.file_name",
        f"regexp_extract(_metadata.file_name, {pattern}, 1) AS country_code",
        f"int(regexp_extract(_metadata.file_name, {pattern}, 2)) AS holiday_year",
        "value AS payload",
    )


def _parse_holiday(fields: Column) -> Column:
    return F.struct(
        *(parse(fields[name]).alias(name) for name, parse in HOLIDAY_SCHEMA.items())
    )


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file with its parsed ``entries`` and a rejection ``reason``, which is null for valid files."""
    entry_fields = F.transform(
        json_elements(F.col("document")),
        lambda entry: json_fields(entry, HOLIDAY_SCHEMA),
    )
    return (
        files_df.withColumn("document", parse_tagged_json(F.col("payload")))
        .withColumn("entries", F.transform(entry_fields, _parse_holiday))
        .selectExpr(
            "file_name",
            "country_code",
            "holiday_year",
            "entries",
            "CASE WHEN document IS NULL THEN 'not_json' WHEN entries IS NULL THEN 'not_an_array'"
            " WHEN exists(entries, entry -> entry.date IS NULL) THEN 'bad_date'"
            " WHEN exists(entries, entry -> entry.name IS NULL) THEN 'missing_name' END AS reason",
        )
    )


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files excluded by validation, each with its rejection reason."""
    return _validate_files(files_df).filter("reason IS NOT NULL").drop("entries")


def holidays(files_df: DataFrame) -> DataFrame:
    """Return holidays from valid files, deduplicated by country, date and name, keeping the earliest entry."""
    entries_df = (
        _validate_files(files_df)
        .filter("reason IS NULL")
        .selectExpr("*", "posexplode(entries) AS (position, entry)")
    )
    deduplicated_df = top_per_group(
        entries_df.select(
            "country_code", "entry.*", "holiday_year", "position", "file_name"
        ),
        ["country_code", "date", "name"],
        ["holiday_year", "position", "file_name"],
    )
    return deduplicated_df.drop("holiday_year", "position", "file_name")


def get_country_holidays(files_df: DataFrame, country_code: str) -> DataFrame:
    return holidays(files_df.filter(F.col("country_code") == country_code)).drop(
        "country_code"
    )


def holiday_coverage(
    files_df: DataFrame, years: Iterable[int], countries: Iterable[str] = ()
) -> DataFrame:
    """Return ``holiday_days`` and ``status`` per requested year, for the given countries and any that have a file.

    A year is ``covered`` if any valid file for the country has a holiday in that year. Otherwise the status depends
    on the files for that year: ``missing`` if there are none, ``rejected`` if any is invalid, and ``empty`` if not.
    """
    join_keys = ["country_code", "year"]
    requested_df = create_small_dataframe(
        files_df.sparkSession,
        [(country,) for country in countries],
        "country_code string",
    )
    countries_df = files_df.select("country_code").union(requested_df).distinct()
    day_counts_df = (
        holidays(files_df)
        .withColumn("year", F.year("date"))
        .groupBy(*join_keys)
        .agg(F.expr("count(DISTINCT date) days"))
    )
    rejected_counts_df = (
        _validate_files(files_df)
        .groupBy("country_code", F.expr("int(holiday_year) year"))
        .agg(F.expr("count(reason) broken"))
    )
    return (
        countries_df.withColumn(
            "year", F.explode(F.lit(sorted(set(years))).cast("array<int>"))
        )
        .join(day_counts_df, join_keys, "left")
        .join(rejected_counts_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(days, 0) AS holiday_days",
            "CASE WHEN days > 0 THEN 'covered' WHEN broken IS NULL THEN 'missing' WHEN broken > 0 THEN 'rejected'"
            " ELSE 'empty' END AS status",
        )
    )
