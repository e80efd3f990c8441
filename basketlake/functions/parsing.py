"""Strict parsers for raw string input. Each parser returns null for invalid values.

Spark's built-in casts are too permissive: they accept ``2026-1``, ``1d`` and ``NaN``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?"
_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid4().hex
_STRING_TAG = "'"
# JSON type -> prefix regex for its tagged values. Numbers that overflow a double are returned quoted.
_JSON_TYPES = {
    "string": _STRING_TAG,
    "integer": r"-?\d+\z",
    "number": r'[-\d"]',
    "boolean": "[tf]",
    "array": r"\[",
    "object": r"\{",
}


def _cast_if_matches(text: Column, pattern: str, spark_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(spark_type))


def parse_integer(text: Column) -> Column:
    return _cast_if_matches(text, r"[+-]?\d+", "bigint")


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return F.when(
        F.abs(_cast_if_matches(text, _NUMBER_PATTERN, "double")) < float("inf"),
        text.try_cast("double"),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, converting it to UTC if it has a time zone offset."""
    pattern = rf"\A({_DATE_PATTERN}[T ]{_TIME_PATTERN}){_TIMEZONE_PATTERN}\z"
    local_time, sign, *offset = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3, 4)
    )
    hours, minutes = (
        F.concat(sign, F.lit("0"), digits).cast("int") for digits in offset
    )
    return local_time.try_cast("timestamp_ntz") - F.make_dt_interval(
        hours=hours, mins=minutes
    )


# Logical type -> parser.
PARSERS = {
    "integer": parse_integer,
    "number": parse_number,
    "date": parse_date,
    "timestamp": parse_utc_time,
}


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression only once per row. Must be selected as a top-level column.

    The optimizer would inline a plain expression into every filter that references it. Wrapping it in a
    generator that emits exactly one row acts as an optimization barrier.
    """
    return F.explode_outer(F.array(value))


def _parse_single_json_value(
    text: Column, schema: str, sentinel: str, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON value by wrapping it in an array, followed by a random sentinel.

    Spark ignores trailing content after the first value. Inside the array, trailing content either causes a
    parse error or displaces the sentinel.
    """
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        F.transform(
            F.array(values),
            lambda v: F.when(get_sentinel(F.get(v, 1)) == _END_SENTINEL, F.get(v, 0)),
        )[0]
    )


def _string_struct_schema(fields: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in fields)}>"


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given fields of a single JSON object into a struct of strings, or null if invalid.

    Must be selected as a top-level column. For duplicate keys, this and the helpers below use the last value.
    """
    return _parse_single_json_value(
        text,
        _string_struct_schema([*fields, "_end"]),
        f'{{"_end": "{_END_SENTINEL}"}}',
        lambda value: value["_end"],
    )


def _tag_json_strings(text: Column) -> Column:
    """Prefix every JSON string with a tag so ``"1"`` and ``1`` stay distinguishable when parsed as strings."""
    return F.regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_TAG}$1')


def parse_tagged_json(text: Column) -> Column:
    """Parse a single JSON value into a tagged value, or null if invalid. Must be selected as a top-level column."""
    return _parse_single_json_value(
        _tag_json_strings(text), "string", f'"{_END_SENTINEL}"', lambda value: value
    )


def is_json_type(value: Column, json_type: str) -> Column:
    """Check whether a tagged value has the given type: string, integer, number, boolean, array or object."""
    return value.rlike(rf"\A{_JSON_TYPES[json_type]}")


def json_string(value: Column) -> Column:
    """Strip the tag from a tagged string, or return null for other types."""
    return F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2)))


def json_elements(value: Column) -> Column:
    """Return the tagged elements of a tagged array, or null for other types."""
    return F.when(is_json_type(value, "array"), F.from_json(value, "array<string>"))


def json_keys(value: Column) -> Column:
    """Return the keys of a tagged object, or null for other types."""
    return F.when(
        is_json_type(value, "object"),
        F.transform(F.json_object_keys(value), json_string),
    )


def json_fields(value: Column, fields: Iterable[str]) -> Column:
    """Return the given fields of a tagged object as a struct of tagged values, or null for other types."""
    fields = list(fields)
    parsed = F.from_json(
        value, _string_struct_schema(_STRING_TAG + name for name in fields)
    )
    return F.when(
        is_json_type(value, "object"), parsed.cast(_string_struct_schema(fields))
    )
