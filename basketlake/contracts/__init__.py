"""Strict, versioned data contracts defining the columns, logical types and key of every dataset.

Each layer is declared in a JSON file next to this module. A dataset's ``columns`` is a list whose entries
either map column names to logical types or reference another dataset or column group (``"source.ventas"``)
to include. Validating a DataFrame does not trigger a Spark job or modify any values.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from basketlake.errors import LOSSY_CAST_ERROR_PREFIX, DataContractError
from basketlake.functions.times import with_utc_timestamps

_TIMESTAMPS = (TimestampType, TimestampNTZType)

# Logical type -> (default Spark storage type, compatible Spark types).
LOGICAL_TYPES = {
    "string": ("string", (StringType,)),
    "integer": ("bigint", (IntegralType,)),
    "number": ("double", (NumericType,)),
    "boolean": ("boolean", (BooleanType,)),
    "date": ("date", (DateType, *_TIMESTAMPS)),
    "timestamp": ("timestamp_ntz", _TIMESTAMPS),
    "array": ("array<string>", (ArrayType,)),
}


@dataclass(frozen=True)
class Contract:
    """Schema and constraints for a dataset. The definition is validated on construction."""

    name: str
    version: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    stored_as: Mapping[str, str] = field(default_factory=dict)
    allowed_values: Mapping[str, list[str]] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_types := sorted(set(self.columns.values()) - set(LOGICAL_TYPES)):
            raise DataContractError(
                f"{self.name} declares unknown types {unknown_types}"
            )
        if not self.key:
            raise DataContractError(f"{self.name} declares no key")
        referenced_cols = {
            *self.key,
            *self.stored_as,
            *self.allowed_values,
            *self.foreign_keys,
        }
        if undeclared_cols := sorted(referenced_cols - set(self.columns)):
            raise DataContractError(
                f"{self.name} has a key or rule outside its columns: {undeclared_cols}"
            )

    def stored_type(self, column: str) -> str:
        return self.stored_as.get(column, LOGICAL_TYPES[self.columns[column]][0])

    @property
    def ddl(self) -> str:
        """The dataset's read schema as a DDL string."""
        return ", ".join(
            f"`{column}` {self.stored_type(column)}" for column in self.columns
        )

    def problems(self, schema: StructType) -> dict[str, list[str]]:
        """Return offending columns by violation type, or an empty dict if valid. Column order is ignored."""
        actual_types = {column.name: column.dataType for column in schema}
        violations = {
            "missing columns": [
                name for name in self.columns if name not in actual_types
            ],
            "unexpected columns": [
                name for name in actual_types if name not in self.columns
            ],
            "repeated columns": [
                name for name in actual_types if schema.names.count(name) > 1
            ],
            "wrong types": [
                f"{name} is {actual_types[name].simpleString()}, not {logical}"
                for name, logical in self.columns.items()
                if name in actual_types
                and not isinstance(
                    actual_types[name], (NullType, *LOGICAL_TYPES[logical][1])
                )
            ],
        }
        return {
            category: columns for category, columns in violations.items() if columns
        }

    def enforce(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Validate the schema and return the DataFrame with the declared column order and storage types.

        All schema violations are raised in a single error. A lossy cast fails the job that evaluates it, so the
        value is never written. ``partition_cols`` are not stored in the data files and are passed through.
        """
        if violations := self.problems(
            StructType([col for col in df.schema if col.name not in partition_cols])
        ):
            details = "; ".join(
                f"{category}: {', '.join(columns)}"
                for category, columns in violations.items()
            )
            raise DataContractError(
                f"{self.name} breaks contract {self.version}; {details}"
            )
        df = with_utc_timestamps(df)
        dtypes = dict(df.dtypes)
        cast_exprs = (
            f"{self._as_stored(name, dtypes[name])} AS `{name}`"
            for name in self.columns
        )
        return df.selectExpr(*cast_exprs, *partition_cols)

    def _as_stored(self, column: str, source_type: str) -> str:
        value = f"`{column}`"
        target_type = self.stored_type(column)
        if source_type in (target_type, "void", "array<void>"):
            return f"CAST({value} AS {target_type})"
        cast_expr = f"try_cast({value} AS {target_type})"
        error_msg = f"'{LOSSY_CAST_ERROR_PREFIX}{self.name}.{column} is {target_type} and cannot hold ' || string({value}) || ';'"
        return f"if(try_cast({cast_expr} AS {source_type}) <=> {value}, {cast_expr}, raise_error({error_msg}))"


@cache
def _load_layer_contracts(layer: str) -> dict:
    contract_file = resources.files(__name__) / f"{layer}.json"
    if not contract_file.is_file():
        raise DataContractError(f"there is no contract for layer {layer}")
    return json.loads(contract_file.read_text(encoding="utf-8"))


def list_declared_datasets(layer: str) -> list[str]:
    return list(_load_layer_contracts(layer)["datasets"])


@cache
def contract(layer: str, dataset: str) -> Contract:
    """Return a dataset's contract with all included datasets and column groups resolved."""
    if dataset not in list_declared_datasets(layer):
        raise DataContractError(f"{layer}.{dataset} is not declared")
    spec = _load_layer_contracts(layer)["datasets"][dataset]
    columns: dict[str, str] = {}
    stored_as: dict[str, str] = {}
    for entry in spec["columns"]:
        if isinstance(entry, dict):
            columns |= entry
            continue
        included_layer, name = entry.split(".")
        if (
            column_group := _load_layer_contracts(included_layer)
            .get("column_groups", {})
            .get(name)
        ):
            columns |= column_group
        else:
            included = contract(included_layer, name)
            columns |= included.columns
            stored_as |= included.stored_as
    return Contract(
        name=f"{layer}.{dataset}",
        version=_load_layer_contracts(layer)["version"],
        columns=columns,
        key=tuple(spec["key"]),
        stored_as=stored_as | spec.get("stored_as", {}),
        allowed_values=spec.get("allowed_values", {}),
        foreign_keys=spec.get("foreign_keys", {}),
    )


def enforce_layer_contracts(
    layer: str, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Enforce the contracts of multiple datasets in a layer before any of them is written."""
    return {
        dataset: contract(layer, dataset).enforce(df) for dataset, df in dfs.items()
    }
