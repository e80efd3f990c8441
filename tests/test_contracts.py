import pytest

from basketlake.contracts import (
    Contract,
    contract,
    list_declared_datasets,
    enforce_layer_contracts,
)
from basketlake.errors import DataContractError
from basketlake.session import create_small_dataframe

PAIRS_CONTRACT = contract("gold", "product_pairs")


@pytest.fixture
def pairs(spark):
    return create_small_dataframe(
        spark, [("bolt", "nut", 3, 0.25, 0.6, 0.3, 2.5)], PAIRS_CONTRACT.ddl
    )


@pytest.mark.parametrize("layer", ["source", "bronze", "silver", "gold"])
def test_all_declared_contracts_are_valid(layer):
    for dataset in list_declared_datasets(layer):
        data_contract = contract(layer, dataset)
        assert data_contract.version
        assert set(data_contract.foreign_keys.values()) <= set(
            list_declared_datasets(layer)
        )


@pytest.mark.parametrize(
    ("columns", "key", "complaint"),
    [
        ({"a": "money"}, ("a",), "unknown types"),
        ({"a": "string"}, ("b",), "outside"),
        ({"a": "string"}, (), "no key"),
    ],
)
def test_rejects_invalid_contract(columns, key, complaint):
    with pytest.raises(DataContractError, match=complaint):
        Contract("test.table", "1", columns, key)


@pytest.mark.parametrize(
    ("layer", "dataset"), [("gold", "unknown"), ("platinum", "product_pairs")]
)
def test_rejects_undeclared_dataset(pairs, layer, dataset):
    with pytest.raises(DataContractError):
        enforce_layer_contracts(layer, {dataset: pairs})


def test_enforce_restores_declared_column_order(pairs):
    assert (
        PAIRS_CONTRACT.enforce(pairs.select(*reversed(pairs.columns))).collect()
        == pairs.collect()
    )


def test_reports_all_schema_violations_at_once(pairs):
    drifted_df = pairs.drop("support", "lift").selectExpr(
        "*", "'high' AS lift", "1 AS surprise", "product_a"
    )
    with pytest.raises(DataContractError) as exc_info:
        PAIRS_CONTRACT.enforce(drifted_df)
    assert str(exc_info.value).split("; ")[1:] == [
        "missing columns: support",
        "unexpected columns: surprise",
        "repeated columns: product_a",
        "wrong types: lift is string, not number",
    ]


@pytest.mark.parametrize(
    ("logical", "fitting", "other"),
    [
        ("string", ["'a'"], ["1"]),
        ("integer", ["1Y", "1L", "int(NULL)"], ["1.0D", "true", "'1'"]),
        ("number", ["1", "1.5", "1.5D"], ["true", "'1'"]),
        ("boolean", ["true"], ["1"]),
        ("date", ["DATE '2026-01-01'", "TIMESTAMP_NTZ '2026-01-01'"], ["'2026-01-01'"]),
        (
            "timestamp",
            ["TIMESTAMP '2026-01-01'", "TIMESTAMP_NTZ '2026-01-01'"],
            ["DATE '2026-01-01'"],
        ),
        ("array", ["array('a')"], ["'a'"]),
    ],
)
def test_logical_types(spark, logical, fitting, other):
    data_contract = Contract("test.table", "1", {"value": logical}, ("value",))
    for value in [*fitting, "NULL"]:
        enforced_df = data_contract.enforce(spark.sql(f"SELECT {value} AS value"))
        assert enforced_df.dtypes == [("value", data_contract.stored_type("value"))]
    for value in other:
        assert list(
            data_contract.problems(spark.sql(f"SELECT {value} AS value").schema)
        ) == ["wrong types"]


def test_zoned_timestamps_are_stored_in_utc_regardless_of_session_time_zone(spark):
    data_contract = Contract(
        "test.table", "1", {"at": "timestamp", "day": "date"}, ("at",)
    )
    zoned_df = spark.sql(
        "SELECT TIMESTAMP '2026-01-01 21:00:00-05:00' AS at, at - INTERVAL 2 HOURS AS day"
    )
    assert [str(value) for value in data_contract.enforce(zoned_df).first()] == [
        "2026-01-02 02:00:00",
        "2026-01-02",
    ]
