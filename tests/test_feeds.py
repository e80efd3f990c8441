"""Test parsing of delivered sales records and holiday responses. The malformed payloads are synthetic."""

import json
from datetime import date, datetime

from basketlake.contracts import Contract, contract
from basketlake.sources import deliveries, holidays
from tests.awkward_tables import holiday_files
from tests.building import HOLIDAY, table
from tests.comparing import assert_rows_equal


def make_records(spark, payloads):
    rows = [
        {"record_id": record_id, "file_name": "file", "payload": text}
        for record_id, text in enumerate(payloads)
    ]
    return table(spark, "ventas_json", rows)


def payload(**fields) -> str:
    return json.dumps({"nu_factura": "F1", "nu_item_factura": 1} | fields)


def test_values_are_cast_strictly(spark):
    cases = [
        ("nu_item_factura", " +12 ", 12),
        ("fc_movimiento", " 2024-02-29", date(2024, 2, 29)),
        ("fc_movimiento", "", None),
        ("ts_movimiento", "2026-03-08T02:30:00", datetime(2026, 3, 8, 2, 30)),
        (
            "ts_movimiento",
            "2026-01-01T00:10:00.25+05:30",
            datetime(2025, 12, 31, 18, 40, 0, 250_000),
        ),
        ("ts_movimiento", "2026-01-01T23:00:00-0330", datetime(2026, 1, 2, 2, 30)),
        ("ct_facturada_signo", "-.5e1", -5.0),
        ("ct_facturada_signo", 0.1, 0.1),
        ("cd_solicitante", " 007 ", " 007 "),
    ]
    parsed_df = deliveries.parse_records(
        make_records(
            spark, [payload(**{name: raw_value}) for name, raw_value, _ in cases]
        )
    )
    for row, (name, _, expected) in zip(
        parsed_df.orderBy("record_id").collect(), cases, strict=True
    ):
        assert (row.error, row[name]) == (None, expected)


def test_finds_violations_of_custom_contract(spark):
    columns = {
        "id": "integer",
        "price": "number",
        "open": "boolean",
        "tags": "array",
        "day": "date",
    }
    valid = {"id": 1, "price": 2, "open": False, "tags": [], "day": "2026-01-31"}
    mistyped = {"id": 1.0, "price": "2", "open": 0, "tags": "[]", "day": "2026-02-31"}
    documents = [
        valid,
        dict.fromkeys(valid),
        mistyped,
        mistyped,
        {"ID": None} | dict.fromkeys(list(valid)[1:]),
        [],
    ]
    data_contract = Contract("test.table", "1", columns, ("id",))
    assert_rows_equal(
        deliveries.find_contract_violations(
            make_records(spark, map(json.dumps, documents)), data_contract
        ).drop("file_name"),
        [
            *((name, "wrong_type", 2) for name in columns),
            ("id", "missing", 1),
            ("ID", "unexpected", 1),
            ("*", "unreadable", 1),
        ],
    )


def test_reads_holidays_from_saved_responses(spark, tmp_path):
    (tmp_path / "holidays_PE_2026.json").write_text(
        json.dumps([HOLIDAY, HOLIDAY], indent=2)
    )
    (tmp_path / "holidays_CL_2026.json").write_text(
        json.dumps([HOLIDAY | {"name": "Elsewhere"}])
    )
    (tmp_path / "holidays_PE_draft.json").write_text("not a response")
    holidays_df = holidays.get_country_holidays(
        holidays.read_holiday_files(spark, str(tmp_path)), "PE"
    )
    assert_rows_equal(
        holidays_df,
        [(date(2026, 5, 1), "Día del Trabajo", "Labour Day", "PE", None, None)],
    )


def test_both_parsers_accept_duplicate_keys_and_reject_trailing_text(spark):
    duplicate_keys = (
        ', "x": {"a": 1, "a": 2}, "nu_item_doc_ventas": 100000000000000000000}'
    )
    valid_json = payload(nu_item_doc_ventas="overridden")[:-1] + duplicate_keys
    records_df = make_records(
        spark,
        [valid_json, payload() + ",null] junk", payload() + ', {"_end": ""}] junk'],
    )
    assert_rows_equal(
        deliveries.parse_records(records_df).select("error"),
        [(None,), ("unreadable",), ("unreadable",)],
    )
    violations_df = deliveries.find_contract_violations(
        records_df, contract("source", "ventas")
    ).filter("problem <> 'missing'")
    assert_rows_equal(
        violations_df.drop("file_name"),
        [("x", "unexpected", 1), ("*", "unreadable", 2)],
    )


def test_holiday_parser_accepts_duplicate_keys_and_rejects_trailing_text(spark):
    escaped = '"\\' * 20_000
    valid_json = (
        json.dumps([HOLIDAY | {"localName": escaped}])[:-2]
        + ', "types": 1, "types": 2}]'
    )
    payloads = [valid_json, valid_json + ",null] junk", json.dumps(valid_json)]
    files = table(
        spark,
        "feriados_json",
        [{"holiday_year": year, "payload": text} for year, text in enumerate(payloads)],
    )
    assert_rows_equal(
        holidays.get_rejected_files(files).select("holiday_year", "reason"),
        [(1, "not_json"), (2, "not_an_array")],
    )
    assert_rows_equal(holidays.holidays(files).select("localName"), [(escaped,)])
