import json
from dataclasses import replace
from datetime import date

from basketlake.plans.lake import Lake
from basketlake.plans.load import run_load
from tests.building import HOLIDAY, source, table, version
from tests.comparing import assert_rows_equal


def make_response(country, year, payload, copy=""):
    return {
        "file_name": f"{country}{year}{copy}",
        "country_code": country,
        "holiday_year": year,
        "payload": payload,
    }


def test_reports_coverage_status_per_country_and_sales_year(query):
    redated_versions = [
        version("F1", 1, "A", day=date(2020, 1, 1)),
        version("F1", 1, "A", posted=2),
    ]
    sales = [
        *redated_versions,
        version("F2", 1, "A", amount=-1),
        version("F3", 1, "A", day=date(2025, 1, 1)),
    ]
    same_day_holidays = json.dumps([HOLIDAY, HOLIDAY, HOLIDAY | {"name": "Other"}])
    # The malformed responses are synthetic test data.
    files = [
        make_response("PE", 2025, same_day_holidays),
        make_response("PE", 2026, "[{"),
        make_response("CL", 2025, "[]"),
    ]
    files.append(make_response("CL", 2025, "{}", copy="b"))
    assert_rows_equal(
        query(
            "holiday_coverage",
            ventas=[*sales, version("F4", 1, "A", day=None)],
            feriados_json=files,
        ),
        [
            ("PE", 2025, 1, 0, "empty"),
            ("PE", 2026, 2, 1, "covered"),
            ("CL", 2025, 1, 0, "rejected"),
            ("CL", 2026, 2, 0, "missing"),
            ("XC", 2025, 1, 0, "missing"),
            ("XC", 2026, 2, 0, "missing"),
        ],
    )


def test_strict_load_accepts_year_with_valid_empty_holiday_file(spark, tmp_path):
    files = table(spark, "feriados_json", [make_response("PE", 2026, "[]")])
    source_without_holidays = replace(
        source(spark, [version("F1", 1, "A")]), holiday_files=files
    )
    run_record = run_load(
        Lake(spark, tmp_path), source_without_holidays, require_holidays=True
    )
    assert (run_record.outcome, run_record.years_without_holidays) == (
        "succeeded",
        [2026],
    )
