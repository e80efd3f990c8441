from datetime import datetime, timedelta, timezone

from basketlake.functions.sales import MEASURES
from basketlake.operators.lines import (
    filter_after_composite_cursor,
    with_movement_type,
    get_current_lines,
    filter_posted_after,
    sale_lines,
)
from basketlake.session import create_small_dataframe
from tests.building import timestamp_at_hour, table, version
from tests.comparing import assert_rows_equal


def test_classifies_movement_types(spark):
    cases = {
        (1.0, 2.0, 3.0): "sale",
        (None, None, None): "sale",
        (None, 0.0, 1.0): "zero_value",
        (-0.0, 1.0, 1.0): "zero_value",
        (-1.0, 0.0, 0.0): "return",
        (float("nan"), None, -1.0): "return",
    }
    lines_df = create_small_dataframe(
        spark, cases, ", ".join(f"{measure} double" for measure in MEASURES)
    )
    assert [
        row.movement_type for row in with_movement_type(lines_df).collect()
    ] == list(cases.values())


def test_deduplication_keeps_entire_latest_version(spark):
    history = [
        version("posted later", 1, None, posted=2, _ingested_at=timestamp_at_hour(3)),
        version(
            "posted later",
            1,
            "landed later",
            posted=1,
            _ingested_at=timestamp_at_hour(4),
        ),
        version("no time", 1, "A", posted=None, _ingested_at=timestamp_at_hour(3)),
        version("no time", 1, "B", posted=23, _ingested_at=timestamp_at_hour(4)),
        version("same time", 1, "A", _ingested_at=timestamp_at_hour(3)),
        *[version("same time", 1, "B", _ingested_at=timestamp_at_hour(4))] * 3,
    ]
    current_df = get_current_lines(table(spark, "ventas_bronze", history)).select(
        "nu_factura", "cd_numero_material"
    )
    assert_rows_equal(
        current_df, [("posted later", None), ("no time", "A"), ("same time", "B")]
    )


def test_cancelled_line_does_not_fall_back_to_earlier_version(spark):
    versions = [
        version("F1", 1, "A"),
        version("F1", 1, "A", posted=2, amount=0),
        version("F1", 2, "B"),
    ]
    assert_rows_equal(
        sale_lines(table(spark, "ventas", versions)).select("product_id"), [("B",)]
    )


def test_cursor_is_exclusive_and_supports_timezones(spark):
    versions_df = table(
        spark,
        "ventas",
        [version("F1", 1, "A", posted=hour) for hour in (None, 4, 5, 6)],
    )
    five_am_utc = datetime(2026, 8, 1, tzinfo=timezone(timedelta(hours=-5)))
    assert_rows_equal(
        filter_posted_after(versions_df, five_am_utc).select("ts_movimiento"),
        [(timestamp_at_hour(6),)],
    )
    assert filter_posted_after(versions_df, None).count() == 4


def test_composite_cursor_keeps_new_rows_with_same_timestamp(spark):
    ingested_rows = [version("F10", 2, "A"), version("F99", 1, "A", posted=None)]
    new_rows = [
        version("F10", 10, "A"),
        version("F9", 1, "A"),
        version("F9", 1, "A"),
        version("F1", 1, "A", posted=2),
    ]
    versions_df = table(
        spark, "ventas", [*ingested_rows, version("F10", 1, "A"), *new_rows]
    )
    extracted_df = filter_after_composite_cursor(
        versions_df, table(spark, "ventas", ingested_rows)
    )
    assert_rows_equal(
        extracted_df.select("nu_factura", "nu_item_factura", "at_cursor_time"),
        [("F10", 10, True), ("F9", 1, True), ("F1", 1, False)],
    )
