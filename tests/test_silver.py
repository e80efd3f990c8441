from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from basketlake.functions.sales import MEASURES
from basketlake.operators import silver, summaries
from basketlake.operators.lines import sale_lines
from basketlake.session import create_small_dataframe
from tests.building import table, version
from tests.comparing import assert_rows_equal

STRING_SCHEMA = ", ".join(
    f"{column} string" for column in ("fc_movimiento", "ts_movimiento", *MEASURES)
)


def make_calendar(
    spark, days, holidays, schema="date date, localName string, name string"
):
    lines = create_small_dataframe(
        spark, [(day,) for day in days], "fc_movimiento date"
    )
    return silver.build_calendar(
        silver.get_sales_years(lines), create_small_dataframe(spark, holidays, schema)
    )


def test_calendar_fills_date_gaps_and_concatenates_holiday_names(spark):
    leap_day = date(2024, 2, 29)
    saturday = date(2024, 3, 2)
    holidays = [
        (leap_day, "b", "1"),
        (leap_day, "a", "2"),
        (leap_day, "b", "3"),
        (saturday, None, "4"),
    ]
    assert_rows_equal(
        make_calendar(spark, [saturday, None, leap_day], holidays),
        [
            (datetime(2024, 2, 29), 2024, 2, 29, "Thursday", False, "a | b", True),
            (datetime(2024, 3, 1), 2024, 3, 1, "Friday", False, None, False),
            (datetime(2024, 3, 2), 2024, 3, 2, "Saturday", True, None, False),
        ],
    )


def test_calendar_falls_back_to_name_when_local_name_column_is_missing(spark):
    day = date(2024, 5, 1)
    assert (
        make_calendar(spark, [day], [(day, "May Day")], "date date, name string")
        .first()
        .holiday_name
        == "May Day"
    )


def test_calendar_is_empty_without_sales_dates(spark):
    assert make_calendar(spark, [None], []).isEmpty()


def test_normalization_casts_strings_and_converts_blanks_to_null(spark):
    rows = [
        ("2026-03-08 14:00:00", "2026-03-08T02:30:00+01:00", " 1.5", "-2", "1e2"),
        (" ", "", None, "", " "),
    ]
    assert_rows_equal(
        silver.normalize_line_types(create_small_dataframe(spark, rows, STRING_SCHEMA)),
        [
            (datetime(2026, 3, 8), datetime(2026, 3, 8, 1, 30), 1.5, -2.0, 100.0),
            (None,) * 5,
        ],
    )


@pytest.mark.parametrize(
    "row", [("2026-02-30", None, None, None, None), (None, None, "1,5", None, None)]
)
def test_normalization_raises_on_malformed_strings(spark, row):
    with pytest.raises(SparkRuntimeException, match="cannot be converted"):
        silver.normalize_line_types(
            create_small_dataframe(spark, [row], STRING_SCHEMA)
        ).collect()


def test_sales_fact_joins_available_attributes_and_preserves_all_lines(spark):
    lines = table(
        spark,
        "ventas",
        [
            version("F1", 1, "A", amount=-1),
            version("F1", 2, None, customer=None, day=None),
        ],
    )
    dimensions = {
        "dim_client": create_small_dataframe(
            spark,
            [("C1", "Ica"), (None, "?")],
            "cd_numero_cliente string, ds_ciudad string",
        ),
        "dim_recipient": create_small_dataframe(
            spark, [], "cd_destinatario_mercancia string"
        ),
        "dim_product": create_small_dataframe(
            spark, [("A", "Acme")], "cd_numero_material string, nm_marca string"
        ),
        "dim_calendar": make_calendar(
            spark, [date(2026, 5, 1)], [(date(2026, 5, 1), "Trabajo", "Labour")]
        ),
    }
    attributes_df = silver.build_sales_fact(lines, dimensions).drop(*lines.columns)
    assert attributes_df.columns[:3] == [
        "movement_type",
        "client_ds_ciudad",
        "product_nm_marca",
    ]
    assert_rows_equal(
        attributes_df,
        [
            ("return", "Ica", "Acme", False, True, "Trabajo"),
            ("sale", None, None, None, None, None),
        ],
    )


def test_product_dimension_suffixes_conflicting_column_names(spark):
    df = create_small_dataframe(
        spark, [("A", "x")], "cd_numero_material string, note string"
    )
    assert silver.build_product_dimension(df, df).columns == [
        "cd_numero_material",
        "note_product",
        "note_hierarchy",
    ]


def test_category_falls_back_to_goods_group_only_when_hierarchy_column_is_missing(
    spark,
):
    lines = sale_lines(table(spark, "ventas", [version("F1", 1, "A")]))
    schema = "cd_numero_material string, cd_grupo_mercancias string, ds_jerarquia_nivel_1 string"
    products = create_small_dataframe(spark, [("A", "fixings", None)], schema)
    assert summaries.sales_summary(lines, products).first().category is None
    assert (
        summaries.sales_summary(lines, products.drop("ds_jerarquia_nivel_1"))
        .first()
        .category
        == "fixings"
    )
