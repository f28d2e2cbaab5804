"""Tests for the timestamp, CSV, price and text column expressions."""

from datetime import timedelta

from pyspark.sql.functions import col, transform

from shoptrail.functions import clock, csv_lines, events, text
from tests.comparing import to_rows
from tests.made_up import INFINITY, NAN, at, table


def assert_expression_results(spark, column_ddl: str, expression, cases: dict) -> None:
    input_df = table(spark, column_ddl, [(value,) for value in cases])
    assert [value for (value,) in to_rows(input_df.select(expression))] == list(
        cases.values()
    )


def test_parse_utc_time_accepts_only_valid_timestamps_in_export_format(spark):
    cases = {
        "2023-09-14 08:30:00 UTC": at("2023-09-14 08:30:00"),
        "2024-02-29 23:59:59 UTC": at("2024-02-29 23:59:59"),
        "2023-02-29 10:00:00 UTC": None,
        "2023-09-14 24:00:00 UTC": None,
        "2023-09-14 23:59:60 UTC": None,
        "2023-09-14 08:30:00 CET": None,
        "2023-09-14 08:30:00": None,
        "2023-09-14T08:30:00 UTC": None,
        "2023-9-14 08:30:00 UTC": None,
        " 2023-09-14 08:30:00 UTC": None,
        "2023-09-14 08:30:00 UTC\n": None,
        "": None,
        None: None,
    }
    assert_expression_results(
        spark, "text STRING", clock.parse_utc_time(col("text")), cases
    )


def test_day_and_week_boundaries_use_utc(spark):
    edge_cases = [
        at("1969-12-31 23:59:59.5"),
        at("2023-10-01 23:59:59.999999"),
        at("2023-10-02"),
    ]
    times = edge_cases + [
        at("2024-02-25 12:00:00") + timedelta(days=days) for days in range(8)
    ]
    day = clock.utc_day()
    result = table(spark, "event_time TIMESTAMP", [(time,) for time in times]).select(
        clock.format_epoch_day(day),
        clock.iso_weekday(day),
        clock.format_epoch_day(clock.start_of_week(day)),
    )
    assert to_rows(result) == [
        (
            str(time.date()),
            time.isoweekday(),
            str(time.date() - timedelta(days=time.weekday())),
        )
        for time in times
    ]


def test_fields_are_split_outside_quotes_only(spark):
    fields = csv_lines.split_fields(col("line"))
    field_values = transform(
        fields, lambda _, index: csv_lines.field_text(fields, index)
    )
    cases = {
        "a,b": ["a", "b"],
        " a ,,": [" a ", None, None],
        '"a,b",c': ["a,b", "c"],
        '"",x,': [None, "x", None],
        '"say ""hi""",1': ['say "hi"', "1"],
    }
    assert_expression_results(spark, "line STRING", field_values, cases)


def test_strict_number_parsing_accepts_only_plain_notation(spark):
    integers = {"-7": -7, "007": 7} | dict.fromkeys(
        ["+7", "7.0", " 7", str(2**63), "٧"]
    )
    assert_expression_results(
        spark, "text STRING", csv_lines.strict_integer(col("text")), integers
    )
    decimals = {
        "-7.25": -7.25,
        "7": 7.0,
        "7.": None,
        ".5": None,
        "1e3": None,
        "NaN": None,
    }
    assert_expression_results(
        spark, "text STRING", csv_lines.strict_decimal(col("text")), decimals
    )


def test_valid_price_is_finite_and_positive(spark):
    cases = {2.5: 2.5, 0.0: None, -1.0: None, NAN: None, INFINITY: None, None: None}
    assert_expression_results(spark, "price DOUBLE", events.valid_price(), cases)


def test_price_cents_rounds_half_up_within_supported_range(spark):
    cases = {
        0.125: 13,
        0.01: 1,
        19.99: 1999,
        1e9: 10**11,
        0.009: None,
        2e9: None,
        NAN: None,
    }
    assert_expression_results(spark, "price DOUBLE", events.price_cents(), cases)


def test_brand_variants_are_normalized(spark):
    cases = {
        " CAFE\u0301 ": "café",
        "Café": "café",
        "\tA": "\ta",
        " ": None,
        None: None,
    }
    assert_expression_results(
        spark, "brand STRING", text.normalize_brand(col("brand")), cases
    )


def test_category_codes_split_into_levels_and_department(spark):
    levels = {"a..b.": ["a", "b"], "...": [], " a.B": [" a", "B"]}
    assert_expression_results(
        spark, "code STRING", text.category_levels(col("code")), levels
    )
    departments = {"a.b": "a", "a": "a", ".b": None, None: None}
    assert_expression_results(
        spark, "code STRING", text.department(col("code")), departments
    )
