"""Tests for type conversion of raw values and date arithmetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from ringlake.functions.months import first_month_from
from ringlake.functions.values import calendar_date, cents, code, instant
from tests.compare import values


def apply_conversion(spark, convert, raw_values) -> dict:
    df = spark.createDataFrame([(text,) for text in raw_values], "text string")
    return dict(values(df.select("text", convert(F.col("text")).alias("value"))))


def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    expected = {
        "2025-03-01T10:15:00Z": datetime(2025, 3, 1, 10, 15),
        "2025-03-01 10:15:00.250": datetime(2025, 3, 1, 10, 15, 0, 250_000),
        "2025-03-01T01:00:00+05:30": datetime(2025, 2, 28, 19, 30),
        " 2025-03-01T10:15:00Z ": datetime(2025, 3, 1, 10, 15),
        "2025-03-01": datetime(2025, 3, 1),
    }
    assert apply_conversion(spark, instant, expected) == expected


def test_unparseable_timestamps_and_dates_become_null(spark):
    invalid_values = [None, "", "now", "10:15", "T10:15:00", "202503", "1764547200"]
    invalid_values += ["2025-02-30", "01-03-2025"]
    assert apply_conversion(spark, instant, invalid_values) == dict.fromkeys(
        invalid_values
    )
    assert apply_conversion(spark, calendar_date, invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_date_parsing_ignores_time_and_offset(spark):
    expected = {
        "2025-03-01T23:30:00-04:00": date(2025, 3, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    assert apply_conversion(spark, calendar_date, expected) == expected


def test_amounts_round_from_shortest_decimal_representation(spark):
    expected = {"1.005": "1.01", "2.675": "2.68", "-0.004": "0.00", "-0.005": "-0.01"}
    expected |= dict.fromkeys(["1e16", "NaN", "Infinity"])

    def format_amount(col):
        return cents(col.cast("double")).cast("string")

    assert apply_conversion(spark, format_amount, expected) == expected


def test_code_normalization_trims_spaces_but_preserves_tabs(spark):
    expected = {
        "SMS": "SMS",
        " sms ": "SMS",
        "sms\t": "SMS\t",
        "other": "OTHER",
        None: None,
    }
    assert apply_conversion(spark, code, expected) == expected
    assert (
        apply_conversion(spark, lambda col: code(col, usual=["SMS"]), expected)
        == expected
    )


def test_first_month_from_rounds_up_unless_exactly_at_month_start(spark):
    expected = {
        "2025-03-01T00:00:00": date(2025, 3, 1),
        "2025-03-01T00:00:00.000001": date(2025, 4, 1),
        "2025-12-31T23:59:59": date(2026, 1, 1),
    }
    assert (
        apply_conversion(spark, lambda col: first_month_from(instant(col)), expected)
        == expected
    )
