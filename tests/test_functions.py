"""Table-driven tests for column functions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermart.functions import conversions, csv_text, text, times
from ledgermart.functions.arrays import lower_median_of
from ledgermart.functions.json_text import is_json_value
from tests.comparison import collect_sorted_rows


@pytest.fixture
def check(spark):
    def assert_outputs(column_func, expected: dict, dtype: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {dtype}"
        )
        assert (
            dict(
                collect_sorted_rows(
                    input_df.select("value", column_func(F.col("value")))
                )
            )
            == expected
        )

    return assert_outputs


def test_to_float_accepts_only_decimal_numbers_in_range(check):
    numbers = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "+125e-1": 12.5,
        ".5": 0.5,
        "16777217": 16777216.0,
    }
    invalid_inputs = [
        None,
        "",
        "1,200",
        "NaN",
        "Infinity",
        "1f",
        "0x10",
        "1e39",
        "true",
        "1\n",
        "٣",
    ]
    check(conversions.to_float, {**numbers, **dict.fromkeys(invalid_inputs)})


def test_to_int_truncates_fractions_and_enforces_32_bit_range(check):
    numbers = {"4.9": 4, "-4.9": -4, " +7 ": 7, "2147483647.5": 2147483647}
    invalid_inputs = [None, "", "x", "1e3", ".5", "2147483648", "1650000000000"]
    check(conversions.to_int, {**numbers, **dict.fromkeys(invalid_inputs)})


def test_to_money_is_exact_and_rounds_half_away_from_zero(check):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        "16777217.01": "16777217.01",
    }
    expected = {raw_value: Decimal(value) for raw_value, value in amounts.items()}
    check(conversions.to_money, {**expected, "1e16": None, "ten": None})


def test_convert_casts_other_types_and_returns_null_on_failure(check):
    expected = {"2021-03-01": date(2021, 3, 1), "soon": None}
    check(lambda value: conversions.convert(value, "date"), expected)


def test_parse_time_normalizes_timestamps_to_utc(check):
    timestamps = {
        "2021-03-01": datetime(2021, 3, 1),
        "2021-03-01 10:00:00": datetime(2021, 3, 1, 10),
        "2021-03-01 10:00:00.25 UTC": datetime(2021, 3, 1, 10, 0, 0, 250_000),
        "2021-03-01T10:00:00Z": datetime(2021, 3, 1, 10),
        "2021-03-01T01:00:00+05:30": datetime(2021, 2, 28, 19, 30),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2021",
        "2021-3-1",
        "2021-02-30",
        "2021-03-01 24:00:00",
    ]
    check(times.parse_time, {**timestamps, **dict.fromkeys(invalid_inputs)})


def test_epoch_date_and_month_use_utc_including_before_1970(check):
    check(
        times.epoch_date,
        {0: date(1970, 1, 1), -1: date(1969, 12, 31), None: None},
        "int",
    )
    check(
        times.epoch_month,
        {1_614_556_800: date(2021, 3, 1), -1: date(1969, 12, 1)},
        "int",
    )


def test_days_before_is_negative_for_future_dates(check):
    reference_time = datetime(2022, 4, 18, tzinfo=UTC)
    expected = {date(2022, 4, 17): 1, date(2022, 4, 20): -2, None: None}
    check(lambda day: times.days_before(reference_time, day), expected, "date")


def test_lower_median_returns_an_array_element(check):
    expected = {(2, 1): 1, (4, 3, 2, 1): 2, (9, 1, 5): 5, (): None}
    check(lower_median_of, expected, "array<int>")


def test_normalizes_language_city_and_app_version(check):
    check(
        text.base_language,
        {"en_US": "en", " EN-us": "en", "İT": "İt", "-x": None, None: None},
    )
    check(
        text.city_key,
        {" Port East ": "port east", "LÜN": "lÜn", "(Not Set)": None, " ": None},
    )
    check(
        text.version_numbers,
        {"2.10.0-beta": (2, 10, 0), "1.2": None, "1.2.1234567890": None},
    )


def test_truncate_text_counts_code_points(check):
    expected = {"12345": "12345", "123456": "12...", "😀" * 6: "😀😀...", None: None}
    check(lambda value: text.truncate_text(value, 5), expected)


def test_is_json_value_distinguishes_valid_from_malformed_json(check):
    valid = ["null", " 3 ", '"text"', "[1, {}]", "{}"]
    # The malformed documents are synthetic.
    malformed = [
        "",
        "1 2",
        "1,2",
        "[1] x",
        "{'a': 1}",
        '{"a": 1',
        "NaN",
        "01",
        '{"a": 1}]}',
    ]
    check(
        is_json_value, {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)}
    )


def test_splits_csv_text_into_records_and_fields(check):
    def parse_csv(body):
        records = csv_text.split_records(body)
        return F.transform(
            records,
            lambda record: F.transform(csv_text.split_fields(record), csv_text.unquote),
        )

    long_value = 'a""b,' * 50_000
    expected = {
        "": (),
        "\ufeffa,b\r\n\r\n1,\n": (("a", "b"), ("1", "")),
        '"x\r\n""y""",\\': (('x\r\n"y"', "\\"),),
        '1,"cut\noff': (("1", "cut\noff"),),
        f'"{long_value}"': ((long_value.replace('""', '"'),),),
    }
    check(parse_csv, expected)
