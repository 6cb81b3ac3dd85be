"""Table-driven unit tests for the column functions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import session_conf
from tunelake.functions import numbers, text, times
from tunelake.sources.tables import create_small_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_outputs(column_fn, cases, data_type="string"):
        input_df = create_small_df(
            spark, [(value,) for value in cases], f"given {data_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (
                        row[0]
                        for row in input_df.select(column_fn(F.col("given"))).collect()
                    ),
                )
            )
            == cases
        )

    with session_conf(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_integer_parsing_rounds_half_to_even(check):
    cases = {
        "1,234": 1234,
        " 7 ": 7,
        "5.0": 5,
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "1e3": 1000,
        "+.6": 1,
        "1e-99999999": 0,
    }
    cases |= {"2147483647.4": 2**31 - 1, "2147483647.5": None, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        [None, "", " ", "n/a", "NaN", "inf", "1e999", "1d", "0x10", "1 2", "7\n", "٣"]
    )
    check(
        lambda col: numbers.parse_rounded(numbers.without_separators(col), "int"), cases
    )


def test_bigint_parsing_preserves_precision(check):
    cases = {
        "9007199254740993": 2**53 + 1,
        "9007199254740993.0": 2**53 + 1,
        "2.500000000000000001": 3,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    }
    check(lambda col: numbers.parse_rounded(col, "bigint"), cases)


def test_double_parsing_accepts_only_finite_decimals(check):
    check(
        numbers.parse_double,
        {"14.5": 14.5, "-1E2": -100.0, "1e999": None, "NaN": None, "1f": None},
    )


def test_parses_partial_dates(check):
    cases = {
        "1999": date(1999, 1, 1),
        "1999-07": date(1999, 7, 1),
        "1999-07-04": date(1999, 7, 4),
    }
    check(
        times.parse_partial_date,
        cases | dict.fromkeys([None, "0000", "2019-02-30", " 1999", "1999-7", "bad"]),
    )


def test_extracts_year_and_decade(check):
    check(
        times.leading_year,
        {"2019-02-30": 2019, "0000": 0, "unknown": None, "": None, "1.50": None},
    )
    check(
        times.decade_of,
        {1921: 1920, 1999: 1990, 2000: 2000, -1: -10, None: None, -(2**31): None},
        "int",
    )


def test_parses_iso_timestamps_to_utc(check):
    noon = datetime(2024, 4, 22, 12)
    cases = {
        "2024-04-22T12:00:00": noon,
        "2024-04-22T12:00:00Z": noon,
        "2024-04-22T17:30:00+05:30": noon,
        "2024-04-22T04:00:00.123456789012-08:00": noon.replace(microsecond=123456),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_inputs = [
        "2024-04-22",
        "2024-04-22 12:00:00",
        "2024-02-30T12:00:00",
        "2024-04-22T24:00:00",
        "just now",
    ]
    invalid_inputs += [
        "2024-04-22T12:00:00+0530",
        "2024-04-22T12:00:00.",
        "2024-04-22T12:00:00Z\n",
        "0000-01-01T00:00:00",
    ]
    check(times.parse_iso_time, cases | dict.fromkeys(invalid_inputs))


def test_timestamps_round_trip_across_dst_transitions(check):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    check(
        lambda col: times.timestamp_to_ntz(times.ntz_to_timestamp(col)),
        dict(zip(timestamps, timestamps)),
        "timestamp_ntz",
    )
    check(
        lambda col: F.unix_seconds(times.ntz_to_timestamp(col)),
        {datetime(1970, 1, 2): 86_400},
        "timestamp_ntz",
    )


def test_weeks_start_on_monday(check):
    cases = {
        datetime(2024, 1, 7, 23, 59): date(2024, 1, 1),
        datetime(2024, 1, 8): date(2024, 1, 8),
    }
    check(times.week_start, cases, "timestamp_ntz")


def test_normalizes_column_names(check):
    cases = {
        "Track Name": "track_name",
        " energy (%)": "energy",
        "__key#": "key",
        "a---b__c": "a_b_c",
        "é": "",
        "": "",
    }
    check(text.column_name, cases)
    check(lambda col: text.column_name(text.column_name(col)), cases)


def test_splits_lists_and_builds_join_keys(check):
    check(
        text.distinct_items,
        {"A, B,A": ["A", "B"], "A,, ,a": ["A", "a"], "": [], None: None},
    )
    check(text.lead_artist_key, {" ÉA ,B": "éa", ",B": "", "a  b": "a  b", None: None})


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    input_df = create_small_df(
        spark, [("a", None), ("a", ""), ("a", "b")], "one string, other string"
    )
    keys = [
        row[0] for row in input_df.select(text.surrogate_key("one", "other")).collect()
    ]
    assert len(set(keys)) == 3
    assert keys[2] == "8ca2ed590cf2ea2404f2e67641bcdf50"
