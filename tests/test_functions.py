"""Tests for column expressions on valid and malformed values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from fleetsentry.functions import addresses, clock, text
from tests.builders import at, make_df
from tests.comparison import collect_rows


@pytest.fixture
def check(spark):
    def assert_results(column_fn, cases: dict, data_type: str = "string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = collect_rows(
            df.select("value", column_fn(col("value")).alias("result"))
        )
        assert {row["value"]: row["result"] for row in results} == cases

    return assert_results


def test_parse_instant_requires_iso_format_with_timezone(check):
    cases = {
        "2024-01-01T00:00:01Z": at(1),
        "2024-01-01T02:00:01.5+02:00": at(1.5),
        "2024-01-01T00:00:01.000001999Z": at(1.000001),
    }
    invalid = ["2024-01-01T00:00:01", "2024-02-30T00:00:00Z", "2024", "now", "", None]
    check(clock.parse_instant, cases | dict.fromkeys(invalid))


def test_format_utc_timestamp_truncates_fractional_seconds_and_ignores_dst(check):
    cases = {
        datetime(2024, 3, 10, 2, 30, 0, 999_999, UTC): "2024-03-10T02:30:00.999Z",
        datetime(1969, 12, 31, 23, 59, 59, 40_000, UTC): "1969-12-31T23:59:59.040Z",
        None: None,
    }
    check(
        lambda timestamp: clock.format_utc_timestamp(timestamp, 3), cases, "timestamp"
    )


def test_dates_and_epoch_seconds_are_exact(check):
    check(
        clock.utc_date,
        {at(0): date(2024, 1, 1), at(-0.000001): date(2023, 12, 31)},
        "timestamp",
    )
    check(
        clock.to_epoch_seconds,
        {at(1.200787): Decimal("1704067201.200787")},
        "timestamp",
    )


def test_monitored_ports_require_exact_match(check):
    cases = dict.fromkeys(["h:22", "[::1]:5432", ":23"], True)
    cases |= dict.fromkeys(
        ["h:2222", "h:122", "h:022", "h:22 ", "h:22\n", "*:*"], False
    )
    check(addresses.on_ports, cases | {"22": None, None: None})


def test_addresses_split_at_last_colon(check):
    check(addresses.host_of, {"[::1]:22": "[::1]", ":22": "", "é:": "é", "host": None})


def test_ipv4_number_converts_only_valid_addresses(check):
    invalid = [
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4.5",
        " 1.2.3.4",
        "1.2.3.4\n",
        "0001.2.3.4",
        "::1",
    ]
    valid = {"0.0.1.2": 258, "010.0.0.000": 10 << 24, "255.255.255.255": 2**32 - 1}
    check(addresses.ipv4_number, valid | dict.fromkeys(invalid))


def test_numeric_parsers_accept_only_unsigned_ascii_numbers(check):
    invalid = dict.fromkeys(["-7", "+7", "7,5", ".5", "1e3", "NaN", "", "٧"])
    check(text.decimal_number, {"7": 7.0, "7.": 7.0, "107.5": 107.5} | invalid)
    check(
        lambda value: text.parse_unsigned_int(value, "int"),
        {"007": 7, "9999999999": None} | invalid,
    )


def test_terms_are_lowercase_alphanumeric_tokens(check):
    check(
        text.terms,
        {"ÉCHEC: l'écran_9 失敗": ["échec", "l", "écran", "9", "失敗"], "**": []},
    )


def test_masking_replaces_whole_tokens(check):
    check(
        text.masked,
        {" job[7]:\tdone  in 3ms ": "<*> done in <*>", "a\nb1 c": "<*> c", " ": ""},
    )
