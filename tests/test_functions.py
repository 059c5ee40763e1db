import math
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from barlake.functions import dates
from barlake.functions.documents import (
    VARIANT,
    parse_json_object,
    extract_json_strings,
    url_decoded,
)
from barlake.functions.exchange import EXCHANGE, Exchange
from barlake.functions.prices import finite, percent_share
from barlake.schemas import declare


@pytest.fixture
def check(spark):
    """Assert that a function of column ``x`` maps each key of ``cases`` to its expected value."""

    def assert_cases(column_fn, data_type: str, cases: dict) -> None:
        df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        ).coalesce(1)
        results = [row[0] for row in df.select(column_fn(col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_non_finite_prices_become_null(check):
    cases = {
        1.5: 1.5,
        0.0: 0.0,
        -2.0: -2.0,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
    }
    check(finite, "double", cases)


def test_percent_share_rounds_half_up_and_never_raises(check):
    cases = {
        (23, 160): 14.38,
        (1, 32): 3.13,
        (201, 20000): 1.01,
        (-1, 32): -3.13,
        (1, -32): -3.13,
        (2**61, 2**62): 50.0,
        (201 * 10**14, 2 * 10**18): 1.01,
        (5, 0): None,
        (None, 7): None,
        (7, None): None,
    }
    check(
        lambda x: percent_share(x["part"], x["total"]),
        "struct<part: long, total: long>",
        cases,
    )


def test_percent_share_matches_exact_arithmetic(check):
    def compute_exact_share(part: int, total: int) -> float:
        return math.floor(Fraction(10000 * part, total) + Fraction(1, 2)) / 100

    totals = (160, 20000, 7, 3 * 10**13 + 1)
    pairs = [(total * n // 20000, total) for total in totals for n in range(1, 400)]
    cases = {pair: compute_exact_share(*pair) for pair in pairs}
    check(
        lambda x: percent_share(x["part"], x["total"]),
        "struct<part: long, total: long>",
        cases,
    )


def test_trade_date_uses_exchange_time_zone(check):
    cases = {
        datetime(2024, 1, 5, 1): 20240104,
        datetime(2024, 1, 5, 3): 20240105,
        datetime(2024, 1, 1, 2, 59, 59, 999999): 20231231,
    }
    check(EXCHANGE.trade_date, "timestamp_ntz", cases)
    tokyo = Exchange(".T", timedelta(hours=9))
    check(tokyo.trade_date, "timestamp_ntz", {datetime(2024, 1, 4, 15): 20240105})


def test_ticker_strips_only_trailing_exchange_suffix(check):
    check(
        EXCHANGE.ticker,
        "string",
        {"A3.SA": "A3", "A3.SA.SA": "A3.SA", ".SA": "", "😀.SA": "😀"},
    )


def test_timestamps_are_parsed_as_utc(check):
    cases = {
        "2024-01-05T05:10:02.123Z": datetime(2024, 1, 5, 5, 10, 2, 123000),
        "2024-01-05T02:10:02-03:00": datetime(2024, 1, 5, 5, 10, 2),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-30T00:00:00Z": None,
        "2024": None,
        "T10:00:00": None,
        None: None,
    }
    check(dates.parse_utc, "string", cases)


def test_time_buckets_ignore_session_time_zone_dst(check):
    timestamps = [
        datetime(2024, 3, 10, 1) + timedelta(minutes=29 * n) for n in range(8)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59))
    cases = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(minutes=30) for ts in timestamps
    }
    check(lambda x: dates.period_number(x, 30), "timestamp_ntz", cases)
    check(
        dates.hour_start,
        "timestamp_ntz",
        {ts: ts.replace(minute=0) for ts in timestamps},
    )


def test_date_keys_between_handles_leap_day_and_reversed_range():
    assert dates.date_keys_between(20240228, 20240301) == [20240228, 20240229, 20240301]
    assert dates.date_keys_between(20240102, 20240101) == []


def test_only_well_formed_json_objects_are_parsed(check):
    # Synthetic JSON documents, most of them deliberately invalid.
    cases = {
        '{"a": ["x", 1, null, "", ["y"]]}': ["x", ""],
        ' \r\n{"b": 1, "a": []}\n': [],
        '{"a": "x"}': None,
        '{"A": ["x"]}': None,
        '{"a": ["x"], "b": "cut': None,
        '{"a": ["x"]} tail': None,
        '{"a": ["x"]}]': None,
        '{"a": ["x"]},{}]': None,
        '{"a": ["x"]},{"__seal": "1"}]': None,
        '{"a": ["x", {"b": 1, "b": 2}], "__seal": []}': ["x"],
        '{"a": ["x"]}, {"a": ["y"]}': None,
        "{'a': ['x']}": None,
        '[{"a": ["x"]}]': None,
        "": None,
        None: None,
    }
    check(
        lambda x: extract_json_strings(parse_json_object(x, declare(a=VARIANT))["a"]),
        "string",
        cases,
    )


def test_url_decoding_returns_null_for_invalid_encoding(check):
    cases = {
        "a%3Db+c/relat%C3%B3rio": "a=b c/relatório",
        "%ef%bf%bd": "\N{REPLACEMENT CHARACTER}",
        "%EF%BF%BD%FF": None,
        "%zz": None,
        "50%": None,
    }
    check(url_decoded, "string", cases)
