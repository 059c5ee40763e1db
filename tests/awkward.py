"""Small input tables covering every edge case allowed in the real inputs.

All data is synthetic, including the intentionally malformed JSON and object keys.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

from barlake.functions.dates import date_keys_between, shift_date_key, to_date
from barlake.schemas import PRICES
from tests.builders import (
    make_bar,
    make_delivery,
    make_event_record,
    make_ticker_list,
    write_input,
)

SKEWED_TICKER = "HOT11"
TICKERS = [
    "AAA3",
    "aaa3",
    "AAA3 ",
    "0012",
    "",
    "ÉCO3",
    "E\u0301CO3",
    "😀3",
    "Ｚ3",
    "B.SA",
    SKEWED_TICKER,
]
SECTORS = ["Energy", "Energy", "Energy", "Oil/Gas", "", None]
BAD_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
SPLITS = [0.0, 2.0, 0.1, None, math.nan]
DIVIDENDS = [0.0, 0.0, 0.35, None, 0.0, math.inf, -1.0]
EVENT_NAMES = ["ObjectCreated:Put"] * 5 + ["ObjectRemoved:Delete", "objectcreated:Put"]
MICROSECOND = timedelta(microseconds=1)

_WEEKDAYS = [
    day for day in date_keys_between(20240318, 20240628) if to_date(day).weekday() < 5
]
_HALF_YEAR_DAYS = date_keys_between(20240101, 20240628)
TRADE_DAYS = [20230630, 20230701, 20231228, 20231229, 20240102, *_WEEKDAYS]


def write_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    write_input(data_dir, "raw_stocks", _generate_raw_stocks(rng))
    write_input(data_dir, "provider_bars", _generate_provider_bars(rng))
    write_input(data_dir, "provider_failures", _generate_provider_failures(rng))
    write_input(data_dir, "company_profiles", _generate_company_profiles(rng))
    write_input(data_dir, "ticker_lists", _generate_ticker_lists())
    write_input(data_dir, "storage_events", _generate_storage_events(rng))


def _inject_faults(rng: random.Random, row: dict, fault_rate: float) -> dict:
    faults = {
        name: rng.choice(BAD_PRICES) for name in PRICES if rng.random() < fault_rate
    }
    if rng.random() < 3 * fault_rate:
        faults["volume"] = rng.choice([None, 0, -40, 2**33, 2**49])
    return {**row, **faults}


def _generate_raw_stocks(rng: random.Random) -> list[dict]:
    market_returns = {day: rng.gauss(0, 0.02) for day in TRADE_DAYS}
    rows = []
    for i, ticker in enumerate(TICKERS):
        close = 20.0 + i
        sector = SECTORS[i % len(SECTORS)]
        for day in TRADE_DAYS:
            close = round(close * (1 + market_returns[day] + rng.gauss(0, 0.004)), 2)
            if rng.random() < 0.03:
                continue
            quoted_close = close * rng.choices([1, 100, 0.01], [200, 1, 1])[0]
            volume = rng.choice([23, 32, 137, 900])
            original_bar = make_bar(
                ticker, day, quoted_close, sector=sector, volume=volume
            )
            rows.append(_inject_faults(rng, original_bar, 0.01))
            while rng.random() < (0.85 if ticker == SKEWED_TICKER else 0.2):
                revision_day = rng.choice(
                    [day, *[d for d in TRADE_DAYS[::9] if d > day], 20240630]
                )
                revised_bar = {
                    **original_bar,
                    "dataproc": shift_date_key(revision_day, 1),
                }
                if rng.random() < 0.3:
                    revised_bar |= {"sector": rng.choice(SECTORS)}
                    revised_bar |= {"long_name": rng.choice(["", None])}
                    revised_bar |= {"is_repaired": rng.choice([True, None])}
                rows.append(_inject_faults(rng, revised_bar, 0.04))
    rows += [
        make_bar("FLAT3", day, 5.0, high_price=5.0, low_price=5.0, volume=0)
        for day in _WEEKDAYS
    ]
    rows += [
        make_bar("NULL3", day, None, volume=None, sector="Void")
        for day in _WEEKDAYS[:25]
    ]
    rows += [
        make_bar("LONG3", day, 9.0 + i * i % 11 / 8)
        for i, day in enumerate(_HALF_YEAR_DAYS)
    ]
    rows += [
        make_bar("IDLE3", day, volume=0, sector="Idle") for day in _WEEKDAYS[3:9:2]
    ]
    rows += [make_bar("ONCE3", 20240402, dataproc=20240319), *rng.sample(rows, 30)]
    rng.shuffle(rows)
    return rows


def _generate_provider_bars(rng: random.Random) -> list[dict]:
    symbols = [f"{ticker}.SA" for ticker in TICKERS] + [
        "AAA3",
        "AAA3.sa",
        "NEW3.SA",
        "OUT3.SA",
    ]
    symbols += ["AAA3.XQ", "AAA3.XQ ", "B.SA.XQ"]
    rows = []
    for symbol in symbols:
        for day in _WEEKDAYS[-24:] + date_keys_between(20240701, 20240705):
            midnight = datetime.combine(to_date(day), datetime.min.time())
            for _ in range(
                rng.choice([0, 1, 1, 2, 9 if SKEWED_TICKER in symbol else 3])
            ):
                delay = timedelta(days=rng.choice([1, 1, 1, 9]), hours=5)
                row = make_bar("", day, round(rng.uniform(9, 11), 2)) | {
                    "update_id": len(rows) + 1,
                    "symbol": symbol,
                    "bar_ts": midnight + timedelta(hours=rng.choice([3, 3, 20, 26.99])),
                    "stock_splits": rng.choices(SPLITS, [30, 1, 1, 1, 1])[0],
                    "dividends": DIVIDENDS[len(rows) % len(DIVIDENDS)],
                    "repaired": rng.choice([False, True, None]),
                    "published_at": midnight + delay + rng.randint(-1, 1) * MICROSECOND,
                }
                rows.append(_inject_faults(rng, row, 0.05))
    rows += rng.sample(rows, 25) + [rows[-1]] * 200
    rng.shuffle(rows)
    return rows


def _generate_provider_failures(rng: random.Random) -> list[dict]:
    rows = [
        {
            "symbol": f"{ticker}.SA",
            "run_date": day,
            "attempt": attempt,
            "endpoint": "history",
        }
        for ticker in [*TICKERS, "OUT3", "GONE3"]
        for day in date_keys_between(20240626, 20240708)
        for attempt in (1, 2, 3)
        if rng.random() < 0.4
    ]
    rows += [{**row, "message": "Read timed out. (30 s)"} for row in rows[::3]]
    return (
        rows + rows[::7] + [{"symbol": "OUT3.SA", "run_date": 20240601, "attempt": 1}]
    )


def _generate_company_profiles(rng: random.Random) -> list[dict]:
    payloads = [
        '{"longName": "Caf\\u00e9 \\"A\\"\\t ", "sector": "Energy"}',
        '{"listing": {"sector": "nested"}, "longName": null}',
        '{"sector": null, "longName": "Ação", "extra": 1, "extra": 2}',
        '{"longName": "Cut", "sector": "Min',
        '{"longName": "Tail", "sector": "Mining"} trailing',
        "{'longName': 'Quoted'}",
        '[{"longName": "In a list"}]',
        "{}",
        "",
        None,
    ]
    timestamps = [
        datetime(2024, 6, 10),
        datetime(2024, 6, 28, 5),
        datetime(2024, 7, 2, 5),
    ]
    return [
        {
            "profile_id": profile_id,
            "symbol": f"{rng.choice([*TICKERS[1:], SKEWED_TICKER, SKEWED_TICKER])}.SA",
            "valid_from": rng.choice(timestamps)
            + timedelta(microseconds=rng.randint(0, 1)),
            "info": rng.choice(payloads),
        }
        for profile_id in rng.sample(range(1000), 50)
    ]


def _generate_ticker_lists() -> list[dict]:
    bodies = [
        '{"tickers": ["CUT3", "OFF3"',
        '{"tickers": ["CUT3"], "title": "unfinish',
        '{"tickers": ["TAIL3"]}]',
        '{"tickers": "TEXT3"}',
        '{"tickers": null}',
        '{"symbols": ["OTHER3"]}',
        '[{"tickers": ["LIST3"]}]',
        '\r\n{"title": "x",\r\n"tickers": ["NULL3", "IDLE3"]}\r\n',
        "",
        None,
    ]
    return [
        make_ticker_list(
            1, *TICKERS, SKEWED_TICKER, None, 12, ["AAA3"], {"ticker": "X"}, True
        ),
        make_ticker_list(2, SKEWED_TICKER, "AAA3", "NEW3", "GONE3", "AAA3"),
        make_ticker_list(3),
        make_ticker_list(4, "LONG3", SKEWED_TICKER, "FLAT3", "LONG3"),
        *[{**make_ticker_list(10 + i), "body": body} for i, body in enumerate(bodies)],
    ]


def _generate_storage_events(rng: random.Random) -> list[dict]:
    run_dates = [shift_date_key(day, 1) for day in TRADE_DAYS] + [
        20240701,
        20240616,
        20991231,
    ]
    edge_case_keys = [
        "raw/stocks/_SUCCESS",
        "raw/stocks/dataproc=latest/_SUCCESS",
        "raw/stocks/dataproc=20240402/_SUCCESS.tmp",
        "raw/stocks/dataproc=20240402/_SUCCESS\n",
        "raw/stocks/dataproc=20240402/deep/_SUCCESS",
        "raw/stocks/dataproc=20240402/_success",
        "raw/stocks_old/_SUCCESS",
        "refined/stocks/datatrade=20240401/ticker=A/part.parquet",
        "results/relatório do dia/1.csv",
        "results/\N{REPLACEMENT CHARACTER}.csv",
        "/rooted",
        "bare",
        "",
    ]
    start_time = datetime(2024, 3, 10)

    def generate_record() -> object:
        partition_prefix = f"raw/stocks/dataproc={rng.choice(run_dates)}/"
        object_keys = [
            f"{partition_prefix}_SUCCESS",
            f"{partition_prefix}{rng.randrange(2)}.parquet",
        ]
        key = rng.choice(object_keys * 2 + [None])
        key = quote_plus(rng.choice(edge_case_keys) if key is None else key, safe="/")
        event_time = start_time + timedelta(minutes=30 * rng.randrange(900))
        event_time += timedelta(milliseconds=rng.randrange(2))
        event_name = rng.choice(EVENT_NAMES)
        size = rng.choice([0, 16383, 16384, 2**33, None])
        valid_record = make_event_record(
            key, f"{event_time.isoformat(timespec='milliseconds')}Z", event_name, size
        )
        malformed_records = [
            {**valid_record, "eventTime": "yesterday"},
            {**valid_record, "eventTime": "2024-02-30T00:00:00.000Z"},
            {**valid_record, "s3": "none"},
            {"eventTime": valid_record["eventTime"], "s3": valid_record["s3"]},
            make_event_record(f"{partition_prefix}%zz.parquet"),
            make_event_record(f"{partition_prefix}%FF.parquet"),
            None,
            7,
        ]
        return valid_record if rng.random() < 0.9 else rng.choice(malformed_records)

    rows = [
        make_delivery(i, *[generate_record() for _ in range(rng.randint(0, 6))])
        for i in range(250)
    ]
    payloads = [
        None,
        "",
        rows[5]["payload"][:-1],
        json.dumps({"Event": "Test"}),
        '{"Records": 1}',
    ]
    rows += [
        {**make_delivery(900 + i), "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    rows += rng.sample(rows, 20) + [rows[9]] * 100
    rng.shuffle(rows)
    return rows
