import json
import math
import time
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest

from barlake import schemas
from barlake.plans import extract
from barlake.plans.daily import run_day
from barlake.plans.transform import run_committed_transform
from barlake.sources.providers import FeedProvider, PacedProvider, Request
from barlake.sources.ticker_lists import (
    read_list_files,
    report_malformed_lists,
    get_ticker_universe,
)
from barlake.storage.lake import LEASE_FOLDER, RAW_TABLE, Lake
from tests.builders import (
    make_bar,
    data_files,
    make_df,
    make_ticker_list,
    update,
    values,
)

RUN_DATE = 20240116
TICKERS = ("OK3", "ONCE3", "TWICE3", "NONE3")


@pytest.fixture
def lists(spark):
    return make_df(
        spark,
        [make_ticker_list(1, *TICKERS), make_ticker_list(2, "OK3")],
        schemas.TICKER_LISTS,
    )


@pytest.fixture
def provider(spark) -> FeedProvider:
    updates = [
        update(1, "OK3.SA", "2024-01-12T03:00", "2024-01-12T21:00"),
        update(
            2, "OK3.SA", "2024-01-15T03:00", "2024-01-16T05:00", close_price=math.nan
        ),
        update(
            3,
            "OK3.SA",
            "2024-01-15T03:00",
            "2024-01-16T05:00:00.000001",
            close_price=12.0,
        ),
        update(4, "ONCE3.SA", "2024-01-13T01:00", "2024-01-13T01:00"),
        update(5, "TWICE3.SA", "2024-01-15T03:00", "2024-01-15T21:00"),
        update(6, "UNLISTED3.SA", "2024-01-15T03:00", "2024-01-15T21:00"),
    ]
    failed_attempts = [
        ("ONCE3.SA", 1),
        ("TWICE3.SA", 1),
        ("TWICE3.SA", 2),
        ("OK3.SA", 2),
    ]
    failures = [
        {"symbol": symbol, "run_date": RUN_DATE, "attempt": n}
        for symbol, n in failed_attempts
    ]
    profile = {"profile_id": 1, "symbol": "OK3.SA", "valid_from": datetime(2024, 1, 1)}
    info = '{"longName": "Ok", "sector": null}'
    return FeedProvider(
        make_df(spark, updates, schemas.PROVIDER_BARS),
        make_df(spark, failures, schemas.PROVIDER_FAILURES),
        make_df(spark, [{**profile, "info": info}], schemas.COMPANY_PROFILES),
    )


def test_extract_stores_publishes_and_commits_fetched_bars(lake, provider, lists):
    report = extract.run_extract(lake, provider, lists, RUN_DATE)
    columns = ("ticker", "datatrade", "long_name", "sector", "close_price", "dataproc")
    assert values(lake.scan_raw(), *columns) == [
        ("OK3", 20240115, "Ok", None, None, RUN_DATE),
        ("ONCE3", 20240112, "", "", 10.5, RUN_DATE),
    ]
    assert report.row_counts == {RUN_DATE: 2}
    assert values(report.missing) == [
        ("NONE3", 1, "empty", RUN_DATE),
        ("TWICE3", 2, "failed", RUN_DATE),
    ]
    assert lake.fetch_log.read().count() == len(TICKERS)
    assert (
        Path(lake.root, f"raw/stocks/dataproc={RUN_DATE}/_SUCCESS").read_bytes() == b""
    )


def test_empty_batch_fails_before_writing(lake, provider, lists):
    with pytest.raises(extract.EmptyBatchError):
        extract.run_extract(lake, provider, lists, 20240101)
    assert [path.name for path in Path(lake.root).rglob("*")] == [
        LEASE_FOLDER,
        RAW_TABLE,
    ]


def test_commit_failure_after_data_write_fails_daily_run(
    lake, provider, lists, monkeypatch
):
    def failing_commit(self, run_date):
        assert self.scan_raw().count() == 2
        raise PermissionError

    monkeypatch.setattr(Lake, "commit", failing_commit)
    with pytest.raises(PermissionError):
        run_day(lake, provider, lists, RUN_DATE)
    assert not lake.commits()
    assert not lake.refined.partitions()


def test_transform_does_not_start_without_commit_marker(
    lake, provider, lists, monkeypatch
):
    monkeypatch.setattr(Lake, "commit", lambda self, run_date: None)
    with pytest.raises(RuntimeError, match="no completion marker"):
        run_day(lake, provider, lists, RUN_DATE)
    assert not lake.refined.partitions()


def test_daily_run_reports_extract_and_transform_counts(spark, lake, provider, lists):
    lake.raw.replace_partitions(make_df(spark, [make_bar("OLD3", 20240104)]))
    report = run_day(lake, provider, lists, RUN_DATE)
    assert (report.extract.row_counts, report.transform.row_count) == ({RUN_DATE: 2}, 3)
    assert lake.scan_refined().count() == 3


def test_rerun_overwrites_only_its_partition_and_commit_marker(
    spark, lake, provider, lists
):
    lake.raw.replace_partitions(
        make_df(spark, [make_bar("GONE3", 20240112), make_bar("GONE3", 20240115)])
    )
    extract.commit_runs(lake, [20240113, RUN_DATE])
    previous_run_files = data_files(lake.raw.partition_folder(20240113))
    assert lake.scan_raw().count() == 2

    extract.store_runs(lake, provider, lists, [RUN_DATE])
    assert list(lake.commits()) == [20240113]
    extract.run_extract(lake, provider, lists, RUN_DATE)
    assert values(lake.scan_raw(), "dataproc", "ticker") == [
        (20240113, "GONE3"),
        (RUN_DATE, "OK3"),
        (RUN_DATE, "ONCE3"),
    ]
    assert list(lake.commits()) == [20240113, RUN_DATE]
    assert data_files(lake.raw.partition_folder(20240113)) == previous_run_files


def test_resume_skips_committed_runs_and_retries_incomplete_runs(
    spark, lake, provider, lists
):
    extract.run_extract(lake, provider, lists, 20240115)
    committed_files = data_files(lake.raw.location)
    lake.raw.replace_partitions(make_df(spark, [make_bar("HALF3", 20240115)]))
    assert run_committed_transform(lake, RUN_DATE).runs_left_out == (RUN_DATE,)
    assert values(lake.scan_refined(), "ticker") == [("OK3",), ("ONCE3",)]

    dates = [20240115, RUN_DATE, 20240117]
    assert extract.resume(lake, provider, lists, dates).row_counts == {
        RUN_DATE: 2,
        20240117: 3,
    }
    assert extract.resume(lake, provider, lists, dates).row_counts == {}
    assert committed_files < data_files(lake.raw.location)
    summary = values(
        extract.summarise_committed_runs(lake), "dataproc", "row_count", "marker_count"
    )
    assert summary == [(20240115, 2, 1), (RUN_DATE, 2, 1), (20240117, 3, 1)]


def test_backfill_loads_only_missing_dates_with_bars(spark, lake, provider, lists):
    lake.raw.replace_partitions(make_df(spark, [make_bar("KEPT3", 20240114)]))
    report = extract.backfill(lake, provider, lists, 20240112, 20240117)
    assert (
        list(report.row_counts)
        == list(lake.commits())
        == [20240113, 20240114, RUN_DATE, 20240117]
    )
    df = lake.scan_raw().filter("ticker IN ('OK3', 'KEPT3')")
    assert values(df, "dataproc", "ticker", "close_price") == [
        (20240113, "OK3", 10.5),
        (20240114, "OK3", 10.5),
        (20240115, "KEPT3", 10.0),
        (RUN_DATE, "OK3", None),
        (20240117, "OK3", 12.0),
    ]


def test_reads_multiline_list_files_and_reports_malformed_files(
    spark, tmp_path, caplog
):
    (tmp_path / "good.json").write_text(
        json.dumps({"tickers": ["A3", "B4", "A3"]}, indent=4)
    )
    (tmp_path / "cut.json").write_text('{"tickers": ["C3",')
    lists_df = read_list_files(spark, str(tmp_path))
    assert values(get_ticker_universe(lists_df)) == [("A3",), ("B4",)]
    assert report_malformed_lists(lists_df) == 1
    assert "cut.json" in caplog.text


@pytest.fixture
def logged_lookup(tmp_path):
    """Return a fake provider lookup that writes a timestamp file for each call."""

    def lookup(log_dir: Path, request: Request) -> dict | None:
        with open(log_dir / f"{request.symbol}-{request.attempt}", "x") as log_file:
            log_file.write(str(time.time()))
        if request.symbol == "TWICE3.SA" or (request.symbol, request.attempt) == (
            "ONCE3.SA",
            1,
        ):
            raise ConnectionError("refused")
        if request.symbol == "NONE3.SA":
            return None
        return {
            "bar_ts": datetime(2024, 1, 15, 23, tzinfo=timezone(timedelta(hours=-3))),
            "open_price": math.nan,
            "close_price": "not a number" if request.symbol == "JUNK3.SA" else 10,
            "volume": 5,
            "dividends": 0.0,
        }

    (tmp_path / "calls").mkdir()
    return partial(lookup, tmp_path / "calls")


def test_live_provider_retries_only_on_failure(spark, lake, logged_lookup, tmp_path):
    lists_df = make_df(
        spark, [make_ticker_list(1, *TICKERS, "JUNK3")], schemas.TICKER_LISTS
    )
    live_provider = PacedProvider(
        logged_lookup, tasks=2, threads=2, pause_seconds=(0, 0)
    )
    report = extract.run_extract(lake, live_provider, lists_df, RUN_DATE)

    columns = (
        "ticker",
        "datatrade",
        "long_name",
        "open_price",
        "close_price",
        "volume",
    )
    assert values(lake.scan_raw(), *columns) == [
        ("OK3", 20240115, "", None, 10.0, 5),
        ("ONCE3", 20240115, "", None, 10.0, 5),
    ]
    assert values(report.missing, "ticker", "outcome") == [
        ("JUNK3", "failed"),
        ("NONE3", "empty"),
        ("TWICE3", "failed"),
    ]
    first_attempts = {f"{ticker}.SA-1" for ticker in (*TICKERS, "JUNK3")}
    retries = {f"{ticker}.SA-2" for ticker in ("ONCE3", "TWICE3", "JUNK3")}
    assert {
        path.name for path in (tmp_path / "calls").iterdir()
    } == first_attempts | retries


def test_calls_are_rate_limited_even_after_failure(lists, logged_lookup, tmp_path):
    PacedProvider(logged_lookup, tasks=1).fetch(get_ticker_universe(lists), [RUN_DATE])
    call_times = sorted(
        float(path.read_text()) for path in (tmp_path / "calls").iterdir()
    )
    assert len(call_times) == 6
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[1:]))
        >= 0.5
    )
