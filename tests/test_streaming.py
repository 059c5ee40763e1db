"""Test that streaming jobs match their batch SQL regardless of batching, failures and restarts."""

import os
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, md5

from barlake.plans.transform import run_transform
from barlake.queries import streams_sql
from barlake.sources.inputs import Inputs
from barlake.sources.ticker_lists import get_ticker_universe
from barlake.streaming import live_table, monitors, quotes, volumes
from barlake.streaming.runner import StreamJob
from barlake.streaming.trigger import (
    publish_commit_events,
    get_commit_log,
    refresh_trigger,
)
from tests.builders import (
    add_input_file,
    make_bar,
    data_files,
    make_delivery,
    make_df,
    make_event_record,
    update,
    values,
)
from tests.compare import assert_matches_sql

JOBS = [
    (quotes.feed_landing, "provider_bars", streams_sql.STREAM_FEED_INGEST),
    (quotes.latest_quotes, "provider_bars", streams_sql.STREAM_LATEST_QUOTES),
    (quotes.live_atr, "provider_bars", streams_sql.STREAM_LIVE_ATR),
    (volumes.sector_volume, "raw_stocks", streams_sql.STREAM_SECTOR_VOLUME),
    (monitors.lake_activity, "storage_events", streams_sql.STREAM_LAKE_ACTIVITY),
    (monitors.late_file_alerts, "storage_events", streams_sql.STREAM_LATE_FILE_ALERTS),
    (monitors.write_sessions, "storage_events", streams_sql.STREAM_WRITE_SESSIONS),
]

MARKER_KEY = "raw/stocks/dataproc%3D20240105/_SUCCESS"


def fail_before_checkpoint(job: StreamJob) -> StreamJob:
    """Return a copy of the job that fails after writing a batch but before Spark commits it."""

    def on_batch(batch, batch_id):
        job.on_batch(batch, batch_id)
        raise InterruptedError

    return replace(job, on_batch=on_batch)


@pytest.fixture
def arrivals(spark, tmp_path):
    """Provide a function that appends rows to an input table and returns the table as a stream."""

    def append_and_stream(table: str, rows):
        add_input_file(tmp_path / "arrivals", table, rows)
        return Inputs(spark, str(tmp_path / "arrivals")).stream(table)

    return append_and_stream


@pytest.mark.parametrize(
    ("build", "table", "statement"), JOBS, ids=[build.__name__ for build, _, _ in JOBS]
)
def test_output_matches_batch_sql_after_each_batch_and_restart(
    spark, lake, awkward_dir, tmp_path, arrivals, monkeypatch, build, table, statement
):
    monkeypatch.setattr(live_table, "SLOTS", 1 if build is quotes.live_atr else 2)
    reader = Inputs(spark, awkward_dir)
    if build is quotes.feed_landing:
        build = partial(build, tickers=get_ticker_universe(reader.read("ticker_lists")))
    arrivals("ticker_lists", pq.read_table(reader.path("ticker_lists")))
    rows = pq.read_table(reader.path(table))
    batch_size = rows.num_rows // 3

    for i, batch in enumerate(
        [rows[:batch_size], rows[batch_size : 2 * batch_size], rows[2 * batch_size :]]
    ):
        job = build(lake, arrivals(table, batch))
        if i == 1:
            with pytest.raises(StreamingQueryException):
                fail_before_checkpoint(job).catch_up()
        assert (
            assert_matches_sql(job.catch_up(), statement, str(tmp_path / "arrivals"))
            > 0
        )


def test_correction_moves_volume_to_new_sector(lake, arrivals):
    volumes.sector_volume(
        lake, arrivals("raw_stocks", [make_bar("A", 20240104)])
    ).catch_up()
    corrections = [
        make_bar("A", 20240104, sector=None, volume=None, dataproc=20240301),
        make_bar("A", 20240104, volume=999, dataproc=20240201),
    ]
    totals = volumes.sector_volume(lake, arrivals("raw_stocks", corrections)).catch_up()
    assert values(totals) == [(20240104, None, 1, None)]


def test_correcting_older_bar_updates_atr_but_not_latest_quote(lake, arrivals):
    initial_rows = [
        update(n, "A.SA", f"2024-01-0{n}T03:00", f"2024-01-0{n}T21:00") for n in (1, 2)
    ]
    correction = update(
        3, "A.SA", "2024-01-01T03:00", "2024-02-01T00:00", high_price=15.0
    )
    for rows, atr in ((initial_rows, 2.0), ([correction], 4.0)):
        feed = arrivals("provider_bars", rows)
        assert values(quotes.live_atr(lake, feed).catch_up(), "tr", "atr") == [
            (2.0, atr)
        ]
        assert values(quotes.latest_quotes(lake, feed).catch_up(), "update_id") == [
            (2,)
        ]


def test_payload_with_duplicate_json_key_is_counted(spark, lake, arrivals):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    delivery = make_delivery(1, make_event_record("raw/stocks/x", size=7))
    delivery["payload"] = delivery["payload"].replace('"size"', '"size": 1, "size"')
    hourly_activity = monitors.lake_activity(
        lake, arrivals("storage_events", [delivery])
    ).catch_up()
    assert values(hourly_activity, "created_bytes") == [(7,)]


def test_file_with_old_mtime_is_not_skipped(spark, lake, arrivals, tmp_path):
    def make_quote(update_id: int) -> dict:
        return update(
            update_id, f"S{update_id}.SA", "2024-01-02T03:00", "2024-01-02T21:00"
        )

    quotes.live_atr(lake, arrivals("provider_bars", [make_quote(1)])).catch_up()
    feed = arrivals("provider_bars", [make_quote(2)])
    os.utime(
        max((tmp_path / "arrivals" / "provider_bars.parquet").iterdir()), (0, 10**9)
    )
    assert quotes.live_atr(lake, feed).catch_up().count() == 2


def test_live_table_limits_write_amplification_for_small_batches(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(live_table, "SLOTS", 3)

    def make_quotes_df(symbol_ids: range, price: int):
        ids_df = spark.range(symbol_ids.start, symbol_ids.stop)
        symbol = md5(col("id").cast("string")).alias("symbol")
        return ids_df.select(symbol, lit(price).alias("p"))

    def count_rows(files: set) -> int:
        return sum(pq.read_metadata(path).num_rows for path in files)

    table = live_table.LiveTable(
        spark, lake.path("live"), make_quotes_df(range(0), 0).schema, buckets=8
    )
    table.apply(make_quotes_df(range(20_000), 0), 0)
    for batch_id in (1, 2, 2, 3, 4, 5, 6):
        files_before = data_files(table.location)
        table.apply(make_quotes_df(range(batch_id, 100), batch_id), batch_id)
        assert (
            batch_id % 3 == 2
            or count_rows(data_files(table.location) - files_before) < 100
        )
        table = replace(table, buckets=5) if batch_id >= 3 else table

    price_counts = values(table.read().groupBy("p").count())
    assert price_counts == [
        (0, 19_901),
        *((price, 1) for price in range(1, 6)),
        (6, 94),
    ]
    matched_df = table.look_up(make_quotes_df(range(2, 3), 0).select("symbol"))
    assert values(matched_df, "p") == [(2,)]
    assert sum("/base/" in path for path in matched_df.inputFiles()) == 1


@pytest.mark.parametrize("build", [monitors.lake_activity, monitors.write_sessions])
def test_monitors_deduplicate_deliveries_without_state_store_or_python_udfs(
    lake, arrivals, build
):
    duplicates = [make_delivery(1, make_event_record("raw/stocks/x", size=7))] * 500
    for _ in range(2):
        job = build(lake, arrivals("storage_events", duplicates))
        query = job.start()
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    assert job.stream.columns == ["delivery_id", "sent_at", "payload"]
    [row] = job.result().collect()
    assert 7 in row[-2:]


def test_late_write_event_merges_two_sessions(lake, arrivals):
    def make_write(delivery_id: int, event_time: str) -> dict:
        return make_delivery(
            delivery_id, make_event_record("raw/stocks/x", f"2024-01-05T{event_time}Z")
        )

    initial_events = arrivals(
        "storage_events", [make_write(1, "05:00:00"), make_write(2, "06:00:00")]
    )
    assert monitors.write_sessions(lake, initial_events).catch_up().count() == 2
    late_events = arrivals(
        "storage_events", [make_write(3, "05:30:00"), make_write(1, "05:00:00")]
    )
    assert values(
        monitors.write_sessions(lake, late_events).catch_up(), "object_count"
    ) == [(3,)]


def test_trigger_refreshes_once_per_batch_with_commits(lake, arrivals):
    refresh_calls = []

    def run_trigger(*deliveries: dict) -> int:
        refresh_trigger(
            lake, arrivals("storage_events", deliveries), refresh_calls.append
        ).catch_up()
        return len(refresh_calls)

    non_commit_delivery = make_delivery(
        1,
        make_event_record(f"{MARKER_KEY}.tmp"),
        make_event_record(MARKER_KEY, name="ObjectRemoved:Delete"),
        make_event_record("refined/stocks/_SUCCESS"),
        make_event_record("raw/stocks/dataproc=20240105/part-0.parquet"),
    )
    assert (
        run_trigger(
            non_commit_delivery,
            {**make_delivery(2), "payload": '{"Records": [{"eventName'},
        )
        == 0
    )
    assert (
        run_trigger(
            make_delivery(
                3, make_event_record(MARKER_KEY), make_event_record(MARKER_KEY)
            ),
            make_delivery(4, make_event_record(MARKER_KEY)),
        )
        == 1
    )
    assert run_trigger() == 1
    assert run_trigger(make_delivery(5, make_event_record("raw/stocks/_SUCCESS"))) == 2


def test_commit_is_reprocessed_after_failed_refresh(spark, lake):
    def fail_refresh(_):
        raise InterruptedError

    def make_trigger(refresh) -> StreamJob:
        return refresh_trigger(
            lake, get_commit_log(lake).stream("storage_events"), refresh
        )

    lake.raw.replace_partitions(make_df(spark, [make_bar("A", 20240104)]))
    publish_commit_events(lake, [20240105])
    with pytest.raises(StreamingQueryException):
        make_trigger(fail_refresh).catch_up()
    assert values(make_trigger(run_transform).catch_up(), "close_price") == [(10.0,)]

    lake.raw.replace_partitions(
        make_df(spark, [make_bar("A", 20240104, 12.0, dataproc=20240107)])
    )
    publish_commit_events(lake, [20240107])
    assert values(make_trigger(run_transform).catch_up(), "close_price") == [(12.0,)]
