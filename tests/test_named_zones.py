"""Tests for exchange time zones with daylight saving, in streams and with a fake live client."""

import pytest

from barlake.cli import main
from barlake.functions.exchange import Exchange
from barlake.sources.providers import PacedProvider
from tests.builders import make_ticker_list, update, values, write_input


def test_stream_assigns_trade_dates_across_dst_transition(spark, lake, tmp_path):
    # Midnight in DST, then a late trade and midnight in standard time. No fixed offset fits all.
    timestamps = ["2024-04-05 03:00", "2024-04-09 03:30", "2024-04-10 04:00"]
    updates = [update(n, "A.XQ", ts, "2024-04-11") for n, ts in enumerate(timestamps)]
    write_input(tmp_path, "provider_bars", updates)
    write_input(tmp_path, "ticker_lists", [make_ticker_list(1, "A")])
    exchange_args = ["--suffix", ".XQ", "--zone", "America/Santiago"]
    main(
        [
            "stream",
            "feed-landing",
            "--lake",
            lake.root,
            "--inputs",
            str(tmp_path),
            *exchange_args,
        ]
    )
    landed = spark.read.parquet(lake.path("raw/updates"))
    assert values(landed, "datatrade") == [(20240405,), (20240408,), (20240410,)]


def test_unknown_time_zone_fails_before_calling_provider(spark, tmp_path):
    call_marker = tmp_path / "called"
    exchange = Exchange(zone="America/Nowhere")
    provider = PacedProvider(lambda request: call_marker.touch(), exchange=exchange)
    with pytest.raises(Exception, match="America/Nowhere"):
        provider.fetch(spark.sql("SELECT 'A' AS ticker"), [20240702])
    assert not call_marker.exists()
