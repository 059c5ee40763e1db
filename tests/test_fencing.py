"""Test lease loss, job timeouts and hanging provider calls.

All providers in this module are fakes.
"""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from barlake import schemas
from barlake.plans import extract, maintenance
from barlake.plans.transform import run_transform
from barlake.sources.providers import PacedProvider
from barlake.storage import files
from barlake.storage.fencing import TimeLimitError
from barlake.storage.lake import LEASE_FOLDER, RAW_TABLE, REFINED_TABLE, Lake
from barlake.storage.lease import TableLockedError, LeaseLostError
from barlake.storage.table import Table
from tests.builders import get_file_mtimes, make_bar, make_df, make_ticker_list, values

RUN_DATE = 20240116


@pytest.fixture
def lists(spark):
    return make_df(
        spark, [make_ticker_list(1, "OK3", "SLOW3", "STUCK3")], schemas.TICKER_LISTS
    )


def make_hanging_provider(
    should_hang=lambda request: False, **options
) -> PacedProvider:
    def lookup(request):
        if should_hang(request):
            threading.Event().wait()
        return {"bar_ts": datetime(2024, 1, 15, 3), "close_price": 10.0}

    return PacedProvider(lookup, tasks=1, pause_seconds=(0, 0), **options)


def expire_leases(lake: Lake) -> None:
    """Backdate all lease files to simulate holders that stalled past lease expiry."""
    for lease_path in Path(lake.path(LEASE_FOLDER)).glob("*/*"):
        os.utime(lease_path, (0, time.time() - lake.lease_seconds - 1))


def sleeping_job(spark, seconds: int) -> int:
    return len(
        spark.sql(
            f"SELECT reflect('java.lang.Thread', 'sleep', {seconds}000L)"
        ).collect()
    )


@pytest.mark.parametrize("job", [run_transform, maintenance.compact_refined])
def test_stale_writer_does_not_swap_in_staged_rows(spark, lake, monkeypatch, job):
    maintenance.import_history(
        lake, make_df(spark, [make_bar("A", 20240104)]), commit=True
    )
    run_transform(lake, 20240201)
    original_write = Table._write
    successor_mtimes = {}

    def pause_after_staging(table, *args):
        count = original_write(table, *args)
        monkeypatch.undo()
        expire_leases(lake)
        with ThreadPoolExecutor() as pool:
            pool.submit(run_transform, lake, 20240202).result()
        successor_mtimes.update(
            get_file_mtimes(lake.refined.partition_folder(20240104))
        )
        return count

    monkeypatch.setattr(Table, "_write", pause_after_staging)
    with pytest.raises(LeaseLostError):
        job(lake)
    assert get_file_mtimes(lake.refined.location) == successor_mtimes
    assert values(lake.scan_refined(), "dataproc") == [(20240202,)]


def test_writer_with_expired_lease_does_not_commit(lake, lists, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(LeaseLostError):
        patch.setattr(Lake, "publish_raw", lambda self, runs: expire_leases(self))
        extract.run_extract(lake, make_hanging_provider(), lists, RUN_DATE)
    assert not lake.commits()
    assert extract.resume(
        lake, make_hanging_provider(), lists, [RUN_DATE]
    ).row_counts == {RUN_DATE: 3}


def test_lost_lease_is_never_reacquired(lake):
    with lake.writing(RAW_TABLE) as stale_writer:
        expire_leases(lake)
        for _ in range(2):
            with pytest.raises(LeaseLostError):
                stale_writer.commit(RUN_DATE)
            with lake.writing(RAW_TABLE) as successor:
                successor.check_fences()


def test_lease_expiry_uses_ttl_set_by_holder(lake):
    with lake.writing(RAW_TABLE):
        time.sleep(0.1)
        with pytest.raises(TableLockedError), replace(lake, lease_seconds=0.01).writing(
            RAW_TABLE
        ):
            pass


def test_spark_jobs_are_cancelled_when_lease_renewal_fails(spark, lake, monkeypatch):
    def failing_touch(spark, path):
        raise OSError("no route to the store")

    start_time = time.monotonic()
    with pytest.raises(LeaseLostError), replace(lake, lease_seconds=2).writing(
        REFINED_TABLE
    ):
        monkeypatch.setattr(files, "touch_again", failing_touch)
        sleeping_job(spark, 30)
    assert time.monotonic() - start_time < 20


def test_hanging_call_fails_only_its_ticker(lake, lists):
    def should_hang(request) -> bool:
        return request.symbol == "STUCK3.SA" or (request.symbol, request.attempt) == (
            "SLOW3.SA",
            1,
        )

    report = extract.run_extract(
        lake, make_hanging_provider(should_hang, deadline_seconds=1), lists, RUN_DATE
    )
    assert values(lake.fetch_log.read(), "ticker", "attempts", "outcome") == [
        ("OK3", 1, "fetched"),
        ("SLOW3", 2, "recovered"),
        ("STUCK3", 2, "failed"),
    ]
    assert values(report.missing, "ticker") == [("STUCK3",)]
    assert (report.timed_out_calls, list(lake.commits())) == ({RUN_DATE: 3}, [RUN_DATE])


def test_timed_out_run_is_cancelled_without_affecting_other_jobs(spark, lake, lists):
    hanging_provider = make_hanging_provider(
        lambda request: True, deadline_seconds=None
    )
    with ThreadPoolExecutor() as pool:
        unrelated_job = pool.submit(sleeping_job, spark, 6)
        with pytest.raises(TimeLimitError):
            extract.run_extract(lake, hanging_provider, lists, RUN_DATE, time_limit=4)
        assert unrelated_job.result() == 1
    extract.run_extract(lake, make_hanging_provider(), lists, RUN_DATE + 1)
    assert lake.raw.partitions() == list(lake.commits()) == [RUN_DATE + 1]
    assert not spark.sparkContext.getJobTags()


def test_timeout_between_spark_jobs_prevents_commit(lake):
    with lake.limited(0.05) as time_limited_lake:
        time.sleep(0.1)
        with pytest.raises(TimeLimitError):
            time_limited_lake.commit(RUN_DATE)
    assert not lake.commits()
