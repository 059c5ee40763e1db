"""Test that only one job at a time can write to a table, even across processes."""

import os
import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from barlake.plans import extract, maintenance
from barlake.plans.analyst_sql import run_sql
from barlake.plans.daily import run_day
from barlake.plans.feed_repair import repair_from_feed
from barlake.plans.incremental import run_increment
from barlake.plans.rollback import roll_back_runs
from barlake.plans.transform import run_committed_transform, run_transform
from barlake.sources.inputs import Inputs
from barlake.sources.providers import FeedProvider
from barlake.storage.lake import LEASE_FOLDER, RAW_TABLE, REFINED_TABLE
from barlake.storage.lease import TableLockedError
from barlake.streaming.trigger import (
    publish_commit_events,
    get_commit_log,
    refresh_trigger,
)
from tests.builders import make_bar, make_df, values


@pytest.fixture
def loaded(spark, lake):
    maintenance.import_history(
        lake, make_df(spark, [make_bar("A", 20240104)]), commit=True
    )
    return lake


def list_lake_files(lake) -> set[Path]:
    return {path for path in Path(lake.root).rglob("*") if path.is_file()}


def test_locked_tables_reject_writers_and_allow_readers(spark, loaded):
    with loaded.writing(REFINED_TABLE), loaded.writing(RAW_TABLE):
        files_before = list_lake_files(loaded)
        for job in (
            run_transform,
            run_committed_transform,
            run_increment,
            maintenance.compact_refined,
            lambda lake: roll_back_runs(lake, [20240105]),
            lambda lake: extract.run_extract(lake, None, None, 20240106),
            lambda lake: maintenance.import_history(lake, make_df(spark, [])),
            lambda lake: run_sql(
                lake, "INSERT INTO refined_stocks TABLE refined_stocks"
            ),
        ):
            with pytest.raises(TableLockedError):
                job(loaded)
        assert list_lake_files(loaded) == files_before
        assert values(run_sql(loaded, "SELECT ticker FROM raw_stocks").read()) == [
            ("A",)
        ]
    assert run_transform(loaded).row_count == 1


@pytest.mark.parametrize("table", [RAW_TABLE, REFINED_TABLE])
@pytest.mark.parametrize("job", [run_day, repair_from_feed])
def test_multi_table_job_writes_nothing_if_either_table_is_locked(
    loaded, awkward_dir, job, table
):
    inputs = Inputs(loaded.spark, awkward_dir)
    with loaded.writing(table):
        files_before = list_lake_files(loaded)
        with pytest.raises(TableLockedError):
            job(
                loaded,
                FeedProvider.from_inputs(inputs),
                inputs.read("ticker_lists"),
                20240702,
            )
        assert list_lake_files(loaded) == files_before


def test_lease_from_another_process_blocks_writes_until_expiry(loaded):
    lease_path = Path(loaded.path(f"{LEASE_FOLDER}/{REFINED_TABLE}/another-process"))
    lease_path.parent.mkdir(parents=True)
    lease_path.touch()
    with pytest.raises(TableLockedError, match="another-process"):
        run_transform(loaded)
    os.utime(lease_path, (0, time.time() - loaded.lease_seconds - 1))
    assert run_transform(loaded).row_count == 1


def test_lease_is_renewed_while_running_and_released_on_failure(lake):
    lake = replace(lake, lease_seconds=2)
    with pytest.raises(InterruptedError), lake.writing(REFINED_TABLE):
        time.sleep(3)
        with pytest.raises(TableLockedError), lake.writing(REFINED_TABLE):
            pass
        raise InterruptedError
    with lake.writing(REFINED_TABLE):
        pass


def test_refresh_is_retried_after_lock_conflict(loaded):
    publish_commit_events(loaded, [20240105])
    event_stream = get_commit_log(loaded).stream("storage_events")
    lock_conflict = threading.Event()

    def refresh(lake):
        try:
            run_transform(lake)
        except TableLockedError:
            lock_conflict.set()
            raise

    with loaded.writing(REFINED_TABLE):
        with pytest.raises(StreamingQueryException, match="Another job"):
            refresh_trigger(loaded, event_stream).catch_up()
        retrying_query = refresh_trigger(
            loaded, event_stream, refresh, wait_seconds=120
        ).start()
        assert lock_conflict.wait(120)
    retrying_query.awaitTermination()
    assert loaded.scan_refined().count() == 1
