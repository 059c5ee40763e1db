"""Test writers that stall just after passing fencing checks and resume after a lease takeover."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from barlake.plans import maintenance
from barlake.plans.transform import run_transform
from barlake.storage import files
from barlake.storage.lake import RAW_TABLE, Lake
from barlake.storage.lease import LeaseLostError
from tests.builders import make_bar, make_df, values
from tests.test_fencing import expire_leases

RUN_DATE = 20240105


def replace_writer_at_next_claim(
    monkeypatch, lake: Lake, successor_job: Callable[[], object]
) -> None:
    def claim_after_takeover(*args) -> bool:
        monkeypatch.undo()
        expire_leases(lake)
        with ThreadPoolExecutor() as pool:
            pool.submit(successor_job).result()
        return files.claim(*args)

    monkeypatch.setattr(files, "claim", claim_after_takeover)


def test_stale_writer_cannot_commit_incomplete_successor_run(spark, lake, monkeypatch):
    def write_without_commit() -> None:
        with lake.writing(RAW_TABLE) as successor:
            successor.raw.replace_partitions(
                make_df(spark, [make_bar("HALF", 20240104)])
            )

    with pytest.raises(LeaseLostError, match="taken over"), lake.writing(
        RAW_TABLE
    ) as writer:
        writer.raw.replace_partitions(make_df(spark, [make_bar("A", 20240104)]))
        replace_writer_at_next_claim(monkeypatch, lake, write_without_commit)
        writer.commit(RUN_DATE)
    assert values(lake.raw.read(), "ticker") == [("HALF",)]
    assert not lake.commits()


def test_stale_writer_cannot_leave_pending_swap_for_recovery(spark, lake, monkeypatch):
    maintenance.import_history(
        lake, make_df(spark, [make_bar("A", 20240104)]), commit=True
    )
    run_transform(lake, 20240201)
    replace_writer_at_next_claim(
        monkeypatch, lake, lambda: run_transform(lake, 20240203)
    )
    with pytest.raises(LeaseLostError):
        run_transform(lake, 20240202)
    maintenance.compact_refined(lake)
    assert values(lake.scan_refined(), "dataproc") == [(20240203,)]


def test_commit_is_idempotent_and_leaves_no_pending_files(lake):
    lake.commit(RUN_DATE)
    initial_commits = lake.commits()
    lake.commit(RUN_DATE)
    assert lake.commits() == initial_commits and list(initial_commits) == [RUN_DATE]
    assert not list(Path(lake.raw.location, "_pending").iterdir())
