from dataclasses import replace

import pytest

from barlake.functions.dates import date_keys_between
from barlake.operators.refinement import refine, with_run_date
from barlake.plans import maintenance
from barlake.plans.incremental import run_increment
from barlake.plans.rollback import RollbackReport, roll_back_runs
from barlake.plans.transform import run_committed_transform, run_transform
from barlake.storage.table import Table
from tests.builders import get_file_mtimes, make_bar, data_files, make_df, values
from tests.compare import assert_same_rows

RUN_DATE, BAD_RUN = 20240201, 20240110
GOOD = [
    make_bar("A", 20240103),
    make_bar("A", 20240104),
    make_bar("B", 20240104),
    make_bar("A", 20240111, 12.0),
]
BAD = [
    make_bar("A", 20240104, 99.0, sector="Mining", dataproc=BAD_RUN),
    make_bar("C", 20240104, dataproc=BAD_RUN),
    make_bar("A", 20240109, 99.0),
]


@pytest.fixture
def loaded(spark, lake):
    maintenance.import_history(lake, make_df(spark, GOOD + BAD), commit=True)
    return lake


def assert_is_rolled_back(lake) -> None:
    assert_same_rows(lake.scan_refined(), refine(make_df(lake.spark, GOOD), RUN_DATE))
    assert lake.refined.partitions() == [20240103, 20240104, 20240111]
    registered = values(maintenance.list_registered_partitions(lake), "dataproc")
    assert (
        [day for (day,) in registered]
        == list(lake.commits())
        == [20240104, 20240105, 20240112]
    )


@pytest.mark.parametrize("layout", [("datatrade",), ("datatrade", "ticker")])
def test_rollback_deletes_restores_and_recomputes_bars(loaded, layout):
    lake = replace(loaded, refined_partitions=layout)
    run_transform(lake, RUN_DATE)
    unaffected_dirs = [
        lake.raw.partition_folder(20240105),
        lake.refined.partition_folder(20240103),
    ]
    files_before = list(map(data_files, unaffected_dirs))

    report = roll_back_runs(lake, [BAD_RUN, 20240120], RUN_DATE)
    assert report == RollbackReport((BAD_RUN,), rows_deleted=2, rows_changed=2)
    assert_is_rolled_back(lake)
    assert list(map(data_files, unaffected_dirs)) == files_before
    assert len(data_files(lake.path("withdrawn"))) == 1
    assert roll_back_runs(lake, [BAD_RUN], RUN_DATE) == RollbackReport((), 0, 0)


@pytest.mark.parametrize("moves", [1, 3])
def test_interrupted_rollback_completes_on_retry(loaded, monkeypatch, moves):
    run_transform(loaded, RUN_DATE)
    original_move = Table.move_partitions
    completed_moves = []

    def fail_after_n_moves(table, days, target):
        original_move(table, days, target)
        completed_moves.append(target)
        if len(completed_moves) == moves:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "move_partitions", fail_after_n_moves)
        roll_back_runs(loaded, [BAD_RUN], RUN_DATE)
    roll_back_runs(loaded, [BAD_RUN], RUN_DATE)
    assert_is_rolled_back(loaded)


def test_full_rollback_empties_lake_and_incremental_runs_resume(spark, loaded):
    run_increment(loaded, run_date=RUN_DATE)
    assert roll_back_runs(loaded, list(loaded.commits()), RUN_DATE).rows_deleted == 6
    assert loaded.scan_raw().count() == loaded.scan_refined().count() == 0
    maintenance.import_history(loaded, make_df(spark, GOOD), commit=True)
    run_increment(loaded, run_date=RUN_DATE)
    assert_is_rolled_back(loaded)


def test_rollback_does_not_publish_run_skipped_by_transform(spark, loaded):
    uncommitted = [
        make_bar("A", 20240104, 999.0),
        make_bar("A", 20240109, 999.0),
        make_bar("NEW", 20240104),
    ]
    loaded.raw.replace_partitions(with_run_date(make_df(spark, uncommitted), 20240120))
    run_committed_transform(loaded, RUN_DATE)
    mtimes_before = get_file_mtimes(loaded.root)
    assert roll_back_runs(loaded, [20200101], RUN_DATE) == RollbackReport((), 0, 0)
    assert get_file_mtimes(loaded.root) == mtimes_before

    loaded.commit(20240120)
    roll_back_runs(loaded, [BAD_RUN], RUN_DATE)
    assert_same_rows(loaded.scan_refined(), refine(make_df(spark, GOOD), RUN_DATE))
    assert roll_back_runs(loaded, [20240120], RUN_DATE) == RollbackReport(
        (20240120,), 0, 0
    )


def test_rollback_ignores_refined_run_overwritten_by_uncommitted_run(spark, loaded):
    run_committed_transform(loaded, RUN_DATE)
    loaded.raw.replace_partitions(make_df(spark, [make_bar("A", 20240104, 999.0)]))
    roll_back_runs(loaded, [BAD_RUN], RUN_DATE)
    assert max(values(loaded.scan_refined(), "close_price")) == (12.0,)


def test_rollback_prunes_partitions_and_incremental_runs_resume(
    spark, lake, monkeypatch
):
    days = date_keys_between(20230101, 20230310)
    series = [
        make_bar("A", day, 10.0 + n * n % 7, dataproc=20240101)
        for n, day in enumerate(days)
    ]
    good_bars = [row for n, row in enumerate(series) if n not in (30, 31, 35)]
    good_bars += [make_bar("B", day, dataproc=20240101) for day in days]
    bad_bars = [
        make_bar("A", days[n], 50.0, dataproc=BAD_RUN) for n in (25, 30, 31, 35)
    ]
    maintenance.import_history(lake, make_df(spark, good_bars + bad_bars), commit=True)
    run_increment(lake, run_date=RUN_DATE)

    original_scan, scanned_paths = Table._scan, set()

    def scan_spy(table, *paths, **options):
        scanned_paths.update(paths if table.location == lake.refined.location else ())
        return original_scan(table, *paths, **options)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    assert roll_back_runs(lake, [BAD_RUN], RUN_DATE).rows_deleted == 3
    assert scanned_paths == set(map(lake.refined.partition_folder, days[11:51]))
    assert_same_rows(lake.scan_refined(), refine(make_df(spark, good_bars), RUN_DATE))

    late_bar = make_bar("A", days[31], 20.0, dataproc=20240111)
    maintenance.import_history(lake, make_df(spark, [late_bar]), commit=True)
    assert run_increment(lake, run_date=RUN_DATE).rewritten_dates[0] == days[31]
    assert_same_rows(
        lake.scan_refined(), refine(make_df(spark, [*good_bars, late_bar]), RUN_DATE)
    )
