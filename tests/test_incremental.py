import pytest
from pyspark.sql.functions import col

from barlake.functions.dates import date_keys_between
from barlake.operators.refinement import refine
from barlake.plans import incremental, ledger
from barlake.plans.incremental import run_increment
from barlake.storage.table import Table
from tests.builders import make_bar, data_files, make_df, values
from tests.compare import assert_same_rows

RUN_DATE = 20240601
DAYS = date_keys_between(20240101, 20240420)[::4]


def history() -> list[dict]:
    """Return bars for two tickers that trade every fourth day and one that stops early."""
    rows = [
        make_bar(t, day, 10.0 + n * n % 7) for t in "AB" for n, day in enumerate(DAYS)
    ]
    return [
        {**row, "dataproc": 20240421}
        for row in [*rows, *[make_bar("C", day) for day in DAYS[:3]]]
    ]


@pytest.fixture
def loaded(spark, lake):
    lake.raw.replace_partitions(make_df(spark, history()))
    assert run_increment(lake, run_date=RUN_DATE).rewritten_dates is None
    return lake


def write_raw_batch(lake, run_date: int, *rows: dict) -> None:
    lake.raw.replace_partitions(
        make_df(lake.spark, [{**row, "dataproc": run_date} for row in rows])
    )


def assert_matches_full_refresh(lake) -> None:
    assert_same_rows(lake.scan_refined(), refine(lake.raw.read(), RUN_DATE))


def test_late_correction_rewrites_only_affected_partitions(loaded):
    files_before = {
        day: data_files(loaded.refined.partition_folder(day)) for day in DAYS
    }
    write_raw_batch(
        loaded, 20240501, make_bar("A", DAYS[5], 99.0, sector="Mining"), history()[-4]
    )
    report = run_increment(loaded, run_date=RUN_DATE)

    assert report.applied_runs == (20240501,)
    assert report.rewritten_dates == tuple(DAYS[5:20])
    rewritten = [
        d
        for d in DAYS
        if data_files(loaded.refined.partition_folder(d)) != files_before[d]
    ]
    assert rewritten == DAYS[5:20]
    assert_matches_full_refresh(loaded)


def test_lookback_includes_prior_bars_regardless_of_age(loaded):
    write_raw_batch(
        loaded,
        20240501,
        make_bar("C", 20240430, 50.0),
        make_bar("A", 20240430),
        make_bar("NEW", 20240430),
    )
    write_raw_batch(loaded, 20240502, make_bar("B", 20240103, None, volume=None))
    run_increment(loaded, run_date=RUN_DATE)
    assert_matches_full_refresh(loaded)


def test_unchanged_refetches_and_repeated_increments_rewrite_nothing(loaded):
    files_before = data_files(loaded.refined.location)
    write_raw_batch(loaded, 20240501, *history()[:5])
    assert run_increment(loaded, run_date=RUN_DATE).rewritten_dates == ()
    assert run_increment(loaded, run_date=RUN_DATE).applied_runs == ()
    assert data_files(loaded.refined.location) == files_before
    assert values(ledger.applied_runs(loaded).read(), "dataproc") == [
        (20240421,),
        (20240501,),
    ]


def test_backfill_does_not_override_later_runs(loaded):
    write_raw_batch(
        loaded, 20240418, make_bar("A", DAYS[-2], 77.0), make_bar("LATE", DAYS[-2])
    )
    assert run_increment(loaded, run_date=RUN_DATE).rewritten_dates == (DAYS[-2],)
    assert_matches_full_refresh(loaded)


def test_rerun_that_reverts_a_correction_triggers_full_refresh(loaded):
    write_raw_batch(loaded, 20240501, make_bar("A", DAYS[-1], 99.0))
    run_increment(loaded, run_date=RUN_DATE)
    write_raw_batch(loaded, 20240501, make_bar("B", DAYS[-1], 55.0))
    loaded.commit(20240501)
    assert run_increment(loaded, run_date=RUN_DATE).rewritten_dates is None
    assert_matches_full_refresh(loaded)
    assert run_increment(loaded, run_date=RUN_DATE).applied_runs == ()


def test_bar_dropped_by_rerun_is_excluded_from_lookback(spark, lake):
    other_bar = make_bar("B", 20240103, volume=300)
    write_raw_batch(lake, 20240103, make_bar("A", 20240102))
    write_raw_batch(lake, 20240104, make_bar("A", 20240103, 50.0), other_bar)
    run_increment(lake, run_date=RUN_DATE)
    write_raw_batch(lake, 20240104, other_bar)
    run_increment(lake, run_date=RUN_DATE)
    write_raw_batch(
        lake, 20240105, make_bar("A", 20240104), {**other_bar, "is_repaired": True}
    )
    assert run_increment(lake, run_date=RUN_DATE).rewritten_dates == (
        20240103,
        20240104,
    )
    assert values(
        lake.scan_refined(), "ticker", "tr", "total_sector_traded_volume"
    ) == [
        ("A", pytest.approx(0.2), 100),
        ("A", pytest.approx(0.2), 100),
        ("B", pytest.approx(0.2), 300),
    ]


def test_late_commit_marker_is_a_noop(loaded):
    loaded.commit(20240421)
    assert run_increment(loaded, run_date=RUN_DATE) == incremental.IncrementReport(
        (), ()
    )


def test_reads_only_required_partitions(loaded, monkeypatch):
    original_read = Table.read_partitions
    scanned_dates = set()

    def spy_read_partitions(table, days):
        scanned_dates.update(days if table.location == loaded.refined.location else ())
        return original_read(table, days)

    monkeypatch.setattr(Table, "read_partitions", spy_read_partitions)
    write_raw_batch(
        loaded, 20240501, make_bar("NEW", 20240430), make_bar("C", DAYS[1], 11.0)
    )
    run_increment(loaded, run_date=RUN_DATE)
    assert scanned_dates == {*DAYS[:3], 20240430}
    write_raw_batch(
        loaded,
        20240502,
        make_bar("A", 20240501),
        make_bar("A", DAYS[0], 3.0),
        make_bar("NEW", 20240501),
    )
    run_increment(loaded, run_date=RUN_DATE)
    assert_matches_full_refresh(loaded)


def test_increment_interrupted_before_ledger_write_is_reapplied(loaded, monkeypatch):
    write_raw_batch(loaded, 20240501, make_bar("A", DAYS[-1], 99.0))
    write_raw_batch(loaded, 20240502, make_bar("B", 20240501))
    original_write = Table.replace_partitions

    def fail_on_ledger_write(table, df):
        if table.schema == ledger.APPLIED_RUNS_SCHEMA:
            raise InterruptedError
        return original_write(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", fail_on_ledger_write)
        run_increment(loaded, through=20240501, run_date=RUN_DATE)
    assert loaded.scan_refined().filter(col("datatrade") == 20240501).isEmpty()

    assert run_increment(loaded, run_date=RUN_DATE).applied_runs == (20240501, 20240502)
    assert_matches_full_refresh(loaded)
