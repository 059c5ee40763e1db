"""Tests for read consistency while a catalog table's partitions or definition change."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from barlake.plans import maintenance
from barlake.plans.analyst_sql import run_sql
from barlake.plans.daily import run_day
from barlake.plans.rollback import roll_back_runs
from barlake.plans.transform import run_transform
from barlake.schemas import DOUBLE, RAW_STOCKS, declare
from barlake.sources.inputs import Inputs
from barlake.sources.providers import FeedProvider
from barlake.storage import files
from barlake.storage.catalog_entry import CatalogEntry
from barlake.storage.lake import RAW_TABLE, Lake
from barlake.storage.table import Table
from tests.builders import make_bar, data_files, make_df, values

DAYS = (20240103, 20240104, 20240105)
BARS = [make_bar(ticker, day) for ticker in ("0012", "A/B %") for day in DAYS]
KEYS = sorted((row["datatrade"], row["ticker"]) for row in BARS)
FIELDS = {field.name: field.dataType for field in RAW_STOCKS}


@pytest.fixture
def loaded(spark, lake) -> Lake:
    correction = make_bar("0012", DAYS[0], 50.0, dataproc=20240110)
    maintenance.import_history(lake, make_df(spark, [*BARS, correction]), commit=True)
    return lake


def add_post_call_hook(monkeypatch, target: object, method: str, hook) -> None:
    original = getattr(target, method)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        hook(*args)
        return result

    monkeypatch.setattr(target, method, wrapper)


@pytest.mark.parametrize("layout", [("datatrade",), ("datatrade", "ticker")])
def test_all_dates_stay_visible_during_partition_swap(loaded, monkeypatch, layout):
    lake = replace(loaded, refined_partitions=layout)
    snapshots = []
    other_lake = replace(lake, database=f"{lake.database}_elsewhere")
    run_transform(lake, 20240201)

    def record_snapshots(*_) -> None:
        other_lake.publish_refined()
        snapshots.extend(
            values(source.scan_refined(), "datatrade", "ticker")
            for source in (lake, other_lake)
        )

    add_post_call_hook(monkeypatch, files, "move", record_snapshots)
    maintenance.compact_refined(lake)
    roll_back_runs(lake, [20240110])
    record_snapshots()
    assert len(snapshots) > 4 * len(DAYS)
    assert all(keys == KEYS for keys in snapshots)
    assert values(lake.refined.read(), "datatrade", "ticker") == KEYS
    assert not list(Path(lake.refined.location, "_pending").iterdir())


def test_concurrent_reader_sees_complete_old_or_new_snapshot(loaded, monkeypatch):
    run_transform(loaded, 20240201)
    lake = replace(loaded, reader_seconds=1)
    snapshots = []
    done = threading.Event()

    def poll_table() -> None:
        while not done.is_set():
            snapshots.append(tuple(values(lake.scan_refined(), "dataproc")))

    def wait_for_running_query(seconds: float) -> None:
        """Block until the reader finishes a query, so the grace period suffices on slow machines."""
        completed_queries = len(snapshots)
        while len(snapshots) == completed_queries and not reader.done():
            done.wait(0.05)

    monkeypatch.setattr(
        "barlake.storage.lake.time", SimpleNamespace(sleep=wait_for_running_query)
    )
    with ThreadPoolExecutor() as pool:
        reader = pool.submit(poll_table)
        try:
            run_transform(lake, 20240202)
        finally:
            done.set()
        reader.result()
    assert set(snapshots) == {
        ((run_date,),) * len(KEYS) for run_date in (20240201, 20240202)
    }


def test_readers_see_all_rows_after_writer_crashes_mid_swap(loaded, monkeypatch):
    def simulate_crash(*_) -> None:
        raise InterruptedError

    run_transform(loaded, 20240201)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        add_post_call_hook(patch, files, "move", simulate_crash)
        maintenance.compact_refined(loaded)
    assert len(loaded.refined.partitions()) < len(DAYS)
    for lake in (loaded, replace(loaded, database=f"{loaded.database}_new")):
        assert (
            values(run_sql(lake, "SELECT datatrade, ticker FROM refined_stocks").read())
            == KEYS
        )

    run_transform(loaded, 20240202)
    assert not any("_pending" in path for path in loaded.scan_refined().inputFiles())


def test_daily_run_and_query_sync_changed_partitions_without_table_repair(
    spark, loaded, awkward_dir, monkeypatch
):
    run_transform(loaded, 20240201)
    statements = []
    listed_dirs = []
    inputs = Inputs(spark, awkward_dir)
    add_post_call_hook(monkeypatch, spark, "sql", statements.append)
    add_post_call_hook(
        monkeypatch, files, "children", lambda spark, folder: listed_dirs.append(folder)
    )

    run_day(
        loaded, FeedProvider.from_inputs(inputs), inputs.read("ticker_lists"), 20240702
    )
    loaded.raw.move_partitions([20240110], loaded.path("aside"))
    runs = values(run_sql(loaded, "SELECT DISTINCT dataproc FROM raw_stocks").read())
    assert runs == [(20240104,), (20240105,), (20240106,), (20240702,)]
    changes = re.findall(
        r"(ADD|DROP) [A-Z ]+ \(`dataproc` = '(\d+)'\)", "".join(statements)
    )
    assert changes == [("ADD", "20240702"), ("DROP", "20240110")]
    assert not any(statement.startswith("REPAIR") for statement in statements)
    assert not any("=" in folder for folder in listed_dirs)


@pytest.mark.parametrize(
    "change", ["columns", "location", "partitions", "no partitions"]
)
def test_table_stays_queryable_during_definition_change(
    spark, loaded, monkeypatch, change
):
    relocated = replace(loaded.raw, location=loaded.path("elsewhere"))
    table = {
        "columns": replace(loaded.raw, schema=declare(**FIELDS | {"volume": DOUBLE})),
        "location": relocated,
        "partitions": replace(relocated, partition_by=("datatrade", "ticker")),
        "no partitions": replace(relocated, partition_by=()),
    }[change]
    make_df(spark, BARS).write.partitionBy(*table.partition_by).parquet(
        relocated.location
    )
    files_before, counts = data_files(loaded.root), []

    def record_row_count(*args) -> None:
        if not re.match("get|list|tableExists", str(args[-1 if len(args) == 1 else 1])):
            spark.catalog.refreshTable(loaded.table_name(RAW_TABLE))
            counts.append(loaded.scan_raw().count())

    for target, method in (
        (spark, "sql"),
        (CatalogEntry, "_call"),
        (CatalogEntry, "_alter"),
    ):
        add_post_call_hook(monkeypatch, target, method, record_row_count)
    loaded.publish(RAW_TABLE, table)
    assert counts == sorted(counts, reverse=True)
    assert set(counts) == ({7} if change == "columns" else {7, 6})
    definition = CatalogEntry(spark, loaded.table_name(RAW_TABLE)).definition()
    assert definition.columns == {
        f.name: f.dataType.simpleString() for f in table.schema
    }
    assert (definition.partition_by, definition.is_external) == (
        table.partition_by,
        True,
    )
    assert [entry.name for entry in spark.catalog.listTables(loaded.database)] == [
        RAW_TABLE
    ]
    assert data_files(loaded.root) == files_before


def test_invalid_definition_leaves_existing_table_intact(loaded):
    with pytest.raises(AnalysisException):
        loaded.publish(RAW_TABLE, replace(loaded.raw, partition_by=("no_such_column",)))
    assert loaded.scan_raw().count() == 7


def test_table_is_replaced_when_metastore_cannot_alter_it(spark, loaded, monkeypatch):
    monkeypatch.setattr(CatalogEntry, "can_become", lambda entry, other: False)
    table = Table(spark, loaded.path("by_day"), RAW_STOCKS, ("datatrade",))
    table.replace_partitions(make_df(spark, BARS))
    loaded.publish(RAW_TABLE, table)
    assert values(loaded.scan_raw(), "datatrade", "ticker") == KEYS
