"""Test concurrent SQL statements, timeouts, and indirect access to the lake's files."""

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from barlake.plans import maintenance
from barlake.plans.analyst_sql import run_sql
from barlake.plans.incremental import run_increment
from barlake.plans.transform import run_transform
from barlake.storage.fencing import TimeLimitError
from barlake.storage.lake import RAW_TABLE, REFINED_TABLE, Lake
from barlake.storage.lease import TableLockedError
from tests.builders import get_file_mtimes, make_bar, data_files, make_df, values

SLOW_INSERT = """
INSERT INTO raw_stocks (ticker, long_name, datatrade, dataproc)
SELECT 'SLOW', reflect('java.lang.Thread', 'sleep', id + :millis), 20240104, 20240105 FROM range(1)
"""
TICKERS_QUERY = "SELECT ticker FROM raw_stocks"


def seed_lake(lake: Lake, ticker: str) -> Lake:
    maintenance.import_history(
        lake, make_df(lake.spark, [make_bar(ticker, 20240104)]), commit=True
    )
    return lake


@pytest.fixture
def loaded(lake) -> Lake:
    return seed_lake(lake, "A")


def test_running_insert_does_not_affect_session_or_other_lakes(spark, loaded, tmp_path):
    other_lake = seed_lake(
        replace(loaded, root=str(tmp_path), database=f"{loaded.database}_2"), "B"
    )
    assert values(loaded.scan_raw(), "ticker") == [("A",)]
    databases = {spark.catalog.currentDatabase()}
    with ThreadPoolExecutor() as pool:
        insert_future = pool.submit(run_sql, loaded, SLOW_INSERT, {"millis": 3000})
        while not insert_future.done():
            databases.add(spark.catalog.currentDatabase())
            assert values(run_sql(other_lake, TICKERS_QUERY).read()) == [("B",)]
            assert ("A",) in values(loaded.scan_raw(), "ticker")
        insert_future.result()
    assert len(databases | {spark.catalog.currentDatabase()}) == 1
    assert values(loaded.scan_raw(), "ticker") == [("A",), ("SLOW",)]


def test_timeout_cancels_statement_and_releases_lease(loaded):
    files_before = data_files(loaded.raw.location)
    start_time = time.monotonic()
    with pytest.raises(TimeLimitError):
        run_sql(loaded, SLOW_INSERT, {"millis": 120_000}, time_limit=2)
    assert time.monotonic() - start_time < 60
    with loaded.writing(RAW_TABLE):
        assert data_files(loaded.raw.location) == files_before


def test_read_only_definitions_persist_and_require_no_lease(spark, loaded):
    view_name = f"own_{uuid.uuid4().hex}"
    spark.range(5, 6).createTempView(f"{view_name}_given")
    with loaded.writing(RAW_TABLE, REFINED_TABLE):
        for statement in (
            f'CREATE TEMPORARY VIEW {view_name} USING parquet OPTIONS (path "{loaded.raw.location}")',
            "CREATE FUNCTION doubled(x BIGINT) RETURNS BIGINT RETURN 2 * x",
            f"DECLARE {view_name}_step = 3",
        ):
            run_sql(loaded, statement, read_only=True)
        total_expr = f"doubled(volume) + {view_name}_step + (TABLE {view_name}_given)"
        query = f"SELECT ticker, {total_expr} AS total FROM {view_name}"
        assert values(run_sql(loaded, query, read_only=True).read()) == [("A", 208)]
        run_sql(loaded, f"DROP TEMPORARY VARIABLE {view_name}_step", read_only=True)


def test_query_retries_when_input_files_are_replaced(loaded, monkeypatch):
    def store_after_transform(lake, parent, df):
        monkeypatch.undo()
        df.collect()
        run_transform(loaded, 20240202)
        with pytest.raises(Exception, match="FILE_NOT_EXIST") as exc_info:
            lake.store(parent, df)
        raise exc_info.value

    run_transform(loaded, 20240201)
    monkeypatch.setattr(Lake, "store", store_after_transform)
    assert values(run_sql(loaded, "SELECT dataproc FROM refined_stocks").read()) == [
        (20240202,)
    ]


def test_incremental_run_falls_back_to_full_refresh_after_sql_write(loaded):
    run_increment(loaded)
    run_sql(loaded, "TABLE refined_stocks")
    assert run_increment(loaded).rewritten_dates == ()
    run_sql(
        loaded,
        "INSERT OVERWRITE refined_stocks (ticker, datatrade) VALUES ('B', 20240103)",
    )
    assert values(loaded.scan_refined(), "ticker") == [("B",)]
    assert run_increment(loaded).rewritten_dates is None
    assert values(loaded.scan_refined(), "ticker") == [("A",)]


def test_partition_or_database_located_in_lake_requires_lease(loaded):
    nested_db = f"{loaded.database}_inside"
    partition_dir = loaded.raw.partition_folder(20240105)
    run_sql(
        loaded,
        "CREATE TABLE mine (ticker STRING, p INT) USING parquet PARTITIONED BY (p)",
    )
    run_sql(
        loaded, f'ALTER TABLE mine ADD PARTITION (p = 1) LOCATION "{partition_dir}"'
    )
    run_sql(loaded, f'CREATE DATABASE {nested_db} LOCATION "{partition_dir}"')
    mtimes_before = get_file_mtimes(loaded.root)
    for statement in (
        "INSERT INTO mine VALUES ('B', 1)",
        "TRUNCATE TABLE mine",
        "DROP TABLE mine",
        f"CREATE TABLE {nested_db}.notes USING parquet AS SELECT 1 AS n",
    ):
        with loaded.writing(RAW_TABLE), pytest.raises(TableLockedError):
            run_sql(loaded, statement)
    assert get_file_mtimes(loaded.root) == mtimes_before
