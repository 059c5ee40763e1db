import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, md5, raise_error

from barlake.operators.refinement import refine
from barlake.plans.transform import upsert_refined
from barlake.schemas import BAR_KEY, DOUBLE, RAW_STOCKS, STRING, declare
from barlake.storage import catalog, scratch
from barlake.storage.lake import RAW_TABLE
from barlake.storage.table import SchemaMismatchError, Table
from tests.builders import make_bar, data_files, make_df, settings, values

TWO_RUNS = [make_bar("A", 20240104), make_bar("A", 20240105), make_bar("B", 20240105)]
FIELDS = {field.name: field.dataType for field in RAW_STOCKS}


def make_refined_df(spark, *rows: dict, run_date: int = 20240201):
    return refine(make_df(spark, rows), run_date)


def test_write_overwrites_only_matching_partitions(spark, lake):
    assert lake.raw.replace_partitions(make_df(spark, TWO_RUNS)) == 3
    first_run_files = data_files(lake.raw.partition_folder(20240105))

    assert lake.raw.replace_partitions(make_df(spark, [make_bar("A", 20240105)])) == 1
    assert lake.raw.replace_partitions(make_df(spark, [])) == 0
    assert values(lake.raw.read(), "dataproc", "ticker") == [
        (20240105, "A"),
        (20240106, "A"),
    ]
    assert data_files(lake.raw.partition_folder(20240105)) == first_run_files
    assert all(path.name.endswith(".snappy.parquet") for path in first_run_files)
    assert not list(Path(lake.root).rglob("_SUCCESS"))


def test_large_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(0, 200_000, numPartitions=8).select(
        lit(20240104).alias("datatrade"), md5(col("id").cast("string")).alias("ticker")
    )
    table = Table(spark, lake.path("wide"), df.schema, ("datatrade",))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        assert table.replace_partitions(df) == 200_000
    assert len(data_files(table.location)) > 3


def test_ticker_filters_skip_non_matching_row_groups(spark, lake):
    # Each file spans the full ticker range but holds only a quarter, so min/max stats cannot prune.
    df = make_df(spark, [make_bar(f"T{n:04}", 20240101 + n % 4) for n in range(4000)])
    rows_scanned, table_sizes = [], []
    for filters_enabled in (False, True):
        replace(lake, ticker_filters=filters_enabled).raw.replace_partitions(df)
        lake.publish_raw()
        filtered_df = lake.scan_raw().filter("ticker = 'T2000'")
        assert len(filtered_df.collect()) == 1
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned.append(scan.metrics().apply("numOutputRows").value())
        table_sizes.append(
            sum(path.stat().st_size for path in data_files(lake.raw.location))
        )
    assert rows_scanned == [4000, 1000]
    assert table_sizes[1] - table_sizes[0] < 3 * 4000


def test_external_raw_history_is_read_only(spark, lake):
    make_df(spark, TWO_RUNS).write.parquet(lake.path("history"))
    external_lake = replace(lake, raw_history=lake.path("history"))
    with pytest.raises(ValueError, match="read-only"):
        external_lake.raw.replace_partitions(make_df(spark, []))
    assert external_lake.raw.read().count() == 3


def test_partitions_are_queryable_once_discovered(spark, lake):
    lake.raw.replace_partitions(make_df(spark, TWO_RUNS))
    lake.declare(RAW_TABLE, lake.raw)
    assert lake.scan_raw().count() == 0
    catalog.discover_partitions(lake.raw, lake.table_name(RAW_TABLE))
    assert lake.scan_raw().count() == 3
    assert spark.catalog.getTable(lake.table_name(RAW_TABLE)).tableType == "EXTERNAL"


def test_republishing_adds_columns_in_place(spark, lake, caplog):
    lake.raw.replace_partitions(make_df(spark, TWO_RUNS))
    lake.publish_raw()
    files_before = data_files(lake.raw.location)
    with caplog.at_level("INFO", "barlake"):
        lake.publish_raw()
        lake.publish(
            RAW_TABLE, replace(lake.raw, schema=declare(**FIELDS, isin=STRING))
        )
    assert "Replacing" not in caplog.text
    assert values(spark.table(lake.table_name(RAW_TABLE)), "isin") == [(None,)] * 3
    assert data_files(lake.raw.location) == files_before


def test_non_additive_schema_change_replaces_definition_and_keeps_files(spark, lake):
    lake.raw.replace_partitions(make_df(spark, TWO_RUNS))
    lake.publish(
        RAW_TABLE, replace(lake.raw, schema=declare(**{**FIELDS, "volume": DOUBLE}))
    )
    lake.publish_raw()
    assert values(lake.scan_raw(), "volume") == [(100,)] * 3


def test_managed_table_is_never_replaced(spark, lake):
    lake.publish_refined()
    make_df(spark, TWO_RUNS).write.saveAsTable(lake.table_name(RAW_TABLE))
    with pytest.raises(ValueError, match="not an external table"):
        lake.publish_raw()
    assert lake.scan_raw().count() == 3


def test_files_must_match_declared_schema(spark, lake):
    mismatched_table = replace(lake.raw, schema=declare(**{**FIELDS, "volume": DOUBLE}))
    mismatched_table.replace_partitions(make_df(spark, TWO_RUNS))
    with pytest.raises(SchemaMismatchError, match="volume:double"):
        lake.raw.check_files()


@pytest.mark.parametrize("layout", [("datatrade",), ("datatrade", "ticker")])
def test_upsert_preserves_other_tickers_on_same_date(spark, lake, layout):
    lake = replace(lake, refined_partitions=layout)
    initial_df = make_refined_df(
        spark,
        make_bar("0012", 20240104),
        make_bar("B", 20240104),
        make_bar("B", 20240105),
    )
    upsert_refined(lake, initial_df)
    other_date_files = data_files(lake.refined.partition_folder(20240105))
    for _ in range(2):
        report = upsert_refined(
            lake, make_refined_df(spark, make_bar("B", 20240104), run_date=20240202)
        )
        assert report.row_count == 1
        assert values(lake.scan_refined(), "datatrade", "ticker", "dataproc") == [
            (20240104, "0012", 20240201),
            (20240104, "B", 20240202),
            (20240105, "B", 20240201),
        ]
    assert data_files(lake.refined.partition_folder(20240105)) == other_date_files
    assert len(data_files(lake.refined.location)) == (
        2 if layout == ("datatrade",) else 3
    )
    assert not list(Path(lake.refined.location, "_pending").iterdir())


def test_failed_upsert_keeps_data_and_leaves_no_staged_files(spark, lake):
    df = make_refined_df(spark, make_bar("A", 20240104))
    lake.refined.upsert(df, BAR_KEY)
    with pytest.raises(Exception, match="unreadable"):
        lake.refined.upsert(df.withColumn("name", raise_error("unreadable")), BAR_KEY)
    assert lake.refined.read().count() == 1
    assert not list(Path(lake.refined.location).glob("_pending/*"))


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    spark, lake, monkeypatch
):
    table = lake.refined
    table.upsert(
        make_refined_df(spark, make_bar("A", 20240104), make_bar("B", 20240104)),
        BAR_KEY,
    )

    def fail_after_deleting_partition(self, df):
        shutil.rmtree(table.partition_folder(20240104))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", fail_after_deleting_partition)
        table.upsert(make_refined_df(spark, make_bar("B", 20240104, 20.0)), BAR_KEY)

    table.upsert(make_refined_df(spark, make_bar("A", 20240104, 30.0)), BAR_KEY)
    table.recover()
    assert values(table.read(), "ticker", "close_price") == [("A", 30.0), ("B", 20.0)]


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_path(spark, "test").startswith(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).rglob("rdd-*"))
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).rglob("rdd-*")) > checkpoints_before


def test_checkpoint_bounds_size_estimate_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(12):
        df = scratch.checkpoint(df.join(df.distinct(), "id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**128
    assert values(df) == [(0,), (1,), (2,)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
