import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, split

from barlake.operators.refinement import refine, refine_as_of
from barlake.plans import audits, maintenance
from barlake.plans.analyst_sql import run_sql
from barlake.plans.transform import run_transform
from barlake.schemas import RAW_STOCKS
from barlake.sources.inputs import Inputs
from barlake.storage.lake import Lake
from barlake.storage.table import Table
from tests.builders import make_bar, data_files, make_df, settings, values
from tests.compare import assert_same_rows

TICKERS = ["0012", "a", "A ", *[f"T{n}" for n in range(9)]]
BARS = [make_bar(ticker, day) for ticker in TICKERS for day in (20240104, 20240105)]


@pytest.fixture
def fragmented(spark, lake) -> Lake:
    """Return a lake whose refined table has one file per bar."""
    lake.raw.replace_partitions(make_df(spark, BARS))
    run_transform(replace(lake, refined_partitions=("datatrade", "ticker")), 20240201)
    return lake


def test_compaction_merges_files_and_preserves_rows(spark, fragmented):
    location = fragmented.refined.location
    report = maintenance.compact_refined(fragmented)
    assert report == maintenance.CompactionReport(
        row_count=24, files_before=24, files_after=2
    )
    assert_same_rows(fragmented.scan_refined(), refine(make_df(spark, BARS), 20240201))
    assert len(fragmented.scan_refined().inputFiles()) == 2
    assert len(data_files(location)) == 2
    assert len(data_files(fragmented.path("retired"))) == 24

    run_transform(fragmented, 20240202)
    assert values(fragmented.scan_refined(), "dataproc") == [(20240202,)] * 24
    assert len(data_files(fragmented.refined.location)) == 2


def test_compaction_splits_partitions_above_target_file_size(fragmented):
    partition_bytes = (
        sum(path.stat().st_size for path in data_files(fragmented.refined.location)) / 2
    )
    report = maintenance.compact_refined(
        fragmented, target_bytes=math.ceil(partition_bytes * 0.6)
    )
    assert (report.row_count, report.files_after) == (24, 4)


def test_compaction_aborts_on_row_count_mismatch(fragmented, monkeypatch):
    location = fragmented.refined.location
    original_write = Table.write_arranged
    with monkeypatch.context() as patch, pytest.raises(maintenance.RowCountError):
        patch.setattr(
            Table,
            "write_arranged",
            lambda table, df: original_write(table, df.limit(5)),
        )
        maintenance.compact_refined(fragmented)
    assert fragmented.refined.location == location
    assert fragmented.scan_refined().count() == 24
    assert maintenance.compact_refined(fragmented).row_count == 24


def test_compaction_interrupted_mid_swap_loses_no_rows(fragmented, monkeypatch):
    original_move = Table.move_partitions

    def fail_after_first_move(table, days, target):
        original_move(table, days, target)
        if days:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "move_partitions", fail_after_first_move)
        maintenance.compact_refined(fragmented)
    assert maintenance.compact_refined(fragmented) == maintenance.CompactionReport(
        24, 2, 2
    )


def test_transform_rerun_upserts_only_when_existing_bars_must_be_preserved(
    spark, lake, monkeypatch
):
    lake.raw.replace_partitions(make_df(spark, BARS))
    run_transform(lake, 20240201)
    with monkeypatch.context() as patch:
        patch.delattr(Table, "upsert")
        run_transform(lake, 20240202)
        run_transform(lake, 20240203, only=col("datatrade") == 20240105)
    run_transform(lake, 20240204, only=col("ticker") == "a")
    counts_by_run = values(lake.scan_refined().groupBy("dataproc").count())
    assert counts_by_run == [(20240202, 11), (20240203, 11), (20240204, 2)]


def test_import_evolves_schema_without_rewriting_existing_files(spark, lake):
    maintenance.import_history(
        lake, make_df(spark, [make_bar("0012", 20240104)]).drop("is_repaired")
    )
    assert "is_repaired" not in lake.scan_raw().columns
    old_files = data_files(lake.raw.location)

    client_names = {
        "close_price": "Close",
        "long_name": "longName",
        "is_repaired": "Repaired?",
    }
    new_df = make_df(
        spark, [make_bar("B", 20240105, is_repaired=True)]
    ).withColumnsRenamed(client_names)
    maintenance.import_history(lake, new_df)
    assert values(
        lake.scan_raw(), "ticker", "long_name", "close_price", "is_repaired"
    ) == [
        ("0012", "0012 Inc", 10.0, None),
        ("B", "B Inc", 10.0, True),
    ]
    assert old_files < data_files(lake.raw.location)


def test_vacuum_preserves_as_of_results_and_is_idempotent(spark, lake):
    closes = [10.0, 10.0, 11.0, 10.0, math.nan, None]
    raw = make_df(
        spark,
        [
            make_bar("A", 20240104, c, dataproc=20240105 + n)
            for n, c in enumerate(closes)
        ],
    )
    source = Lake.scratch(spark)
    maintenance.import_history(source, raw, commit=True)
    assert maintenance.vacuum_raw(source, lake) == maintenance.VacuumReport(4, 2)
    assert (
        list(lake.commits())
        == list(source.commits())
        == list(range(20240105, 20240111))
    )
    retained_runs = [20240105, 20240107, 20240108, 20240109]
    assert values(lake.scan_raw(), "dataproc") == list(zip(retained_runs))
    cutoffs = list(range(20240105, 20240112))
    assert_same_rows(refine_as_of(lake.scan_raw(), cutoffs), refine_as_of(raw, cutoffs))

    assert maintenance.vacuum_raw(
        lake, Lake.scratch(spark)
    ) == maintenance.VacuumReport(4, 0)
    with pytest.raises(ValueError, match="not empty"):
        maintenance.vacuum_raw(source, lake)


def test_sql_binds_parameters_and_stores_results_separately(spark, lake):
    lake.raw.replace_partitions(make_df(spark, BARS))
    run_transform(lake)
    statement = """SELECT count(*) AS bars FROM raw_stocks JOIN refined_stocks
                   USING (ticker, datatrade) WHERE ticker = :ticker"""
    result = run_sql(lake, statement, {"ticker": "0012"})
    injection_result = run_sql(lake, statement, {"ticker": "x' OR '1' = '1"})
    assert (values(result.read()), values(injection_result.read())) == ([(2,)], [(0,)])
    assert result.location < injection_result.location
    assert result.location.startswith(lake.path("results/"))
    assert spark.catalog.currentDatabase() == "default"


def test_multi_file_sql_result_preserves_sort_order(spark, lake):
    lake.raw.replace_partitions(make_df(spark, BARS))
    statement = (
        "SELECT id, repeat(md5(string(id)), id % 9) FROM range(3000) ORDER BY id DESC"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = run_sql(lake, statement)
    assert len(data_files(result.location)) > 3
    assert [row.id for row in result.read().collect()] == list(reversed(range(3000)))


def test_sql_handles_duplicate_column_names_and_ddl(spark, lake):
    lake.raw.replace_partitions(make_df(spark, BARS))
    view_ddl = (
        "CREATE VIEW early AS SELECT * FROM raw_stocks WHERE datatrade < 20240105"
    )
    assert run_sql(lake, view_ddl) is None
    result = run_sql(
        lake, "SELECT avg(1.5), count(*) n, count(*) N FROM early WHERE 1 = ?", [1]
    )
    assert result.read().columns == ["avg(1.5)", "n", "N_"]
    assert tuple(result.read().first()) == (1.5, 12, 12)


def test_sql_supports_client_column_names(spark, lake):
    lake.raw.replace_partitions(make_df(spark, BARS))
    run_transform(lake)
    statement = """SELECT r.longName, r.Close, f.tradedVolume, f.fracSectorTradedVolume
                   FROM raw_stocks r JOIN refined_stocks f USING (ticker, datatrade)
                   WHERE ticker = 'a' AND datatrade = 20240104"""
    result = run_sql(lake, statement, client_names=True)
    assert values(result.read()) == [("a Inc", 10.0, 100, 8.33)]


def test_batch_audit_reports_schema_and_counts(spark):
    audit = audits.audit_batches(make_df(spark, BARS))
    assert (audit.schema, audit.row_count, audit.batches.count()) == (RAW_STOCKS, 24, 2)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, lake, awkward_dir):
    raw = Inputs(spark, awkward_dir).read("raw_stocks")
    report = audits.validate_bars(lake, raw)
    quarantine = report.quarantine.read()
    assert_same_rows(report.clean.read().unionByName(quarantine.drop("reasons")), raw)
    reasons = quarantine.select(explode(split("reasons", ",")).alias("reason"))
    assert report.fault_counts == dict(values(reasons.groupBy("reason").count()))


def test_company_dimension_is_published_and_can_be_rebuilt(spark, lake):
    rows = [
        make_bar("A", 20240104),
        make_bar("A", 20240108),
        make_bar("A", 20240109, sector=None),
    ]
    audits.build_company_history(lake, make_df(spark, rows[:1]))
    audits.build_company_history(lake, make_df(spark, [*rows, make_bar("A", 20240110)]))
    dimension = spark.table(lake.table_name(audits.COMPANY_TABLE))
    assert values(dimension, "valid_from", "valid_to", "sector", "run_count") == [
        (20240105, 20240110, "Energy", 2),
        (20240110, 20240111, None, 1),
        (20240111, None, "Energy", 1),
    ]
