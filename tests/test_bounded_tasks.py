"""Test that large-table plans return the same rows as small-table plans, with bounded task sizes."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array

from barlake.functions.prices import percent_share
from barlake.operators import clustering, portfolios, relational
from barlake.operators.quality import compute_batch_health
from barlake.operators.refinement import refine
from barlake.operators.risk import compute_equal_weight_returns
from barlake.operators.versions import (
    BAR_VALUE_COLUMNS,
    get_bars_as_of,
    build_company_periods,
)
from barlake.plans import patching
from barlake.plans.maintenance import import_history
from barlake.plans.rollback import roll_back_runs
from barlake.plans.transform import run_transform
from barlake.queries.market import latest_snapshot
from barlake.queries.refinement import latest_version
from barlake.schemas import BAR_KEY
from barlake.sources.inputs import Inputs
from barlake.storage.table import Table
from tests.builders import make_bar, data_files, make_df, values, write_input
from tests.compare import assert_same_rows
from tests.test_plans import get_final_plan

TASKS = 40
RUN_DATE = 20240702


@pytest.fixture
def raw(spark, awkward_dir) -> DataFrame:
    return Inputs(spark, awkward_dir).read("raw_stocks")


@pytest.fixture
def checked_as_large(raw, monkeypatch):
    """Assert that a report is unchanged under the large-table plan, and return that plan."""

    def check(build_report) -> str:
        expected_df = build_report().checkpoint()
        counts = [count for (count,) in values(raw.groupBy("ticker").count(), "count")]
        monkeypatch.setattr(clustering, "SMALL_BYTES", 0)
        monkeypatch.setattr(clustering, "SCAN_ROWS", sum(counts) // 3 + 1)
        monkeypatch.setattr(clustering, "TASK_ROWS", sum(counts) // TASKS)
        monkeypatch.setattr(clustering, "HOT_ROWS", counts[-1] - 1)
        actual_df = build_report()
        plan = get_final_plan(actual_df)
        assert_same_rows(actual_df, expected_df)
        assert get_shuffle_partition_count("ticker", plan) >= TASKS
        return plan

    return check


@pytest.fixture
def checked_as_crowded(spark, tmp_path, monkeypatch):
    """Assert unchanged query results and bounded task sizes on a file skewed to one ticker."""
    days = range(20240102, 20240106)
    hot_bars = [
        make_bar(
            "BUSY", day, 10.0 + n % 7, volume=n % 50 or None, dataproc=20240110 + n % 3
        )
        for day in days
        for n in range(300)
    ]
    regular_bars = [make_bar(f"T{n}", day) for n in range(60) for day in days]
    write_input(tmp_path, "raw_stocks", hot_bars + regular_bars)
    original_greatest_row = relational.greatest_row
    partition_sizes = []

    def spy_greatest_row(df: DataFrame, *args, **aggregates) -> DataFrame:
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_greatest_row(df, *args, **aggregates)

    def check(query) -> DataFrame:
        expected_df = query(spark, str(tmp_path)).checkpoint()
        monkeypatch.setattr(clustering, "SMALL_BYTES", 0)
        monkeypatch.setattr(clustering, "SCAN_ROWS", 200)
        monkeypatch.setattr(clustering, "TASK_ROWS", 50)
        monkeypatch.setattr(clustering, "HOT_ROWS", 20)
        monkeypatch.setattr(relational, "greatest_row", spy_greatest_row)
        actual_df = query(spark, str(tmp_path))
        assert_same_rows(actual_df, expected_df)
        assert max(partition_sizes) <= clustering.SCAN_ROWS
        return actual_df

    return check


def get_shuffle_partition_count(keys: str, plan: str) -> int:
    """Return the partition count of the shuffle on ``keys``, which AQE cannot coalesce."""
    return int(
        re.search(rf"hashpartitioning\({keys}, (\d+)\), REPARTITION_BY_NUM", plan)[1]
    )


def get_shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"[+:]- Exchange hashpartitioning\((.*), \d+\)", plan))


def test_large_transform_shuffles_only_hot_tickers_by_bar_key(raw, checked_as_large):
    plan = checked_as_large(lambda: refine(raw, RUN_DATE))
    assert get_shuffle_keys(plan) == [
        "datatrade, sector",
        "ticker",
        "ticker, datatrade",
    ]
    bar_key_subplan = plan.split("Exchange hashpartitioning(ticker, datatrade")[1]
    assert "Filter (isnull(ticker) OR" in bar_key_subplan.split("FileScan")[0]


@pytest.mark.parametrize("spread, shuffled", [("dataproc", False), ("ticker", True)])
def test_import_shuffles_only_when_runs_span_input_partitions(
    spark, lake, monkeypatch, spread, shuffled
):
    df = make_df(
        spark,
        [make_bar(f"T{n}", 20240101 + day) for n in range(20) for day in range(8)],
    )
    df = df.repartition(6, spread).checkpoint()
    original_arranged, calls = Table._arranged, []
    monkeypatch.setattr(
        Table, "_arranged", lambda *args: calls.append(1) or original_arranged(*args)
    )
    monkeypatch.setattr(clustering, "SMALL_BYTES", 0)
    monkeypatch.setattr(clustering, "SCAN_ROWS", 25)
    assert import_history(lake, df) == 160
    assert bool(calls) == shuffled
    assert len(data_files(lake.raw.location)) == 8
    assert_same_rows(lake.scan_raw(), df)


def test_patch_shuffles_stored_rows_once(spark, lake):
    import_history(
        lake, make_df(spark, [make_bar(ticker, 20240103) for ticker in "AB"])
    )
    run_transform(lake, RUN_DATE)
    changed_df = make_df(spark, [make_bar("A", 20240103, 20.0)]).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )
    dates, patched_df = patching.build_patched_partitions(
        lake.refined, patching.dates_by_ticker(changed_df), changed_df
    )
    assert get_shuffle_keys(get_final_plan(patched_df)) == ["datatrade, bucket"]
    assert dates == [20240103]
    assert values(patched_df, "ticker", "close_price", "differ") == [
        ("A", 20.0, True),
        ("B", 10.0, False),
    ]


def test_rollback_of_large_partitions_updates_run_date_only_on_changed_rows(
    spark, lake, monkeypatch
):
    good_bars = [
        make_bar(f"T{n}", day, sector=f"S{n % 3}")
        for n in range(6)
        for day in (20240103, 20240104)
    ]
    bad_bars = [
        make_bar("T0", 20240104, 99.0, sector="S1", dataproc=20240110),
        make_bar("NEW", 20240109),
    ]
    import_history(lake, make_df(spark, good_bars + bad_bars), commit=True)
    run_transform(lake, 20240201)
    monkeypatch.setattr(clustering, "TASK_ROWS", 2)
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    report = roll_back_runs(lake, [20240110], RUN_DATE)
    assert (report.rows_deleted, report.rows_changed) == (1, 4)
    stored_df = lake.scan_refined()
    assert_same_rows(
        stored_df.drop("dataproc"),
        refine(make_df(spark, good_bars), RUN_DATE).drop("dataproc"),
    )
    updated_keys = values(
        stored_df.filter(col("dataproc") == RUN_DATE), "datatrade", "ticker"
    )
    assert updated_keys == [(20240104, f"T{n}") for n in (0, 1, 3, 4)]


def test_batch_health_uses_bounded_tasks(raw, checked_as_large):
    checked_as_large(lambda: compute_batch_health(raw))


def test_backtest_relative_atr_uses_bounded_tasks(raw, checked_as_large):
    checked_as_large(
        lambda: portfolios._compute_relative_atr(raw, [202404, 202405, 202406, 202407])
    )


def test_bars_as_of_uses_bounded_tasks(raw, checked_as_large):
    checked_as_large(lambda: get_bars_as_of(raw, [20240331, 20240630]))


def test_transform_upsert_applies_write_layout_once(spark, lake, monkeypatch):
    late_bars = [
        make_bar("A", 20240103, 20.0, dataproc=20240110),
        make_bar("A", 20240109),
    ]
    import_history(
        lake,
        make_df(spark, [make_bar("A", 20240103), make_bar("B", 20240103), *late_bars]),
    )
    run_transform(lake, 20240105, only=col("dataproc") < 20240110)
    original_arranged, calls = Table._arranged, []
    monkeypatch.setattr(
        Table, "_arranged", lambda *args: calls.append(1) or original_arranged(*args)
    )
    assert (
        run_transform(lake, RUN_DATE, only=col("dataproc") >= 20240110).row_count == 2
    )
    assert len(calls) == 1
    assert len(data_files(lake.refined.location)) == 2
    assert values(lake.scan_refined(), *BAR_KEY, "close_price", "dataproc") == [
        ("A", 20240103, 20.0, RUN_DATE),
        ("A", 20240109, 10.0, RUN_DATE),
        ("B", 20240103, 10.0, 20240105),
    ]


def test_dates_by_ticker_uses_bitmap_aggregation(raw):
    actual_df = patching.dates_by_ticker(raw)
    assert "partial_bit_or" in get_final_plan(actual_df)
    expected_df = raw.groupBy("ticker").agg(
        sort_array(collect_set("datatrade")).alias("days")
    )
    assert values(actual_df) == values(expected_df)


def test_percent_share_is_exact_across_fast_path_threshold(spark):
    sizes = [1, 8, 20_000, 2**48 - 1, 2**48, 2**48 + 1, 2**62]
    pairs = [(part, total) for part in sizes for total in sizes if part <= total]
    df = spark.createDataFrame(pairs, "part long, total long")
    shares_df = df.withColumn("share", percent_share(col("part"), col("total")))
    assert values(shares_df) == [
        (a, b, (a * 20_000 + b) // (2 * b) / 100) for a, b in pairs
    ]


def test_latest_snapshot_sorts_scan_in_hash_slices(
    spark, awkward_dir, checked_as_large
):
    plan = checked_as_large(lambda: latest_snapshot(spark, awkward_dir))
    assert len(set(re.findall(r"pmod\(xxhash64\(ticker, 42\), 3\) = (\d)", plan))) == 3
    assert get_shuffle_keys(plan).count("ticker") == 1


def test_latest_snapshot_distributes_hot_ticker_across_tasks(checked_as_crowded):
    assert checked_as_crowded(latest_snapshot).count() == 61


def test_latest_version_uses_bounded_tasks_including_hot_tickers(
    spark, awkward_dir, checked_as_large
):
    checked_as_large(lambda: latest_version(spark, awkward_dir))


def test_latest_version_counts_all_hot_ticker_rows_without_extra_slices(
    checked_as_crowded,
):
    df = checked_as_crowded(latest_version)
    hot_rows = values(
        df.filter(col("ticker") == "BUSY"), "row_count", "first_dataproc", "dataproc"
    )
    assert hot_rows == [(300, 20240110, 20240112)] * 4
    slices = re.findall(
        r"pmod\(xxhash64\(ticker, 42\), (\d+)\) = (\d+)", get_final_plan(df)
    )
    assert set(slices) == {("2", "0"), ("2", "1")}


def test_equal_weight_returns_scale_partition_count_with_list_size(spark, monkeypatch):
    id_col = col("id")
    members_df = spark.range(200).select(
        (id_col % 50).alias("list_id"), (id_col % 7).alias("ticker")
    )
    dates = (20240103, 20240104)
    return_rows = [(ticker, day, 0.5) for ticker in range(7) for day in dates]
    returns_df = spark.createDataFrame(
        return_rows, "ticker long, datatrade int, daily_return double"
    )
    monkeypatch.setattr(clustering, "TASK_ROWS", 200 * 252 // TASKS)
    result_df = compute_equal_weight_returns(members_df, returns_df)
    plan = get_final_plan(result_df)
    assert get_shuffle_partition_count("list_id, datatrade", plan) >= TASKS
    assert plan.index("partial_sum") < plan.index("Exchange")
    assert values(result_df) == [
        (list_id, day, 4, 0.5) for list_id in range(50) for day in dates
    ]


def test_company_periods_use_bounded_tasks(raw, checked_as_large):
    checked_as_large(lambda: build_company_periods(raw))


def test_stored_keys_are_compared_as_bitmaps(spark, lake, monkeypatch):
    days = range(20240101, 20240131)
    stored_df = make_df(
        spark, [make_bar(ticker, day) for ticker in "AB" for day in days]
    )
    lake.refined.replace_partitions(refine(stored_df, RUN_DATE))
    incoming_bars = [make_bar("A", day) for day in days[:-1]] + [
        make_bar("B", day) for day in days[2:-3]
    ]
    keys_df = make_df(spark, [*incoming_bars, make_bar("C", 20240131)]).select(*BAR_KEY)
    original_collect = type(keys_df).collect
    plans = []

    def spy_collect(df: DataFrame) -> list:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(keys_df), "collect", spy_collect)
    assert lake.refined.partly_covered(keys_df) == [
        20240101,
        20240102,
        20240128,
        20240129,
    ]
    assert "partial_bit_or" in plans[-1]
