"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from barlake.cli import QUERIES
from barlake.operators import relational, sectors
from barlake.operators.correlation import ComovementAnalyzer
from barlake.operators.refinement import refine
from barlake.operators.versions import get_current_bars
from barlake.queries import ingest, market, performance, quality
from barlake.sources.inputs import Inputs
from tests.builders import settings
from tests.compare import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
AGGRESSIVE_SKEW_JOIN = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}
LONG_PLAN_LINES = {"spark.sql.maxMetadataStringLength": 1000}

REPORTS = sorted(
    name
    for name, query in QUERIES.items()
    if query.__module__ in (market.__name__, performance.__name__, quality.__name__)
)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final AQE plan without expression IDs."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"#\d+L?", "", plan.split("== Initial Plan ==")[0])


@pytest.fixture
def raw(spark, awkward_dir) -> DataFrame:
    return Inputs(spark, awkward_dir).read("raw_stocks")


@pytest.mark.parametrize(
    "name", [*REPORTS, "profile_enrich", "fetch_reliability", "refined_as_of"]
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, awkward_dir, name
):
    plan = (
        QUERIES[name](spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_transform_scans_once_and_shuffles_bars_twice(raw):
    plan = get_final_plan(refine(raw, 20240702))
    assert plan.count("FileScan") == 1
    shuffles = re.findall(r"[+:]- Exchange hashpartitioning\((.*), \d+\)", plan)
    assert sorted(shuffles) == ["datatrade, sector", "ticker", "ticker, datatrade"]
    assert "partial_sum(volume)" in plan and "BroadcastHashJoin" in plan


def test_transform_works_without_broadcast_joins(spark, raw, monkeypatch):
    expected = refine(raw, 20240702).checkpoint()
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST):
        shuffled = refine(raw, 20240702)
        assert "Broadcast" not in get_final_plan(shuffled)
        assert_same_rows(shuffled, expected)


@pytest.mark.parametrize("operator", [sectors.with_sector_share, sectors.daily_summary])
def test_skewed_sector_uses_skew_join_when_broadcast_is_disabled(spark, operator):
    row_id = col("id")
    bars = spark.range(0, 90_000, numPartitions=8).select(
        row_id.cast("string").alias("ticker"),
        lit(20240104).alias("datatrade"),
        when(row_id % 3 == 0, "Hot")
        .otherwise((row_id % 500).cast("string"))
        .alias("sector"),
        pmod(xxhash64(row_id), lit(10**9)).alias("volume"),
    )
    with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_JOIN):
        assert "SortMergeJoin(skew=true)" in get_final_plan(operator(bars.checkpoint()))


def test_sector_correlation_tiles_are_distributed_across_tasks(spark, raw):
    with settings(spark, NO_BROADCAST):
        plan = get_final_plan(
            ComovementAnalyzer(block_size=2).pairs(get_current_bars(raw))
        )
    assert "Exchange hashpartitioning(sector, low, high" in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(raw):
    plan = get_final_plan(get_current_bars(raw))
    assert plan.index("Exchange") < plan.index("partial_max")


def test_scan_prunes_columns_and_pushes_down_filter(spark, raw):
    with settings(spark, LONG_PLAN_LINES):
        plan = get_final_plan(
            get_current_bars(raw.filter(col("datatrade") > 20240601), "close_price")
        )
    columns = re.findall(r"(\w+):\w+", re.search(r"ReadSchema: struct<(.*?)>", plan)[1])
    assert columns == ["datatrade", "ticker", "close_price", "volume", "dataproc"]
    assert "GreaterThan(datatrade,20240601)" in plan


def test_run_cutoff_is_pushed_down_to_scans(spark, awkward_dir):
    with settings(spark, LONG_PLAN_LINES):
        plan = get_final_plan(ingest.retry_union(spark, awkward_dir, 20240702))
    assert "LessThanOrEqual(published_at,2024-07-02T05:00)" in plan
    assert "LessThanOrEqual(valid_from,2024-07-02T05:00)" in plan
    assert "EqualTo(run_date,20240702)" in plan
