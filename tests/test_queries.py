"""Tests that compare the built-in queries with independent reference SQL."""

import importlib

import pytest

from barlake.cli import QUERIES
from barlake.sources.inputs import INPUT_SCHEMAS
from tests.builders import write_input
from tests.compare import assert_matches_sql

PASSTHROUGH_QUERIES = {"raw_partition_write", "table_publish", "catalog_scan"}

# Approximations and ML models have no exact expected result, so they are tested in their own modules.
APPROXIMATE_QUERIES = {
    "approx_lake_coverage",
    "approx_range_quantiles",
    "approx_similar_tickers",
    "bar_anomaly_scores",
    "sector_imputation",
    "ticker_risk_clusters",
    "true_range_forecast",
}
EXACT_QUERIES = sorted(QUERIES.keys() - APPROXIMATE_QUERIES)

# These queries fail by design when there are no bars to fetch.
QUERIES_REQUIRING_BARS = {"batch_commit", "daily_ingest", "daily_lake_run"}


def get_reference_sql(name: str) -> str:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(
        sql_module, "ALL_RAW_ROWS" if name in PASSTHROUGH_QUERIES else name.upper()
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_SCHEMAS:
        write_input(input_dir, table, [])
    return str(input_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    assert assert_matches_sql(result, get_reference_sql(name), awkward_dir) > 0


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_queries_handle_edge_cases(spark, awkward_dir, name):
    assert QUERIES[name](spark, awkward_dir).collect()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REQUIRING_BARS))
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
