"""Data quality queries that check the lake for completeness and correctness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.models.anomalies import score_bars
from barlake.operators import coverage, sketches, versions
from barlake.operators.quality import find_unit_errors
from barlake.plans import audits
from barlake.queries.common import (
    bars,
    read_listed_tickers,
    read_raw_stocks,
    read_input,
)
from barlake.schemas import PRICES
from barlake.sources.feed import get_final_bars
from barlake.storage.lake import Lake


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and data quality metrics for each stored extract batch."""
    return audits.audit_batches(read_raw_stocks(spark, data_dir)).batches


def bar_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and return them with their failure reasons."""
    return audits.validate_bars(
        Lake.scratch(spark), read_raw_stocks(spark, data_dir)
    ).quarantine.read()


def bar_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's field-level revisions to previously stored bars."""
    return versions.find_revisions(read_raw_stocks(spark, data_dir))


def bar_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long bars take to become final, and so how long indicators stay provisional."""
    return versions.compute_settlement_times(read_raw_stocks(spark, data_dir))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a type 2 slowly changing dimension of each ticker's company name and sector."""
    return audits.build_company_history(
        Lake.scratch(spark), read_raw_stocks(spark, data_dir)
    ).read()


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a ticker has no bar."""
    return coverage.find_bar_gaps(read_raw_stocks(spark, data_dir))


def universe_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker as fresh, stale, never stored or no longer listed."""
    return coverage.compute_freshness(
        read_listed_tickers(spark, data_dir), read_raw_stocks(spark, data_dir)
    )


def feed_raw_reconcile(
    spark: SparkSession, data_dir: str, first: int = 20240401, last: int = 20240628
) -> DataFrame:
    """Return mismatches between current lake bars and final provider bars in a date range."""
    in_period = col("datatrade").between(first, last)
    compared_columns = coverage.COMPARED_COLUMNS
    provider_bars = get_final_bars(
        read_input(spark, data_dir, "provider_bars"), *compared_columns
    )
    return coverage.reconcile_bars(
        bars(spark, data_dir, *compared_columns).filter(in_period),
        provider_bars.filter(in_period),
    )


def price_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars quoted in the wrong currency unit, with their corrected close."""
    return find_unit_errors(bars(spark, data_dir, "close_price", "is_repaired"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bars that pass the validation rules by anomaly score to find likely provider errors."""
    return score_bars(bars(spark, data_dir, *PRICES, "volume", "dataproc"))


def approx_lake_coverage(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Write per-run sketches and use them to estimate fetch coverage over each trailing window."""
    summaries = audits.summarise_runs(
        Lake.scratch(spark), read_raw_stocks(spark, data_dir)
    )
    return sketches.estimate_trailing_coverage(summaries.read(), days)
