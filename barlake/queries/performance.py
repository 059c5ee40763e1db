"""Queries for returns, risk and correlation between stocks."""

from pyspark.sql import DataFrame, SparkSession

from barlake.models import forecast, risk_clusters, sector_guess
from barlake.operators import portfolios, returns, risk
from barlake.operators.correlation import ComovementAnalyzer
from barlake.operators.indicators import RANGE_COLUMNS
from barlake.operators.neighbours import TickerSimilaritySearch
from barlake.operators.relational import collect_distinct_dates
from barlake.queries.common import bars, lists, read_raw_stocks, read_input
from barlake.sources.feed import get_final_bars
from barlake.sources.ticker_lists import get_list_members
from barlake.storage.lake import Lake


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility."""
    return returns.compute_rolling_statistics(bars(spark, data_dir, "close_price"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per day and compute the advance-decline line."""
    return returns.compute_market_breadth(
        bars(spark, data_dir, "close_price", "volume")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return returns.compute_max_drawdowns(bars(spark, data_dir, "close_price"))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price index per sector by compounding median daily returns."""
    return returns.compute_sector_index(bars(spark, data_dir, "close_price", "sector"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the market."""
    return returns.compute_betas(bars(spark, data_dir, "close_price"))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes and volumes for the stock splits reported by the provider."""
    splits = get_final_bars(
        read_input(spark, data_dir, "provider_bars"), "stock_splits"
    )
    return returns.adjust_for_splits(
        bars(spark, data_dir, "close_price", "volume"), splits
    )


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's split-adjusted daily return and index, with dividends reinvested."""
    corporate_actions = get_final_bars(
        read_input(spark, data_dir, "provider_bars"), "stock_splits", "dividends"
    )
    return returns.compute_total_return_index(
        bars(spark, data_dir, "close_price"), corporate_actions
    )


def daily_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a panel of valid closes, forward-filled to every trading day, for valuing holdings."""
    trading_days = collect_distinct_dates(read_raw_stocks(spark, data_dir), "datatrade")
    panel = portfolios.price_panel(
        bars(spark, data_dir, "close_price", "volume"), trading_days
    )
    return Lake.scratch(spark).store("marts/price_panel", panel).read()


def volatility_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly volatility quintile portfolios formed without look-ahead bias."""
    splits = get_final_bars(
        read_input(spark, data_dir, "provider_bars"), "stock_splits"
    )
    return portfolios.backtest_volatility_portfolios(
        read_raw_stocks(spark, data_dir), splits
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 95% value at risk for each list's equal-weight portfolio and flag breaches."""
    splits = get_final_bars(
        read_input(spark, data_dir, "provider_bars"), "stock_splits"
    )
    daily_returns = risk.compute_split_adjusted_returns(
        bars(spark, data_dir, "close_price", "volume"), splits
    )
    members = get_list_members(lists(spark, data_dir))
    return risk.value_at_risk(risk.compute_equal_weight_returns(members, daily_returns))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tickers in the same sector with highly correlated returns."""
    return ComovementAnalyzer().pairs(bars(spark, data_dir, "close_price", "sector"))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components of highly correlated pairs."""
    return ComovementAnalyzer().groups(bars(spark, data_dir, "close_price", "sector"))


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by returns, across all sectors."""
    return TickerSimilaritySearch().search(bars(spark, data_dir, "close_price"))


def true_range_forecast(
    spark: SparkSession, data_dir: str, train_through: int = 20240331
) -> DataFrame:
    """Train a true range model on bars up to ``train_through`` and forecast all later bars."""
    model_path = Lake.scratch(spark).new_folder("models/true_range")
    history = bars(spark, data_dir, *RANGE_COLUMNS)
    return forecast.backtest(history, train_through, model_path).forecasts


def ticker_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four groups by volatility and liquidity."""
    history = bars(spark, data_dir, *RANGE_COLUMNS, "volume")
    return risk_clusters.segment_tickers(Lake.scratch(spark), history)


def sector_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for each ticker missing one, and for the model's holdout set."""
    return sector_guess.impute_sectors(
        bars(spark, data_dir, "close_price", "sector")
    ).proposals
