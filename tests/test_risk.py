import numpy as np
import pytest

from barlake.operators import risk
from tests.builders import make_bar, make_df, make_price_path, values


def make_members_df(spark, *ticker_lists: str):
    rows = [
        (list_id, ticker)
        for list_id, tickers in enumerate(ticker_lists)
        for ticker in tickers
    ]
    return spark.createDataFrame(rows, "list_id long, ticker string")


def splits(spark, *rows: tuple):
    return spark.createDataFrame(
        rows, "ticker string, datatrade int, stock_splits double"
    )


def test_value_at_risk_matches_hand_computed_results(spark):
    # B's second bar is a split, not a loss. Its third is a bad quote, so the returns into and
    # out of it are both invalid.
    bars = make_price_path("A", [-0.02, -0.06, 0.01, -0.06, -0.06, -0.07])
    bars += [
        make_bar("B", 20240101 + n, close)
        for n, close in enumerate([10.0, 5.0, 500.0, 5.0])
    ]
    returns = risk.compute_split_adjusted_returns(
        make_df(spark, bars), splits(spark, ("B", 20240102, 2.0))
    )
    portfolio_returns = risk.compute_equal_weight_returns(
        make_members_df(spark, "AB", "B", "Z"), returns
    )
    assert values(
        portfolio_returns.filter("datatrade = 20240102"),
        "priced_count",
        "portfolio_return",
    ) == [
        (1, 0.0),
        (2, pytest.approx(-0.01)),
    ]
    var_df = risk.value_at_risk(portfolio_returns, window=3, tail=2)
    assert values(
        var_df, "datatrade", "value_at_risk", "expected_shortfall", "breached"
    ) == [
        (20240105, pytest.approx(0.01), pytest.approx(0.035), True),
        (20240106, pytest.approx(0.06), pytest.approx(0.06), False),
        (20240107, pytest.approx(0.06), pytest.approx(0.06), True),
    ]


def test_value_at_risk_ignores_member_order_and_breach_rate_is_near_5_percent(spark):
    rng, tickers = np.random.default_rng(0), "ABCDEFG"
    bars = [
        row
        for t in tickers
        for row in make_price_path(t, rng.normal(0, 0.02, 2100), 20100101)
    ]
    returns = risk.compute_split_adjusted_returns(make_df(spark, bars), splits(spark))
    members = make_members_df(spark, tickers, tickers[::-1])
    var_rows = values(
        risk.value_at_risk(risk.compute_equal_weight_returns(members, returns))
    )
    assert [row[1:] for row in var_rows[:2000]] == [row[1:] for row in var_rows[2000:]]
    assert np.mean([row[-1] for row in var_rows]) == pytest.approx(5 / 101, abs=0.01)
