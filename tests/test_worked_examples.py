"""Hand-calculated examples covering the edge cases of each report."""

import math
from itertools import count

import pytest

from barlake.functions.dates import shift_date_key
from barlake.queries import ingest, market, performance, quality, tables
from barlake.sources.inputs import INPUT_SCHEMAS
from tests.builders import (
    make_bar,
    make_delivery,
    make_price_path,
    make_event_record,
    make_ticker_list,
    update,
    values,
    write_input,
)


def day(offset: int) -> int:
    return shift_date_key(20240101, offset)


def closes(
    ticker: str, *prices: float | None, spread: float = 0.0, **overrides
) -> list[dict]:
    """Build bars on consecutive days, with high and low ``spread`` away from the close."""
    rows = [
        make_bar(ticker, day(n), price, **overrides) for n, price in enumerate(prices)
    ]
    for row in rows:
        if (close := row["close_price"]) is not None:
            row.update(high_price=close + spread, low_price=close - spread)
    return rows


def feed(*events: tuple[int, dict], symbol: str = "A.SA") -> list[dict]:
    """Build provider updates in publication order from (January day offset, overrides) pairs."""
    return [
        update(
            n,
            symbol,
            f"2024-01-{offset + 1:02}T03:00",
            f"2024-06-01T00:{n:02}",
            **overrides,
        )
        for n, (offset, overrides) in enumerate(events)
    ]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given input tables and checks selected columns."""
    dir_counter = count()

    def assert_query_result(
        query, columns: str, expected: list[tuple], where: str = "true", **inputs
    ) -> None:
        input_dir = tmp_path / str(next(dir_counter))
        input_dir.mkdir()
        for table in INPUT_SCHEMAS:
            write_input(input_dir, table, inputs.get(table, []))
        actual = values(query(spark, str(input_dir)).filter(where), *columns.split())
        assert actual == [pytest.approx(row) for row in expected]

    return assert_query_result


def test_wilder_atr_starts_at_fourteenth_true_range_and_skips_nulls(check):
    rows = [
        *closes("A", *[10.0] * 14, None, spread=1),
        make_bar("A", day(15), high_price=25.9),
    ]
    expected = [
        (day(12), None),
        (day(13), 2.0),
        (day(14), 2.0),
        (day(15), (13 * 2 + 16) / 14),
    ]
    columns = "datatrade wilder_atr"
    check(market.wilder_atr, columns, expected, "datatrade > 20240112", raw_stocks=rows)


def test_trailing_stop_flips_only_beyond_tolerance(check):
    # The initial stop is 100 - 3 * 2. The second bar's true range is 7, so its ATR is 4.5.
    rows = closes("TOUCH", 100.0, 94 - 5e-10, spread=1)
    rows += closes("BREAK", 100.0, 94 - 1e-8, spread=1)
    expected = [("BREAK", "short", 107.5, True), ("TOUCH", "long", 94.0, False)]
    columns = "ticker side stop_price flipped"
    check(
        market.atr_trailing_stop,
        columns,
        expected,
        "datatrade = 20240102",
        raw_stocks=rows,
    )


def test_breakouts_exclude_move_of_exactly_two_atr(check):
    rows = closes("EVEN", 100.0, 104.0, spread=1)
    rows += closes("DOWN", 100.0, *[95.0] * 5, 96.9, spread=1)
    columns = "ticker direction prior_atr move_in_atr forward_return"
    check(
        market.atr_breakouts,
        columns,
        [("DOWN", "down", 2.0, -2.5, 0.02)],
        raw_stocks=rows,
    )


def test_max_drawdown_picks_earliest_on_tie(check):
    rows = closes("A", 10.0, 10.0, 5.0, 0.0, 10.0, 20.0, 10.0) + closes(
        "UP", 1.0, 1.0, 2.0
    )
    expected = [("A", 0.5, day(0), day(2), day(4)), ("UP", 0.0, None, None, None)]
    columns = "ticker max_drawdown peak_date trough_date recovery_date"
    check(performance.max_drawdown, columns, expected, raw_stocks=rows)


def test_market_beta_requires_twenty_returns(check):
    # The market return is the mean of 2r, 0 and r, which is r.
    returns = [0.01, -0.02] * 10
    rows = make_price_path("DOUBLE", [2 * r for r in returns]) + make_price_path(
        "FLAT", [0.0] * 20
    )
    rows += make_price_path("SHORT", returns[:19])
    expected = [("DOUBLE", 20, 2.0, 0.0, 1.0), ("FLAT", 20, 0.0, 0.0, None)]
    columns = "ticker day_count beta alpha correlation"
    check(performance.market_beta, columns, expected, raw_stocks=rows)


def test_sector_index_compounds_median_returns_and_skips_outliers(check):
    rows = (
        closes("A", 10.0, 11.0, 99.0, 49.5)
        + closes("B", 10.0, 20.0)
        + closes("C", 10.0, 20.1)
    )
    expected = [(day(1), 2, 0.55, 155.0), (day(3), 1, -0.5, 77.5)]
    columns = "datatrade member_count median_return index_level"
    check(performance.sector_index, columns, expected, raw_stocks=rows)


def test_rolling_statistics_use_partial_windows(check):
    expected = [
        (None, 10.0, None),
        (0.1, 10.5, None),
        (-0.1, 10.3, math.sqrt(0.02 * 252)),
        (None, 10.3, math.sqrt(0.02 * 252)),
    ]
    expected = [(day(n), *row) for n, row in enumerate(expected)]
    columns = "datatrade daily_return sma_20 volatility_20"
    rows = closes("A", 10.0, 11.0, 9.9, 0.0)
    check(performance.rolling_returns, columns, expected, raw_stocks=rows)


def test_splits_are_deduplicated_and_adjust_only_earlier_days(check):
    splits = [(1, 3.0), (1, 2.0), (1, 2.0), (2, 0.1), (3, math.nan)]
    check(
        performance.split_adjusted_prices,
        "datatrade split_factor adjusted_close adjusted_volume",
        [
            (day(0), 0.2, 50.0, 20.0),
            (day(1), 0.1, 50.0, 10.0),
            (day(2), 1.0, 50.0, 100.0),
        ],
        raw_stocks=closes("A", 10.0, 5.0, 50.0),
        provider_bars=feed(
            *((offset, {"stock_splits": ratio}) for offset, ratio in splits)
        ),
    )


def test_total_returns_adjust_for_splits_and_dividends_within_feed_coverage(check):
    check(
        performance.total_returns,
        "datatrade is_covered total_return index_level",
        [
            (day(0), False, None, None),
            (day(1), True, None, 100.0),
            (day(2), True, 0.1, 110.0),
            (day(4), True, 0.2, 132.0),
            (day(5), False, None, None),
        ],
        raw_stocks=closes("A", 200.0, 100.0, 55.0, None, 60.0, 30.0),
        provider_bars=feed(
            (1, {}), (2, {"stock_splits": 2.0}), (3, {"dividends": 6.0}), (4, {})
        ),
    )


def test_weekly_bar_spans_year_boundary(check):
    rows = [make_bar("A", 20241230, 1.0, open_price=None), make_bar("A", 20241231, 2.0)]
    rows += [make_bar("A", 20250102, 3.0), make_bar("A", 20250103, None, volume=None)]
    check(
        market.weekly_monthly_bars,
        "period period_start open_price close_price volume bar_count",
        [
            ("month", 20241201, 2.0, 2.0, 200, 2),
            ("month", 20250101, 3.0, 3.0, 100, 2),
            ("week", 20241230, 2.0, 3.0, 300, 4),
        ],
        raw_stocks=rows,
    )


def test_volatility_ranking_ties_values_equal_to_six_decimals(check):
    rows = closes("A", 100.0, spread=2) + closes("B", 100.0, spread=2 + 1e-8, sector="")
    rows += closes("C", 100.0, spread=1) + closes("D", 100.0, spread=0.5, sector=None)
    expected = [("A", 1, 1, 1), ("B", 1, 1, 1), ("C", 3, 2, 6), ("D", 4, 1, 8)]
    columns = "ticker market_rank sector_rank decile"
    check(market.volatility_ranking, columns, expected, raw_stocks=rows)


def test_rollup_distinguishes_null_sector_from_subtotal(check):
    rows = [
        make_bar("A", 20240131, 2.0, sector=None),
        make_bar("A", 20240201, -1.0, sector=""),
    ]
    check(
        market.monthly_volume_rollup,
        "level trade_month sector bar_count traded_volume traded_value",
        [
            (0, None, None, 2, 200, 200.0),
            (1, 202401, None, 1, 100, 200.0),
            (1, 202402, None, 1, 100, None),
            (2, 202401, None, 1, 100, 200.0),
            (2, 202402, "", 1, 100, None),
        ],
        "level < 3",
        raw_stocks=rows,
    )


def test_watchlist_deduplicates_tickers_and_breaks_ties_bytewise(check):
    check(
        market.watchlist_summary,
        "trade_month member_count traded_count traded_volume top_ticker",
        [(202401, 3, 2, 200, "B"), (202402, 3, 1, None, "a")],
        raw_stocks=[
            make_bar("a", 20240105),
            make_bar("B", 20240105),
            make_bar("a", 20240205, volume=None),
        ],
        ticker_lists=[make_ticker_list(1, "a", "B", "a", None, "NEVER")],
    )


def test_price_unit_error_requires_three_closes_and_ratio_above_fifty(check):
    rows = closes("HIGH", 2.0, 202.0, 2.0) + closes("EDGE", 2.0, 100.0, 2.0)
    rows += closes("LOW", 4.0, 0.04, 6.0, 8.0) + closes("FEW", 2.0, 0.0, 900.0)
    expected = [("HIGH", 2.0, 2.02), ("LOW", 5.0, 4.0)]
    columns = "ticker typical_close repaired_close"
    check(quality.price_unit_errors, columns, expected, raw_stocks=rows)


def test_gaps_count_missing_trading_days_per_ticker(check):
    rows = [make_bar("ALL", day(n)) for n in (0, 1, 4, 5, 6, 7)] + [
        make_bar("A", day(n)) for n in (1, 6)
    ]
    columns = "ticker gap_start gap_end missing_days calendar_days"
    check(
        quality.missing_bar_gaps,
        columns,
        [("A", day(4), day(5), 2, 5)],
        raw_stocks=rows,
    )


def test_universe_freshness_reports_each_status(check):
    check(
        quality.universe_freshness,
        "ticker days_behind status",
        [
            ("A", 0, "fresh"),
            ("B", 2, "stale"),
            ("C", 1, "unlisted"),
            ("C ", None, "never_stored"),
        ],
        raw_stocks=[
            make_bar("A", day(9)),
            make_bar("B", day(0)),
            make_bar("C", day(5)),
        ],
        ticker_lists=[make_ticker_list(1, "A", "B", "C ")],
    )


def test_bar_settlement_uses_last_revision_not_last_fetch(check):
    rows = [
        make_bar("A", day(0), price, dataproc=day(n))
        for n, price in ((1, 1.0), (3, 2.0), (9, 2.0))
    ]
    rows += [
        make_bar("B", day(0)),
        make_bar("B", day(0), dataproc=day(5), sector="Moved"),
        make_bar("C", day(4)),
    ]
    columns = "days_after_trade bar_count revised_count settled_share"
    check(
        quality.bar_settlement,
        columns,
        [(1, 2, 0, 2 / 3), (3, 1, 1, 1.0)],
        raw_stocks=rows,
    )


def test_fetch_reliability_counts_ticker_as_lost_only_if_both_attempts_fail(check):
    failures = {
        20240229: [("A", 1), ("A", 1), ("A", 2), ("B", 1), ("C", 2)],
        20240301: [("A", 1), ("A", 2)],
        20240303: [("UNLISTED", 1)],
    }
    check(
        ingest.fetch_reliability,
        "run_date requested first_failed lost recovery_rate lost_again",
        [
            (20240229, 3, 2, 1, 0.5, 0),
            (20240301, 3, 1, 1, 0.0, 1),
            (20240303, 3, 0, 0, None, 0),
        ],
        ticker_lists=[make_ticker_list(1, "A", "B", "C")],
        provider_failures=[
            {"symbol": f"{ticker}.SA", "run_date": run_date, "attempt": attempt}
            for run_date, failed_attempts in failures.items()
            for ticker, attempt in failed_attempts
        ],
    )


def test_inventory_prefers_delete_on_tie_and_counts_small_files_below_threshold(check):
    records = [
        make_event_record("a/b/c/d/small.parquet", size=16_383),
        make_event_record("a/b/c/large.parquet", size=16_384),
        make_event_record("a/gone", name="ObjectRemoved:Delete"),
        make_event_record("a/gone"),
        make_event_record("top+file", size=5),
    ]
    check(
        tables.lake_object_inventory,
        "folder object_count total_bytes small_count",
        [("", 1, 5, 0), ("a/b/c/", 2, 32_767, 1)],
        storage_events=[make_delivery(1, *records)] * 2,
    )


def test_commit_reconcile_reports_each_status(check):
    def make_marker_event(offset: int, name: str = "_SUCCESS") -> dict:
        return make_event_record(f"raw/stocks/dataproc%3D{day(offset)}/{name}")

    events = [
        make_delivery(
            1,
            make_marker_event(1),
            make_marker_event(2),
            make_marker_event(3, "_success"),
            make_marker_event(9),
        )
    ] * 2
    expected_states = [
        (1, 1, "committed"),
        (0, 1, "marker_only"),
        (0, 0, "missed"),
        (2, 0, "uncommitted"),
    ]
    check(
        tables.commit_reconcile,
        "dataproc row_count marker_count status",
        [(day(n + 1), *state) for n, state in enumerate(expected_states)],
        raw_stocks=[
            make_bar("A", day(0)),
            make_bar("A", day(3)),
            make_bar("A", day(3)),
        ],
        storage_events=events,
    )


def test_price_panel_forward_fills_positive_close_through_last_trading_day(check):
    rows = [
        *closes("A", 0.0, 5.0, None),
        make_bar("NEVER", day(7), None),
        make_bar("NEVER", day(9), 0.0),
    ]
    check(
        performance.daily_price_panel,
        "datatrade close_price price_date stale_days has_bar traded_volume",
        [
            (day(1), 5.0, day(1), 0, True, 100),
            (day(2), 5.0, day(1), 1, True, 100),
            (day(7), 5.0, day(1), 2, False, None),
            (day(9), 5.0, day(1), 3, False, None),
        ],
        raw_stocks=rows,
    )


def test_backtest_uses_point_in_time_portfolios_and_corrected_returns(check):
    def make_bar_with_spread(
        ticker: str, datatrade: int, close: float, spread: float, **overrides
    ) -> dict:
        price_range = {"high_price": close + spread, "low_price": close - spread}
        return make_bar(ticker, datatrade, close, **price_range, **overrides)

    rows = [
        make_bar_with_spread("CALM", 20240131, 10.0, 0.1),
        make_bar_with_spread("WILD", 20240131, 10.0, 1),
    ]
    rows += [make_bar_with_spread("CALM", 20240131, 20.0, 9, dataproc=20240202)]
    rows += [
        make_bar_with_spread("CALM", 20240229, 22.0, 9),
        make_bar_with_spread("WILD", 20240229, 9.0, 1),
    ]
    rows += [make_bar_with_spread("WILD", 20240301, 99.0, 1)]
    check(
        performance.volatility_backtest,
        "trade_month portfolio member_count new_count mean_return growth",
        [
            (202402, 1, 1, 1, 0.1, 1.1),
            (202402, 3, 1, 1, -0.1, 0.9),
            (202403, 1, 1, 1, 0.0, 1.1),
            (202403, 3, 1, 1, 0.0, 0.9),
        ],
        raw_stocks=rows,
    )
