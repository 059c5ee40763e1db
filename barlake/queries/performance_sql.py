"""DuckDB SQL reference queries for the exact (non-approximate) results of ``performance``."""

from barlake.queries.common_sql import (
    BARS,
    TICKER_WINDOW,
    FINAL_BARS,
    LIST_ENTRIES,
    PLAUSIBLE_RETURNS,
    RETURNS,
    current_bars,
    last,
    with_indicators,
)

ROLLING_RETURNS = f"""
SELECT ticker, datatrade, daily_return,
       avg(close_price) FILTER (close_price > 0) OVER {last(20)} AS sma_20,
       avg(close_price) FILTER (close_price > 0) OVER {last(50)} AS sma_50,
       stddev_samp(daily_return) OVER {last(20)} * sqrt(252) AS volatility_20
FROM {RETURNS}"""

MARKET_BREADTH = f"""
SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY datatrade) AS BIGINT)
              AS advance_decline_line
FROM (
    SELECT datatrade, count(*) FILTER (move > 0) AS advancers,
           count(*) FILTER (move < 0) AS decliners,
           count(*) FILTER (move = 0) AS unchanged,
           CAST(coalesce(sum(volume) FILTER (move > 0), 0) AS BIGINT) AS up_volume,
           CAST(coalesce(sum(volume) FILTER (move < 0), 0) AS BIGINT) AS down_volume
    FROM (
        SELECT *, CASE WHEN daily_return IS NOT NULL THEN close_price - prev_close END AS move
        FROM {RETURNS})
    GROUP BY datatrade)"""

MAX_DRAWDOWN = f"""
WITH falls AS (
    SELECT ticker, datatrade, close_price, max(close_price) OVER {TICKER_WINDOW} AS peak,
           1 - close_price / max(close_price) OVER {TICKER_WINDOW} AS drawdown
    FROM {BARS} WHERE close_price > 0
), deepest AS (
    SELECT ticker, max(drawdown) AS max_drawdown FROM falls GROUP BY ticker
), troughs AS (
    SELECT ticker, min(datatrade) AS trough_date, arg_min(peak, datatrade) AS peak
    FROM falls JOIN deepest USING (ticker)
    WHERE max_drawdown > 0 AND max_drawdown - drawdown <= 1e-12 GROUP BY ticker
)
SELECT ticker, max_drawdown,
       (SELECT min(datatrade) FROM falls f WHERE f.ticker = t.ticker AND close_price = t.peak)
           AS peak_date,
       trough_date,
       (SELECT min(datatrade) FROM falls f
        WHERE f.ticker = t.ticker AND datatrade > trough_date AND close_price >= t.peak)
           AS recovery_date
FROM deepest LEFT JOIN troughs t USING (ticker)"""

SECTOR_INDEX = f"""
SELECT *, 100 * product(1 + median_return) OVER (PARTITION BY sector ORDER BY datatrade)
              AS index_level
FROM (
    SELECT datatrade, sector, count(*) AS member_count, median(daily_return) AS median_return
    FROM {PLAUSIBLE_RETURNS} GROUP BY datatrade, sector)"""

MARKET_BETA = f"""
SELECT ticker, count(*) AS day_count,
       CASE WHEN min(market) < max(market) THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(daily_return, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
            THEN corr(daily_return, market) END AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY datatrade) AS market FROM {PLAUSIBLE_RETURNS})
GROUP BY ticker HAVING count(*) >= 20"""

SPLIT_ADJUSTED_PRICES = f"""
SELECT ticker, datatrade, split_factor, close_price / split_factor AS adjusted_close,
       volume * split_factor AS adjusted_volume
FROM (
    SELECT b.ticker, b.datatrade, b.close_price, b.volume,
           coalesce(product(stock_splits), 1) AS split_factor
    FROM {BARS} b
    LEFT JOIN (SELECT * FROM {FINAL_BARS} WHERE isfinite(stock_splits) AND stock_splits > 0) s
        ON s.ticker = b.ticker AND s.datatrade > b.datatrade
    GROUP BY b.ticker, b.datatrade, b.close_price, b.volume)"""

WATCHLIST_VALUE_AT_RISK = f"""
WITH moves AS (
    SELECT ticker, datatrade, adjusted_close / lag(adjusted_close) OVER {TICKER_WINDOW} - 1 AS earned
    FROM ({SPLIT_ADJUSTED_PRICES})
    QUALIFY adjusted_close > 0 AND lag(adjusted_close) OVER {TICKER_WINDOW} > 0
), days AS (
    SELECT list_id, datatrade, count(*) AS priced_count, avg(earned) AS portfolio_return
    FROM (SELECT DISTINCT list_id, ticker FROM {LIST_ENTRIES}) JOIN moves USING (ticker)
    WHERE earned BETWEEN -0.9 AND 1
    GROUP BY list_id, datatrade
), windows AS (
    SELECT *, list_sort(list(portfolio_return) OVER (
        PARTITION BY list_id ORDER BY datatrade ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)) AS past
    FROM days
)
SELECT * EXCLUDE (past), -past[5] AS value_at_risk, -list_avg(past[:5]) AS expected_shortfall,
       past[5] - portfolio_return > 1e-9 AS breached
FROM windows WHERE len(past) = 100"""

TOTAL_RETURNS = f"""
WITH events AS (
    SELECT ticker, datatrade,
           if(isfinite(stock_splits) AND stock_splits > 0, stock_splits, 1) AS split,
           if(isfinite(dividends) AND dividends > 0, dividends, 0) AS dividend
    FROM {FINAL_BARS}
), marked AS (
    SELECT *, coalesce(datatrade BETWEEN first_day AND last_day, false) AS is_covered
    FROM {BARS} LEFT JOIN (
        SELECT ticker, min(datatrade) AS first_day, max(datatrade) AS last_day
        FROM events GROUP BY ticker) USING (ticker)
    WHERE close_price > 0
), steps AS (
    SELECT ticker, datatrade, close_price, lag(datatrade) OVER {TICKER_WINDOW} AS bought_on,
           lag(close_price) OVER {TICKER_WINDOW} AS bought_at
    FROM marked WHERE is_covered
), held AS (
    SELECT s.*, split,
           dividend * product(split) OVER (PARTITION BY s.ticker, s.datatrade ORDER BY e.datatrade)
               AS cash
    FROM steps s LEFT JOIN events e
        ON e.ticker = s.ticker AND e.datatrade > bought_on AND e.datatrade <= s.datatrade
)
SELECT *, 100 * coalesce(product(1 + total_return) OVER {TICKER_WINDOW}, 1) AS index_level
FROM (
    SELECT ticker, datatrade, true AS is_covered,
           (close_price * coalesce(product(split), 1) + coalesce(sum(cash), 0)) / bought_at - 1
               AS total_return
    FROM held GROUP BY ticker, datatrade, close_price, bought_at)
UNION ALL SELECT ticker, datatrade, false, NULL, NULL FROM marked WHERE NOT is_covered"""

DAILY_PRICE_PANEL = f"""
WITH days AS (
    SELECT datatrade, row_number() OVER (ORDER BY datatrade) AS day
    FROM (SELECT DISTINCT datatrade FROM raw_stocks)
), priced AS (
    SELECT ticker, datatrade, close_price, day FROM {BARS} JOIN days USING (datatrade)
    WHERE close_price > 0
)
SELECT g.ticker, g.datatrade, p.close_price, p.datatrade AS price_date,
       CAST(g.day - p.day AS INTEGER) AS stale_days, b.ticker IS NOT NULL AS has_bar,
       b.volume AS traded_volume
FROM (SELECT * FROM (SELECT DISTINCT ticker FROM raw_stocks), days) g
ASOF JOIN priced p ON p.ticker = g.ticker AND p.datatrade <= g.datatrade
LEFT JOIN {BARS} b ON b.ticker = g.ticker AND b.datatrade = g.datatrade"""

_KNOWN_AT_MONTH_START = """(
    SELECT r.* REPLACE ({'month': trade_month, 'code': ticker} AS ticker)
    FROM raw_stocks r
    JOIN (SELECT DISTINCT datatrade // 100 AS trade_month FROM raw_stocks)
        ON datatrade // 100 < trade_month AND dataproc <= trade_month * 100 + 1)"""

VOLATILITY_BACKTEST = f"""
WITH newest AS (
    SELECT ticker.month AS trade_month, ticker.code AS code, datatrade, close_price, atr,
           if(ticker.month % 100 = 1, ticker.month - 89, ticker.month - 1) AS month_before
    FROM {with_indicators(current_bars(_KNOWN_AT_MONTH_START))}
    QUALIFY datatrade = max(datatrade) OVER (PARTITION BY ticker)
), members AS (
    SELECT trade_month, month_before, code,
           CAST(1 + 5 * (row_number() OVER (
               PARTITION BY trade_month ORDER BY round(100 * atr / close_price, 6), code) - 1)
               // count(*) OVER (PARTITION BY trade_month) AS INTEGER) AS portfolio
    FROM newest WHERE datatrade // 100 = month_before AND close_price > 0 AND atr IS NOT NULL
), earned AS (
    SELECT trade_month, month_before, code, portfolio,
           arg_max(adjusted_close, datatrade) FILTER (datatrade // 100 = trade_month)
               / arg_max(adjusted_close, datatrade) FILTER (datatrade // 100 < trade_month) - 1
               AS earned
    FROM members LEFT JOIN ({SPLIT_ADJUSTED_PRICES}) ON ticker = code AND adjusted_close > 0
    GROUP BY ALL
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY portfolio ORDER BY trade_month) AS growth
FROM (
    SELECT e.trade_month, e.portfolio, count(*) AS member_count,
           count(*) FILTER (m.code IS NULL) AS new_count,
           avg(if(earned BETWEEN -0.9 AND 1, earned, 0)) AS mean_return
    FROM earned e LEFT JOIN members m
        ON m.code = e.code AND m.portfolio = e.portfolio AND m.trade_month = e.month_before
    GROUP BY ALL)"""

CORRELATED_PAIRS = f"""
WITH members AS (
    SELECT ticker, datatrade, daily_return, newest.sector
    FROM {PLAUSIBLE_RETURNS} JOIN (
        SELECT ticker, sector FROM {BARS}
        QUALIFY datatrade = max(datatrade) OVER (PARTITION BY ticker)) newest USING (ticker)
    WHERE newest.sector <> ''
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, sector, count(*) AS common_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM members a JOIN members b USING (sector, datatrade)
WHERE a.ticker < b.ticker
GROUP BY ticker_a, ticker_b, sector
HAVING common_days >= 60 AND correlation >= 0.8
   AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({CORRELATED_PAIRS}), links AS (
    SELECT ticker_a AS here, ticker_b AS there FROM pairs
    UNION ALL SELECT ticker_b, ticker_a FROM pairs
), reached AS (
    SELECT ticker, ticker AS other FROM raw_stocks
    UNION SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ticker"""
