"""DuckDB SQL reference queries for the exact (non-approximate) results of ``market``."""

from barlake.queries.common_sql import (
    BARS,
    TICKER_WINDOW,
    INDICATORS,
    LIST_ENTRIES,
    key_to_date,
    date_to_key,
    last,
    refined,
)

SECTOR_DAILY_SUMMARY = f"""
SELECT datatrade, sector, count(*) AS ticker_count, CAST(sum(volume) AS BIGINT) AS traded_volume,
       100 * sum(volume) / nullif(any_value(market), 0) AS market_share,
       sum(pow(volume / nullif(total, 0), 2)) AS concentration, median(volume) AS median_volume
FROM (
    SELECT *, sum(volume) OVER (PARTITION BY datatrade, sector) AS total,
           sum(volume) OVER (PARTITION BY datatrade) AS market
    FROM {BARS})
GROUP BY datatrade, sector"""

SECTOR_VOLUME_LEADERS = f"""
SELECT datatrade, sector,
       CAST(row_number() OVER (PARTITION BY datatrade, sector ORDER BY traded_volume DESC, ticker)
            AS INTEGER) AS place,
       ticker, traded_volume, frac_sector_traded_volume
FROM {refined()} WHERE traded_volume > 0 QUALIFY place <= 3"""

MONTHLY_VOLUME_ROLLUP = f"""
SELECT CAST(3 - grouping(trade_month) - grouping(sector) - grouping(ticker) AS INTEGER) AS level,
       trade_month, sector, ticker, count(*) AS bar_count,
       CAST(sum(volume) AS BIGINT) AS traded_volume,
       sum(close_price * volume) FILTER (close_price > 0) AS traded_value
FROM (SELECT *, datatrade // 100 AS trade_month FROM {BARS})
GROUP BY ROLLUP (trade_month, sector, ticker)"""

VOLATILITY_RANKING = f"""
SELECT datatrade, ticker, sector, atr_pct,
       CAST(rank() OVER market AS INTEGER) AS market_rank,
       CAST(rank() OVER own_sector AS INTEGER) AS sector_rank,
       CAST(1 + 10 * (rank() OVER market - 1) // count(*) OVER (PARTITION BY datatrade) AS INTEGER)
           AS decile
FROM (
    SELECT *, 100 * atr / close_price AS atr_pct FROM {INDICATORS}
    WHERE close_price > 0 AND atr IS NOT NULL)
WINDOW market AS (PARTITION BY datatrade ORDER BY round(atr_pct, 6) DESC),
       own_sector AS (PARTITION BY datatrade, sector ORDER BY round(atr_pct, 6) DESC)"""

LATEST_SNAPSHOT = f"""
SELECT ticker, datatrade, long_name AS name, sector, close_price, atr,
       avg(volume) OVER {last(20)} AS mean_volume_20,
       max(high_price) FILTER (high_price > 0) OVER year AS high_52w,
       min(low_price) FILTER (low_price > 0) OVER year AS low_52w
FROM {INDICATORS}
WINDOW year AS (
    PARTITION BY ticker ORDER BY {key_to_date("datatrade")} RANGE INTERVAL 363 DAY PRECEDING)
QUALIFY datatrade = max(datatrade) OVER (PARTITION BY ticker)"""

WEEKLY_MONTHLY_BARS = f"WITH bars AS {BARS}" + " UNION ALL ".join(f"""
SELECT ticker, '{period}' AS period,
       {date_to_key(f"date_trunc('{period}', {key_to_date('datatrade')})")} AS period_start,
       first(open_price ORDER BY datatrade) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY datatrade) FILTER (close_price IS NOT NULL) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
FROM bars GROUP BY ticker, period_start""" for period in ("week", "month"))

VOLUME_SPIKES = f"""
SELECT ticker, datatrade, sector, volume AS traded_volume, total / n AS baseline_volume,
       volume / (total / n) AS volume_ratio
FROM (
    SELECT *, sum(volume) OVER before AS total, count(volume) OVER before AS n FROM {BARS}
    WINDOW before AS (
        PARTITION BY ticker ORDER BY datatrade ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
WHERE n >= 10 AND total > 0 AND volume::HUGEINT * n >= 3 * total"""

ATR_BREAKOUTS = f"""
SELECT ticker, datatrade, CASE WHEN close_price > prev_close THEN 'up' ELSE 'down' END AS direction,
       prior_atr, (close_price - prev_close) / prior_atr AS move_in_atr,
       CASE WHEN later_close > 0 THEN later_close / close_price - 1 END AS forward_return
FROM (
    SELECT *, lag(atr) OVER {TICKER_WINDOW} AS prior_atr,
           lead(close_price, 5) OVER {TICKER_WINDOW} AS later_close
    FROM {INDICATORS})
WHERE close_price > 0 AND prev_close > 0 AND prior_atr > 0
  AND abs(close_price - prev_close) - 2 * prior_atr > 1e-9"""

WATCHLIST_SUMMARY = f"""
SELECT list_id, trade_month, member_count, count(*) AS traded_count,
       CAST(sum(volume) AS BIGINT) AS traded_volume,
       first(ticker ORDER BY volume DESC NULLS LAST, ticker) AS top_ticker
FROM (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS member_count
    FROM (SELECT DISTINCT list_id, ticker FROM {LIST_ENTRIES}))
JOIN (
    SELECT ticker, datatrade // 100 AS trade_month, sum(volume) AS volume FROM {BARS}
    GROUP BY ticker, trade_month) USING (ticker)
GROUP BY list_id, trade_month, member_count"""

WILDER_ATR = f"""
WITH RECURSIVE counted AS MATERIALIZED (
    SELECT ticker, datatrade, tr, atr, count(tr) OVER {TICKER_WINDOW} AS n FROM {INDICATORS}
), smoothed AS (
    SELECT ticker, CAST(14 AS BIGINT) AS n, avg(tr) AS wilder_atr
    FROM counted WHERE n <= 14 GROUP BY ticker HAVING count(tr) = 14
    UNION ALL
    SELECT c.ticker, c.n, (13 * s.wilder_atr + c.tr) / 14
    FROM smoothed s JOIN counted c ON c.ticker = s.ticker AND c.n = s.n + 1 AND c.tr IS NOT NULL
)
SELECT ticker, datatrade, tr, atr, wilder_atr FROM counted LEFT JOIN smoothed USING (ticker, n)"""

ATR_TRAILING_STOP = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT ticker, datatrade, close_price, close_price - 3 * atr AS below,
           close_price + 3 * atr AS above, row_number() OVER {TICKER_WINDOW} AS n
    FROM {INDICATORS} WHERE close_price > 0 AND atr IS NOT NULL
), stops AS (
    SELECT ticker, datatrade, n, true AS is_long, below AS stop_price, false AS flipped
    FROM usable WHERE n = 1
    UNION ALL
    SELECT ticker, datatrade, n, was_long <> crossed,
           CASE WHEN crossed AND was_long THEN above WHEN crossed THEN below
                WHEN was_long THEN greatest(old_stop, below) ELSE least(old_stop, above) END,
           crossed
    FROM (
        SELECT u.*, s.is_long AS was_long, s.stop_price AS old_stop,
               CASE WHEN s.is_long THEN s.stop_price - close_price
                    ELSE close_price - s.stop_price END > 1e-9 AS crossed
        FROM stops s JOIN usable u ON u.ticker = s.ticker AND u.n = s.n + 1)
)
SELECT ticker, datatrade, CASE WHEN is_long THEN 'long' ELSE 'short' END AS side, stop_price,
       flipped
FROM stops"""
