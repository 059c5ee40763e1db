"""DuckDB SQL reference queries for the exact (non-approximate) results of ``quality``."""

from barlake.queries.common_sql import (
    BARS,
    FINAL_BARS,
    RAW_COLUMNS,
    UNIVERSE,
    VERSIONS,
    key_to_date,
    finite_or_null,
)

_SHORT_PRICES = f"""{finite_or_null("open_price")} AS o, {finite_or_null("high_price")} AS h,
    {finite_or_null("low_price")} AS l, {finite_or_null("close_price")} AS c"""

BATCH_AUDIT = f"""
SELECT dataproc, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT (ticker, datatrade)) AS bar_count,
       count(DISTINCT (ticker, datatrade)) FILTER (dataproc = first_run) AS new_bar_count,
       count(*) FILTER (volume IS NULL OR o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL)
           AS incomplete_count,
       count(*) FILTER (is_repaired) AS repaired_count,
       CAST(max({key_to_date("dataproc")} - {key_to_date("datatrade")}) AS INTEGER) AS max_lag_days,
       count(*) - lag(count(*)) OVER (ORDER BY dataproc) AS row_change
FROM (
    SELECT *, {_SHORT_PRICES}, min(dataproc) OVER (PARTITION BY ticker, datatrade) AS first_run
    FROM raw_stocks)
GROUP BY dataproc"""

BAR_QUALITY_QUARANTINE = f"""
SELECT * FROM (
    SELECT {RAW_COLUMNS}, concat_ws(',',
        CASE WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL THEN 'missing_price' END,
        CASE WHEN least(o, h, l, c) <= 0 THEN 'nonpositive_price' END,
        CASE WHEN h < l THEN 'high_below_low' END,
        CASE WHEN greatest(o, c) > h OR least(o, c) < l THEN 'outside_range' END,
        CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END,
        CASE WHEN datatrade > dataproc THEN 'future_trade' END) AS reasons
    FROM (SELECT *, {_SHORT_PRICES} FROM raw_stocks))
WHERE reasons <> ''"""

BAR_REVISION_LOG = f"WITH versions AS {VERSIONS}" + " UNION ALL ".join(
    f"""(
    SELECT ticker, datatrade, dataproc, '{field}' AS field,
           lag(dataproc) OVER runs AS prev_dataproc,
           CAST(lag({field}) OVER runs AS DOUBLE) AS old_value,
           CAST({field} AS DOUBLE) AS new_value,
           CAST({key_to_date("dataproc")} - {key_to_date("datatrade")} AS INTEGER) AS days_after_trade
    FROM versions
    WINDOW runs AS (PARTITION BY ticker, datatrade ORDER BY dataproc)
    QUALIFY prev_dataproc IS NOT NULL AND {field} IS DISTINCT FROM lag({field}) OVER runs)"""
    for field in ("open_price", "high_price", "low_price", "close_price", "volume")
)

BAR_SETTLEMENT = f"""
WITH states AS (
    SELECT *, (open_price, high_price, low_price, close_price, volume) AS state FROM {VERSIONS}
), superseded AS (
    SELECT *, max(dataproc) FILTER (state IS DISTINCT FROM final) OVER bar AS last_wrong
    FROM (
        SELECT *, arg_max(state, dataproc) OVER (PARTITION BY ticker, datatrade) AS final
        FROM states)
    WINDOW bar AS (PARTITION BY ticker, datatrade)
), settled AS (
    SELECT CAST({key_to_date("min(dataproc)")} - {key_to_date("datatrade")} AS INTEGER) AS days_after_trade,
           last_wrong IS NOT NULL AS was_revised
    FROM superseded WHERE dataproc > coalesce(last_wrong, 0) GROUP BY ticker, datatrade, last_wrong
)
SELECT days_after_trade, count(*) AS bar_count, count(*) FILTER (was_revised) AS revised_count,
       sum(count(*)) OVER (ORDER BY days_after_trade) / sum(count(*)) OVER () AS settled_share
FROM settled GROUP BY days_after_trade"""

COMPANY_HISTORY = """
WITH observed AS (
    SELECT ticker, dataproc, long_name, sector FROM raw_stocks
    QUALIFY row_number() OVER (
        PARTITION BY ticker, dataproc
        ORDER BY datatrade DESC, sector DESC NULLS LAST, long_name DESC NULLS LAST) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dataproc)
            - row_number() OVER (PARTITION BY ticker, long_name, sector ORDER BY dataproc) AS island
    FROM observed
)
SELECT ticker, min(dataproc) AS valid_from,
       lead(min(dataproc)) OVER (PARTITION BY ticker ORDER BY min(dataproc)) AS valid_to,
       long_name, sector, count(*) AS run_count
FROM islands GROUP BY ticker, long_name, sector, island"""

MISSING_BAR_GAPS = f"""
WITH steps AS (
    SELECT ticker, datatrade AS after,
           lag(datatrade) OVER (PARTITION BY ticker ORDER BY datatrade) AS before
    FROM (SELECT DISTINCT ticker, datatrade FROM raw_stocks)
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end,
       CAST(count(*) AS INTEGER) AS missing_days,
       CAST({key_to_date("after")} - {key_to_date("before")} AS INTEGER) AS calendar_days
FROM steps JOIN (SELECT DISTINCT datatrade AS day FROM raw_stocks) ON day > before AND day < after
GROUP BY ticker, before, after"""

UNIVERSE_FRESHNESS = f"""
WITH stored AS (
    SELECT ticker, max(datatrade) AS last_datatrade, max(dataproc) AS last_dataproc
    FROM raw_stocks GROUP BY ticker
), aged AS (
    SELECT *, CAST((SELECT count(DISTINCT datatrade) FROM raw_stocks
                    WHERE datatrade > last_datatrade) AS INTEGER) AS days_behind
    FROM stored
)
SELECT ticker, u.ticker IS NOT NULL AS listed, last_datatrade, last_dataproc, days_behind,
       CASE WHEN days_behind IS NULL THEN 'never_stored' WHEN u.ticker IS NULL THEN 'unlisted'
            WHEN days_behind = 0 THEN 'fresh' ELSE 'stale' END AS status
FROM {UNIVERSE} u FULL JOIN aged USING (ticker)"""

FEED_RAW_RECONCILE = f"""
SELECT ticker, datatrade,
       CASE WHEN lake.dataproc IS NULL THEN 'feed_only' WHEN feed.update_id IS NULL THEN 'lake_only'
            ELSE 'differs' END AS status,
       lake.close_price AS lake_close, feed.close_price AS feed_close,
       lake.volume AS lake_volume, feed.volume AS feed_volume
FROM {BARS} lake
FULL JOIN (SELECT * FROM {FINAL_BARS} WHERE ticker IS NOT NULL) feed USING (ticker, datatrade)
WHERE datatrade BETWEEN 20240401 AND 20240628
  AND (lake.dataproc IS NULL OR feed.update_id IS NULL
       OR lake.open_price IS DISTINCT FROM feed.open_price
       OR lake.high_price IS DISTINCT FROM feed.high_price
       OR lake.low_price IS DISTINCT FROM feed.low_price
       OR lake.close_price IS DISTINCT FROM feed.close_price
       OR lake.volume IS DISTINCT FROM feed.volume)"""

PRICE_UNIT_ERRORS = f"""
SELECT ticker, datatrade, close_price, typical_close,
       CASE WHEN close_price > typical_close THEN close_price / 100 ELSE close_price * 100 END
           AS repaired_close,
       is_repaired
FROM (
    SELECT *, median(close_price) OVER around AS typical_close, count(*) OVER around AS closes
    FROM {BARS} WHERE close_price > 0
    WINDOW around AS (
        PARTITION BY ticker ORDER BY datatrade ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING))
WHERE closes >= 3 AND (close_price / typical_close > 50 OR close_price / typical_close < 0.02)"""
