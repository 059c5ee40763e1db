"""DuckDB batch SQL that reproduces the final output of the ``streams`` queries."""

from barlake.queries.common_sql import (
    BARS,
    CHANGES,
    COMMITS,
    FINAL_BARS,
    IS_COMMIT,
    UNIVERSE,
    UPDATES,
    date_to_key,
    refined,
    with_indicators,
)

REFRESH_ON_COMMIT = f"SELECT * FROM {refined()} WHERE EXISTS {COMMITS}"

STREAM_FEED_INGEST = f"""
SELECT update_id, datatrade, ticker, open_price, high_price, low_price, close_price, volume,
       is_repaired, {date_to_key("published_at")} AS dataproc
FROM {UPDATES} JOIN {UNIVERSE} ON symbol = ticker || '.SA'"""

STREAM_LATEST_QUOTES = f"""
SELECT symbol, update_id, datatrade, open_price, high_price, low_price, close_price, volume,
       published_at
FROM {UPDATES}
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY bar_ts DESC, published_at DESC, update_id DESC) = 1"""

STREAM_LIVE_ATR = f"""
SELECT symbol, datatrade, close_price, tr, atr
FROM {with_indicators(f"(SELECT * REPLACE (symbol AS ticker) FROM {FINAL_BARS})")}
QUALIFY datatrade = max(datatrade) OVER (PARTITION BY symbol)"""

STREAM_SECTOR_VOLUME = f"""
SELECT datatrade, sector, count(*) AS ticker_count,
       CAST(sum(volume) AS BIGINT) AS total_sector_traded_volume
FROM {BARS} GROUP BY datatrade, sector"""

STREAM_LAKE_ACTIVITY = f"""
SELECT date_trunc('hour', event_time) AS hour_start, split_part(object_key, '/', 1) AS zone,
       count(*) FILTER (created) AS created_count, count(*) FILTER (removed) AS removed_count,
       CAST(coalesce(sum(size) FILTER (created), 0) AS BIGINT) AS created_bytes,
       count(*) FILTER ({IS_COMMIT}) AS commit_count
FROM {CHANGES} GROUP BY hour_start, zone"""

STREAM_LATE_FILE_ALERTS = f"""
SELECT delivery_id, record_index, dataproc, object_key, event_time AS written_at, marker_at
FROM (
    SELECT *, TRY_CAST(regexp_extract(object_key, '^raw/stocks/dataproc=([0-9]{{8}})/', 1)
                       AS INTEGER) AS dataproc
    FROM {CHANGES} WHERE created AND ends_with(object_key, '.parquet'))
JOIN (SELECT dataproc, min(event_time) AS marker_at FROM {COMMITS} GROUP BY dataproc)
    USING (dataproc)
WHERE event_time > marker_at"""

STREAM_WRITE_SESSIONS = f"""
WITH writes AS (
    SELECT split_part(object_key, '/', 1) AS zone, event_time, size FROM {CHANGES}
    WHERE created AND regexp_matches(object_key, '^(raw|refined)/stocks/')
), flagged AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY zone ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM writes
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY zone ORDER BY event_time) AS session
    FROM flagged
)
SELECT zone, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS object_count,
       CAST(sum(size) AS BIGINT) AS total_bytes
FROM numbered GROUP BY zone, session"""
