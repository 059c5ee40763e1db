"""DuckDB SQL equivalents of the ``tables`` queries."""

from barlake.queries.common_sql import (
    CHANGES,
    COMMITS,
    INDICATORS,
    RAW_COLUMNS,
    VERSIONS,
    key_to_date,
    date_to_key,
)

ADHOC_SQL = f"""
SELECT sector, count(*) AS bar_count, count(DISTINCT ticker) AS ticker_count,
       CAST(sum(volume) AS BIGINT) AS traded_volume, avg(atr) AS mean_atr,
       CAST(sum((SELECT count(*) FROM raw_stocks r
                 WHERE r.ticker = b.ticker AND r.datatrade = b.datatrade)) AS BIGINT)
           AS raw_row_count
FROM {INDICATORS} b WHERE datatrade BETWEEN 20240101 AND 20240331 GROUP BY sector"""

RAW_LAKE_PUBLISH = """
SELECT dataproc, 'dataproc=' || dataproc AS partition_name, count(*) AS row_count,
       count(DISTINCT ticker) AS ticker_count, min(datatrade) AS first_datatrade,
       max(datatrade) AS last_datatrade, CAST(sum(volume) AS BIGINT) AS traded_volume
FROM raw_stocks GROUP BY dataproc"""

ALL_RAW_ROWS = f"SELECT {RAW_COLUMNS} FROM raw_stocks"

PARTITION_DISCOVERY = "SELECT DISTINCT dataproc, 'dataproc=' || dataproc AS partition_name FROM raw_stocks"

RAW_VERSION_VACUUM = f"""
SELECT {RAW_COLUMNS}
FROM (
    SELECT *, (long_name, sector, open_price, high_price, low_price, close_price, volume,
               is_repaired) AS state
    FROM {VERSIONS})
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticker, datatrade ORDER BY dataproc)"""

COMMIT_EVENT_FILTER = f"SELECT * FROM {COMMITS}"

COMMIT_RECONCILE = f"""
WITH days AS (
    SELECT {date_to_key("day")} AS dataproc
    FROM (SELECT unnest(generate_series({key_to_date("min(dataproc)")}, {key_to_date("max(dataproc)")},
                                        INTERVAL 1 DAY)) AS day
          FROM raw_stocks)
), commits AS {COMMITS}, counts AS (
    SELECT dataproc,
           (SELECT count(*) FROM raw_stocks r WHERE r.dataproc = d.dataproc) AS row_count,
           (SELECT count(*) FROM commits c WHERE c.dataproc = d.dataproc) AS marker_count,
           (SELECT min(event_time) FROM commits c WHERE c.dataproc = d.dataproc) AS first_marker_at
    FROM days d
)
SELECT *, CASE WHEN row_count > 0 AND marker_count > 0 THEN 'committed'
               WHEN row_count > 0 THEN 'uncommitted'
               WHEN marker_count > 0 THEN 'marker_only' ELSE 'missed' END AS status
FROM counts"""

LAKE_OBJECT_INVENTORY = f"""
SELECT coalesce(array_to_string(
           list_transform(string_split(object_key, '/')[:-2][:3], lambda part: part || '/'), ''),
           '') AS folder,
       count(*) AS object_count, CAST(sum(size) AS BIGINT) AS total_bytes,
       count(*) FILTER (ends_with(object_key, '.parquet') AND size < 16384) AS small_count,
       max(event_time) AS last_written_at
FROM (
    SELECT * FROM {CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY object_key ORDER BY event_time DESC, removed DESC, size DESC) = 1)
WHERE created GROUP BY folder"""
