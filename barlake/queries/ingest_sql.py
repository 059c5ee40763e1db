"""DuckDB SQL reference queries for ``ingest``."""

from barlake.queries.common_sql import (
    FINITE_PRICES,
    LIST_ENTRIES,
    RAW_COLUMNS,
    UNIVERSE,
    UPDATES,
    provider_responses,
    committed_batches,
    current_bars,
    key_to_date,
    extracted_bars,
    date_to_key,
    profile_field,
    raw_after_extract,
    raw_where,
    run_dates,
)

DAILY_INGEST = f"SELECT * FROM {extracted_bars(run_dates(20240702))}"

INGEST_RERUN = f"SELECT * FROM {raw_after_extract(20240701)}"

_MISSED_RUNS = f"""(
    SELECT {date_to_key("day")} AS dataproc
    FROM generate_series(DATE '2024-04-02', DATE '2024-07-08', INTERVAL 1 DAY) days(day)
    EXCEPT SELECT dataproc FROM raw_stocks)"""

INGEST_BACKFILL = f"SELECT * FROM {extracted_bars(_MISSED_RUNS)}"

BATCH_COMMIT = committed_batches(20240702)

FEED_REPAIR_RUN = f"""
WITH feed AS (
    SELECT * FROM {UPDATES} JOIN {UNIVERSE} ON symbol = ticker || '.SA'
    WHERE published_at <= TIMESTAMP '2024-07-02 05:00'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, datatrade ORDER BY published_at DESC, update_id DESC) = 1
), profiles AS (
    SELECT * FROM company_profiles WHERE valid_from <= TIMESTAMP '2024-07-02 05:00'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY valid_from DESC, profile_id DESC) = 1
)
SELECT datatrade, ticker, {profile_field("longName")} AS long_name,
       {profile_field("sector")} AS sector, f.open_price, f.high_price, f.low_price, f.close_price,
       f.volume, f.is_repaired, 20240702 AS dataproc,
       if(s.dataproc IS NULL, 'missing', 'differs') AS reason
FROM feed f
LEFT JOIN profiles USING (symbol)
LEFT JOIN {current_bars(raw_where("dataproc < 20240702"))} s USING (ticker, datatrade)
WHERE f.low_price > 0 AND f.open_price BETWEEN f.low_price AND f.high_price
  AND f.close_price BETWEEN f.low_price AND f.high_price AND f.volume >= 0 AND datatrade <= 20240702
  AND (f.open_price, f.high_price, f.low_price, f.close_price, f.volume)
      IS DISTINCT FROM (s.open_price, s.high_price, s.low_price, s.close_price, s.volume)"""

EXCHANGE_HISTORY_LOAD = f"""
SELECT exchange, symbol[:-4] AS ticker, {date_to_key("local_ts")} AS datatrade,
       CAST(date_diff('second', bar_ts, local_ts) AS INTEGER) AS utc_offset_seconds,
       {FINITE_PRICES}, volume, repaired AS is_repaired
FROM (
    SELECT *, timezone(zone_name, timezone('UTC', bar_ts)) AS local_ts
    FROM provider_bars
    JOIN (VALUES ('SA', 'America/Sao_Paulo'), ('XQ', 'America/Santiago')) zones(exchange, zone_name)
        ON ends_with(symbol, '.' || exchange))
QUALIFY row_number() OVER (
    PARTITION BY symbol, datatrade ORDER BY published_at DESC, update_id DESC) = 1"""

UNIVERSE_SCAN = f"""
SELECT ticker, ticker || '.SA' AS symbol, count(DISTINCT list_id) AS list_count,
       count(*) AS entry_count, min(list_id) AS first_list_id
FROM {LIST_ENTRIES} GROUP BY ticker"""

PROVIDER_SYMBOL = f"SELECT ticker, ticker || '.SA' AS symbol FROM {UNIVERSE}"

LATEST_BAR_FETCH = f"SELECT {RAW_COLUMNS} FROM {provider_responses(run_dates(20240702))} WHERE outcome = 'fetched'"

RETRY_UNION = f"""
SELECT {RAW_COLUMNS}, attempts FROM {provider_responses(run_dates(20240704))}
WHERE outcome IN ('fetched', 'recovered')"""

MISSING_TICKERS = f"""
SELECT ticker, attempts, outcome FROM {provider_responses(run_dates(20240704))} WHERE outcome <> 'fetched'"""

FETCH_RELIABILITY = f"""
WITH failed AS (
    SELECT DISTINCT ticker, run_date, attempt
    FROM provider_failures JOIN {UNIVERSE} ON symbol = ticker || '.SA'
), lost AS (
    SELECT ticker, run_date FROM failed WHERE attempt = 1
    INTERSECT SELECT ticker, run_date FROM failed WHERE attempt = 2
), counts AS (
    SELECT run_date, (SELECT count(*) FROM {UNIVERSE}) AS requested,
           (SELECT count(*) FROM failed f WHERE f.run_date = r.run_date AND attempt = 1)
               AS first_failed,
           (SELECT count(*) FROM lost l WHERE l.run_date = r.run_date) AS lost,
           (SELECT count(*) FROM lost l JOIN lost earlier USING (ticker)
            WHERE l.run_date = r.run_date
              AND {key_to_date("earlier.run_date")} = {key_to_date("l.run_date")} - 1) AS lost_again
    FROM (SELECT DISTINCT run_date FROM provider_failures) r
)
SELECT run_date, requested, first_failed, lost,
       1 - lost / nullif(first_failed, 0) AS recovery_rate, lost_again
FROM counts"""

BAR_CONFORM = f"""
SELECT update_id, datatrade, symbol[:-4] AS ticker, open_price, high_price, low_price, close_price,
       volume, is_repaired
FROM {UPDATES} WHERE ends_with(symbol, '.SA')"""

TRADE_DATE_KEY = f"SELECT update_id, bar_ts, datatrade FROM {UPDATES}"

PROFILE_ENRICH = f"""
SELECT update_id, u.symbol, published_at, profile_id,
       {profile_field("longName")} AS long_name, {profile_field("sector")} AS sector
FROM {UPDATES} u LEFT JOIN company_profiles p ON p.symbol = u.symbol AND valid_from <= published_at
QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY valid_from DESC, profile_id DESC) = 1"""
