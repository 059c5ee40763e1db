"""Shared subqueries for the DuckDB reference queries.

They favour readability over performance and share no code with the Spark implementation.
"""


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def key_to_date(key: str) -> str:
    return f"make_date({key} // 10000, {key} // 100 % 100, {key} % 100)"


def date_to_key(day: str) -> str:
    return f"CAST(strftime({day}, '%Y%m%d') AS INTEGER)"


def percent(part: str, total: str) -> str:
    """Build a percentage expression, rounded half up to two decimal places.

    Uses integer arithmetic because DuckDB rounds some exact ties incorrectly on doubles.
    """
    hundredths = (
        f"(20000 * abs({part})::HUGEINT + abs({total})) // nullif(2 * abs({total}), 0)"
    )
    return f"sign({part}) * sign({total}) * CAST({hundredths} AS DOUBLE) / 100"


def last(window_size: int) -> str:
    return f"(PARTITION BY ticker ORDER BY datatrade ROWS {window_size - 1} PRECEDING)"


TICKER_WINDOW = "(PARTITION BY ticker ORDER BY datatrade)"

FINITE_PRICES = ", ".join(
    f"{finite_or_null(name)} AS {name}"
    for name in ("open_price", "high_price", "low_price", "close_price")
)

WITHIN_RUN_ORDER = """volume DESC NULLS LAST, close_price DESC NULLS LAST,
    high_price DESC NULLS LAST, low_price DESC NULLS LAST, open_price DESC NULLS LAST,
    is_repaired DESC NULLS LAST, sector DESC NULLS LAST, long_name DESC NULLS LAST"""

RAW_COLUMNS = """datatrade, ticker, long_name, sector, open_price, high_price, low_price,
    close_price, volume, is_repaired, dataproc"""


def raw_where(condition: str) -> str:
    return f"(SELECT * FROM raw_stocks WHERE {condition})"


def current_bars(raw: str = "raw_stocks") -> str:
    return f"""(
    SELECT * FROM (SELECT * REPLACE ({FINITE_PRICES}) FROM {raw})
    QUALIFY row_number() OVER (
        PARTITION BY ticker, datatrade ORDER BY dataproc DESC, {WITHIN_RUN_ORDER}) = 1)"""


def with_indicators(bars: str) -> str:
    return f"""(
    SELECT *, avg(tr) OVER {last(14)} AS atr
    FROM (
        SELECT *, greatest(high_price - low_price, abs(high_price - prev_close),
                           abs(low_price - prev_close)) AS tr
        FROM (SELECT *, lag(close_price) OVER {TICKER_WINDOW} AS prev_close FROM {bars})))"""


def refined(raw: str = "raw_stocks", run_date: int = 20240702) -> str:
    return f"""(
    SELECT long_name AS name, sector, volume AS traded_volume, total AS total_sector_traded_volume,
           {percent("volume", "total")} AS frac_sector_traded_volume,
           open_price, high_price, low_price, close_price, tr, atr, is_repaired,
           {run_date} AS dataproc, datatrade, ticker
    FROM (
        SELECT *, CAST(sum(volume) OVER (PARTITION BY datatrade, sector) AS BIGINT) AS total
        FROM {with_indicators(current_bars(raw))}))"""


BARS = current_bars()
INDICATORS = with_indicators(BARS)

RETURNS = f"""(
    SELECT *, CASE WHEN close_price > 0 AND prev_close > 0
                   THEN close_price / prev_close - 1 END AS daily_return
    FROM (SELECT *, lag(close_price) OVER {TICKER_WINDOW} AS prev_close FROM {BARS}))"""

PLAUSIBLE_RETURNS = f"(SELECT * FROM {RETURNS} WHERE daily_return BETWEEN -0.9 AND 1)"

VERSIONS = f"""(
    SELECT * FROM (SELECT * REPLACE ({FINITE_PRICES}) FROM raw_stocks)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, datatrade, dataproc ORDER BY {WITHIN_RUN_ORDER}) = 1)"""

LIST_ENTRIES = """(
    SELECT list_id, entry ->> '$' AS ticker
    FROM (
        SELECT list_id, unnest(json_extract(document, '$.tickers[*]')) AS entry
        FROM (
            SELECT list_id, CASE WHEN json_valid(body) THEN body END AS document FROM ticker_lists))
    WHERE json_type(entry) = 'VARCHAR')"""

UNIVERSE = f"(SELECT DISTINCT ticker FROM {LIST_ENTRIES})"

UPDATES = f"""(
    SELECT DISTINCT * REPLACE ({FINITE_PRICES}), repaired AS is_repaired,
           {date_to_key("bar_ts - INTERVAL 3 HOUR")} AS datatrade
    FROM provider_bars)"""

FINAL_BARS = f"""(
    SELECT *, CASE WHEN ends_with(symbol, '.SA') THEN symbol[:-4] END AS ticker FROM {UPDATES}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, datatrade ORDER BY published_at DESC, update_id DESC) = 1)"""


def profile_field(key: str) -> str:
    document = "CASE WHEN json_valid(info) THEN info END"
    return (
        f"CASE WHEN json_type({document}, '$.{key}') IS NULL THEN '' "
        f"ELSE json_extract_string({document}, '$.{key}') END"
    )


def run_dates(*days: int) -> str:
    return f"(SELECT unnest({list(days)}) AS dataproc)"


def provider_responses(runs: str) -> str:
    """Build a subquery with the provider's response for each run and ticker in the universe."""

    def attempt_failed(attempt: int) -> str:
        return f"""EXISTS (SELECT 1 FROM provider_failures f WHERE f.symbol = r.symbol
                           AND f.run_date = r.dataproc AND f.attempt = {attempt})"""

    return f"""(
    WITH requests AS (
        SELECT ticker, ticker || '.SA' AS symbol, dataproc,
               {key_to_date("dataproc")} + INTERVAL 5 HOUR AS cutoff
        FROM {UNIVERSE}, {runs}
    ), attempted AS (
        SELECT *, {attempt_failed(1)} AS first_failed, {attempt_failed(2)} AS second_failed FROM requests r
    ), with_bar AS (
        SELECT r.*, u.* EXCLUDE (symbol)
        FROM attempted r LEFT JOIN {UPDATES} u ON u.symbol = r.symbol AND published_at <= cutoff
        QUALIFY row_number() OVER (
            PARTITION BY ticker, dataproc
            ORDER BY bar_ts DESC, published_at DESC, update_id DESC) = 1
    )
    SELECT r.*, {profile_field("longName")} AS long_name, {profile_field("sector")} AS sector,
           CASE WHEN first_failed THEN 2 ELSE 1 END AS attempts,
           CASE WHEN first_failed AND second_failed THEN 'failed'
                WHEN update_id IS NULL THEN 'empty'
                WHEN first_failed THEN 'recovered' ELSE 'fetched' END AS outcome
    FROM with_bar r LEFT JOIN company_profiles p ON p.symbol = r.symbol AND valid_from <= cutoff
    QUALIFY row_number() OVER (
        PARTITION BY ticker, dataproc ORDER BY valid_from DESC, profile_id DESC) = 1)"""


def extracted_bars(runs: str) -> str:
    return f"(SELECT {RAW_COLUMNS} FROM {provider_responses(runs)} WHERE outcome IN ('fetched', 'recovered'))"


def raw_after_extract(run_date: int) -> str:
    return f"""(
    WITH batch AS {extracted_bars(run_dates(run_date))}
    SELECT {RAW_COLUMNS} FROM raw_stocks WHERE dataproc NOT IN (SELECT dataproc FROM batch)
    UNION ALL SELECT * FROM batch)"""


def committed_batches(*days: int) -> str:
    return f"""
SELECT dataproc, count(*) AS row_count, CAST(sum(volume) AS BIGINT) AS traded_volume,
       max(datatrade) AS newest_datatrade, CAST(1 AS BIGINT) AS marker_count
FROM {extracted_bars(run_dates(*days))} GROUP BY dataproc"""


RECORDS = """(
    SELECT delivery_id, CAST(position - 1 AS INTEGER) AS record_index,
           starts_with(record ->> '$.eventName', 'ObjectCreated:') AS created,
           starts_with(record ->> '$.eventName', 'ObjectRemoved:') AS removed,
           CASE WHEN NOT regexp_matches(regexp_replace(key, '%[0-9A-Fa-f]{2}', '_', 'g'), '%')
                THEN try(url_decode(replace(key, '+', ' '))) END AS object_key,
           TRY_CAST(record ->> '$.eventTime' AS TIMESTAMP) AS event_time,
           coalesce(TRY_CAST(record ->> '$.s3.object.size' AS BIGINT), 0) AS size
    FROM (
        SELECT *, record ->> '$.s3.object.key' AS key
        FROM (
            SELECT delivery_id, unnest(records) AS record,
                   generate_subscripts(records, 1) AS position
            FROM (
                SELECT DISTINCT delivery_id, json_extract(
                    CASE WHEN json_valid(payload) THEN payload END, '$.Records[*]') AS records
                FROM storage_events))))"""

CHANGES = f"""(
    SELECT * FROM {RECORDS}
    WHERE (created OR removed) AND object_key IS NOT NULL AND event_time IS NOT NULL)"""

IS_COMMIT = "created AND starts_with(object_key, 'raw/stocks/') AND ends_with(object_key, '_SUCCESS')"

COMMITS = f"""(
    SELECT delivery_id, record_index, object_key, event_time,
           TRY_CAST(regexp_extract(object_key, '^raw/stocks/dataproc=([0-9]{{8}})/_SUCCESS$', 1)
                    AS INTEGER) AS dataproc
    FROM {RECORDS} WHERE {IS_COMMIT})"""
