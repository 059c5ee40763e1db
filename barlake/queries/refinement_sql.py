"""DuckDB SQL equivalents of the ``refinement`` queries."""

from barlake.queries.common_sql import (
    BARS,
    COMMITS,
    INDICATORS,
    RAW_COLUMNS,
    last,
    raw_after_extract,
    raw_where,
    refined,
)

REFINE_STOCKS = f"SELECT * FROM {refined()}"

DAILY_LAKE_RUN = f"SELECT * FROM {refined(raw_after_extract(20240702))}"

REFINED_UPSERT = f"""
WITH first_load AS {refined(raw_where("dataproc <= 20240531"), 20240531)},
     second_load AS {refined(raw_where("dataproc >= 20240101"))}
SELECT * FROM second_load
UNION ALL SELECT * FROM first_load ANTI JOIN second_load USING (ticker, datatrade)"""

REFINE_INCREMENTAL = f"SELECT * EXCLUDE (dataproc) FROM {refined()}"

REFINE_COMMITTED_RUNS = f"""
SELECT * FROM {refined(raw_where(f"dataproc IN (SELECT dataproc FROM {COMMITS})"))}"""

RAW_RUN_ROLLBACK = f"""
SELECT * EXCLUDE (dataproc)
FROM {refined(raw_where("dataproc NOT IN (20240312, 20240515, 20240701)"))}"""

REFINED_AS_OF = " UNION ALL ".join(
    f"SELECT * FROM {refined(raw_where(f'dataproc <= {cutoff}'), cutoff)}"
    for cutoff in (20231231, 20240331, 20240630)
)

CORRECTION_IMPACT = f"""
SELECT * FROM (
    SELECT ticker, datatrade, old.tr AS old_tr, new.tr AS new_tr,
           old.atr AS old_atr, new.atr AS new_atr,
           old.total_sector_traded_volume AS old_sector_total,
           new.total_sector_traded_volume AS new_sector_total
    FROM {refined(raw_where("dataproc <= 20240331"))} old
    JOIN {refined()} new USING (ticker, datatrade))
WHERE abs(old_tr - new_tr) > 1e-9 OR (old_tr IS NULL) <> (new_tr IS NULL)
   OR abs(old_atr - new_atr) > 1e-9 OR (old_atr IS NULL) <> (new_atr IS NULL)
   OR old_sector_total IS DISTINCT FROM new_sector_total"""

REFINED_PARTITION_WRITE = (
    f"SELECT datatrade, count(*) AS row_count FROM {BARS} GROUP BY datatrade"
)

LATEST_VERSION = f"""
SELECT {RAW_COLUMNS}, row_count, first_dataproc
FROM {BARS} JOIN (
    SELECT ticker, datatrade, count(*) AS row_count, min(dataproc) AS first_dataproc
    FROM raw_stocks GROUP BY ticker, datatrade) USING (ticker, datatrade)"""

COLUMN_RENAME = (
    "SELECT * RENAME (long_name AS name, volume AS traded_volume) FROM raw_stocks"
)

RUN_DATE_STAMP = f"""
SELECT ticker, datatrade, dataproc AS fetched_on, 20240702 AS dataproc FROM {BARS}"""

SECTOR_VOLUME_TOTAL = f"""
SELECT datatrade, ticker, sector, traded_volume, total_sector_traded_volume FROM {refined()}"""

SECTOR_VOLUME_SHARE = f"""
SELECT datatrade, ticker, sector, traded_volume, total_sector_traded_volume,
       frac_sector_traded_volume
FROM {refined()}"""

PREVIOUS_CLOSE = f"SELECT ticker, datatrade, close_price, prev_close FROM {INDICATORS}"

TRUE_RANGE = (
    f"SELECT ticker, datatrade, high_price, low_price, prev_close, tr FROM {INDICATORS}"
)

AVERAGE_TRUE_RANGE = f"""
SELECT datatrade, ticker, prev_close, tr, avg(tr) OVER {last(5)} AS atr_5, atr AS atr_14,
       avg(tr) OVER {last(50)} AS atr_50
FROM {INDICATORS}"""
