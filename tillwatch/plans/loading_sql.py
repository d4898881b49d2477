"""Independent DuckDB SQL reference implementation of `tillwatch.plans.loading`."""

from __future__ import annotations

from tillwatch.plans.cleaning_sql import CLEANED_RECORDS, build_silver_sql
from tillwatch.plans.features_sql import (
    HISTORY_COLUMNS,
    build_gold_sql,
    build_gold_on_arrival_sql,
)

_USABLE = "NOT (amount_clean IS NULL OR transaction_timestamp IS NULL)"
_DELIVERED = build_silver_sql(
    "(FROM raw_transactions WHERE NOT (amount_raw IS NULL OR transaction_timestamp IS NULL))"
)
_HISTORY_CURSOR = "(SELECT coalesce(max(ingested_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM silver_history)"

# Load requests with their replay order, assigned ingestion timestamp and record count.
_REQUESTS = """
SELECT run_id, turn, reset_data IS TRUE AS resets, timezone('UTC', stamp::TIMESTAMP) AS loaded,
    (SELECT count(*) FROM raw_transactions WHERE ingested_at = stamp) AS records
FROM (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS turn,
        if(row_number() OVER (PARTITION BY second_text ORDER BY started_at, run_id) = 1, second_text, NULL) AS stamp
    FROM (SELECT *, strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S') AS second_text FROM load_runs)
)
"""

RAW_ROWS_PER_REQUEST = f"""
SELECT run_id, records AS rows_loaded,
    (sum(records) OVER (PARTITION BY era ORDER BY turn))::BIGINT AS rows_in_table,
    if(era = max(era) OVER (), records, 0) AS rows_surviving
FROM (SELECT *, count(*) FILTER (resets AND records > 0) OVER (ORDER BY turn) AS era FROM ({_REQUESTS}))
"""

REBUILT_SILVER = f"SELECT * FROM ({CLEANED_RECORDS}) WHERE {_USABLE}"

REBUILT_GOLD = build_gold_sql("silver_history")

GOLD_OF_ALL_RECORDS = build_gold_sql(f"({REBUILT_SILVER})")

APPENDED_SILVER = f"SELECT * FROM ({_DELIVERED}) WHERE ingested_at > {_HISTORY_CURSOR}"

APPENDED_GOLD = build_gold_sql(
    f"(FROM silver_history WHERE ingested_at > {_HISTORY_CURSOR} - INTERVAL 48 HOUR UNION ALL {APPENDED_SILVER})",
    where=f"ingested_at > {_HISTORY_CURSOR}",
)

APPENDED_GOLD_WITH_FULL_HISTORY = build_gold_on_arrival_sql(APPENDED_SILVER)

GOLD_AFTER_ALL_REQUESTS = f"""
WITH requests AS ({_REQUESTS}), surviving AS (
    SELECT loaded, if(turn <= (SELECT max(turn) FROM requests WHERE resets), 0, turn) AS own_run
    FROM requests
    WHERE turn >= (SELECT coalesce(max(turn), 0) FROM requests WHERE resets AND records > 0)
), silver AS (
    SELECT * FROM ({REBUILT_SILVER}) JOIN surviving ON ingested_at = loaded AND own_run = 0
    UNION ALL SELECT * FROM ({_DELIVERED}) JOIN surviving ON ingested_at = loaded AND own_run > 0
), runs AS (
    SELECT own_run AS run, lag(max(ingested_at)) OVER (ORDER BY own_run) AS reached FROM silver GROUP BY own_run
), seen AS (
    SELECT * FROM runs JOIN silver ON own_run = run OR own_run < run AND ingested_at > reached - INTERVAL 48 HOUR
)
SELECT transaction_id, ingested_at, transaction_timestamp, amount_clean, {HISTORY_COLUMNS}, sql_baseline_flag
FROM ({build_gold_sql("seen", "run", "own_run = run")})
"""

LOAD_TOTALS_AT_EACH_STAGE = f"""
WITH started AS ({REBUILT_GOLD}), staged AS (
    SELECT unnest(['start', 'append']) AS stage, * FROM started
    UNION ALL SELECT 'append', * FROM ({APPENDED_GOLD})
    UNION ALL SELECT 'reset', * FROM ({GOLD_OF_ALL_RECORDS})
)
SELECT stage, layer, ingested_at, count(*) AS txn_rows, count(DISTINCT transaction_id) AS distinct_txns,
    coalesce(sum(amount_clean), 0) AS amount_total,
    if(layer = 'gold', count(*) FILTER (sql_baseline_flag = 'DEFCON 1: CRITICAL BLOCK'), NULL) AS blocked_rows,
    if(layer = 'gold', sum(device_risk_score)::BIGINT, NULL) AS device_risk_total
FROM (SELECT *, unnest(['silver', 'gold']) AS layer FROM staged) GROUP BY stage, layer, ingested_at
"""
