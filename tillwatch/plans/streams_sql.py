"""Independent DuckDB SQL reference queries for the final output tables of `tillwatch.plans.streams`."""

from __future__ import annotations

from tillwatch.plans.cleaning_sql import trim_whitespace
from tillwatch.plans.features_sql import (
    HISTORY_COLUMNS,
    RULE_COLUMNS,
    SCREENED_HISTORY,
    UTC_TIME,
    build_features_per_load_sql,
    build_gold_on_arrival_sql,
    with_rule_verdict,
)
from tillwatch.plans.loading_sql import REBUILT_SILVER
from tillwatch.plans.rings_sql import ENTITY_USES

VERDICT_PER_TRANSACTION = f"""
SELECT DISTINCT transaction_id, transaction_timestamp, amount_clean, {RULE_COLUMNS}
FROM ({with_rule_verdict(f"({REBUILT_SILVER})")})
"""

HOURLY_VERDICT_TOTALS = f"""
SELECT timezone('UTC', date_trunc('hour', {UTC_TIME})) AS hour_start, sql_baseline_flag, count(*) AS txn_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_rows, coalesce(sum(amount_clean), 0) AS amount_total
FROM ({SCREENED_HISTORY}) WHERE transaction_timestamp NOTNULL GROUP BY ALL
"""

CUSTOMER_BASELINES = f"""
SELECT customer AS customer_id, count(*) AS txn_rows, avg(amount) AS amount_mean,
    if(count(DISTINCT amount) > 1, stddev_samp(amount), 0) AS amount_std,
    avg(coalesce(balance_clean, 0)) AS balance_mean, avg(clock_hour) AS hour_mean,
    if(count(DISTINCT clock_hour) > 1, stddev_samp(clock_hour), 0) AS hour_std,
    min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen
FROM (
    SELECT *, {trim_whitespace("customer_id")} AS customer, coalesce(amount_clean, 0) AS amount, hour({UTC_TIME}) AS clock_hour
    FROM silver_history
)
GROUP BY customer
"""

VELOCITY_ALERTS = f"""
WITH timed AS (
    SELECT DISTINCT transaction_id, {trim_whitespace("customer_id")} AS customer_id, transaction_timestamp AS made
    FROM silver_history WHERE transaction_timestamp NOTNULL
)
SELECT own.transaction_id, own.customer_id, own.made AS transaction_timestamp, count(*) AS txns_last_1h
FROM timed AS own JOIN timed AS other ON other.customer_id = own.customer_id
    AND epoch_us(other.made) > epoch_us(own.made) - 3600000000
    AND (other.made, other.transaction_id) <= (own.made, own.transaction_id)
GROUP BY ALL HAVING count(*) >= 5
"""

RING_ALERTS = f"""
SELECT entity_kind, entity, count(*) AS customers, list_sort(list(first_load))[8] AS reached_at
FROM (SELECT entity_kind, entity, customer_id, min(ingested_at) AS first_load FROM ({ENTITY_USES}) GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 8
"""

GOLD_OF_ARRIVING_RECORDS = build_gold_on_arrival_sql(REBUILT_SILVER)

FEATURES_ON_ARRIVAL = f"""
SELECT transaction_id, ingested_at, {HISTORY_COLUMNS} FROM ({build_features_per_load_sql("ingested_at <= loaded")})
"""
