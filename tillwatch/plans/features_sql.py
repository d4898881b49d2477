"""Independent DuckDB SQL reference implementation of `tillwatch.plans.features`."""

from __future__ import annotations

from tillwatch import schemas
from tillwatch.medallion.rules import BLOCK, CHALLENGE, CLEAR, REVIEW
from tillwatch.plans.cleaning_sql import trim_whitespace

HISTORY_COLUMNS = "velocity_1h, velocity_24h, time_since_last_txn, avg_amount_deviation, device_risk_score"
RULE_COLUMNS = "is_bot_agent, is_bad_ip, is_drop_house, is_bin_attack, is_midnight_ghost, sql_baseline_flag"
UTC_TIME = "timezone('UTC', transaction_timestamp)"


def with_row_features(silver_relation: str) -> str:
    return f"""
    SELECT *,
        (epoch_us(transaction_timestamp) - epoch_us(account_creation_date)) // 60000000 AS account_age_minutes,
        hour({UTC_TIME}) AS hour_of_day,
        dayofweek({UTC_TIME}) + 1 AS day_of_week,
        if(balance_clean <> 0, amount_clean / balance_clean, NULL) AS amount_to_balance_ratio,
        ln(if(amount_clean < 1, 1, amount_clean)) AS log_amount,
        (billing_zip <> shipping_zip)::BIGINT AS zip_mismatch,
        (merchant_country IN ('RU', 'CH'))::BIGINT AS is_high_risk_country,
        (account_age_minutes < 4320)::BIGINT AS is_fresh_account
    FROM {silver_relation}"""


def with_history_features(silver_relation: str, scope: str = "true") -> str:
    """Build a query that adds the history features, with `scope` as an extra partition key in every window."""
    epoch_seconds = "floor(epoch_us(transaction_timestamp) / 1e6)::BIGINT"
    return f"""
    SELECT *,
        count(*) OVER (by_second RANGE 3600 PRECEDING EXCLUDE CURRENT ROW) AS velocity_1h,
        count(*) OVER (by_second RANGE 86400 PRECEDING EXCLUDE CURRENT ROW) AS velocity_24h,
        (epoch_us(transaction_timestamp) - lag(epoch_us(transaction_timestamp)) OVER in_turn) // 60000000
            AS time_since_last_txn,
        amount_clean / nullif(avg(amount_clean) OVER (in_turn ROWS 10 PRECEDING EXCLUDE CURRENT ROW), 0)
            AS avg_amount_deviation,
        count(*) OVER (PARTITION BY {scope}, device_id ORDER BY {epoch_seconds} NULLS FIRST) - 1 AS device_risk_score
    FROM {silver_relation}
    WINDOW by_second AS (PARTITION BY {scope}, customer_id ORDER BY {epoch_seconds} NULLS FIRST),
        in_turn AS (PARTITION BY {scope}, customer_id ORDER BY transaction_timestamp NULLS FIRST, transaction_id)"""


def with_rule_verdict(silver_relation: str) -> str:
    def is_watchlisted(column: str, kind: str) -> str:
        return (
            f"{column} IN (SELECT listed_value FROM watchlists WHERE kind = '{kind}')"
        )

    flags_sql = f"""
    SELECT *,
        ((user_agent = 'python-requests/2.26.0') IS TRUE)::BIGINT AS is_bot_agent,
        (({is_watchlisted("ip_address", "bad_ip")}) IS TRUE)::BIGINT AS is_bad_ip,
        (({is_watchlisted("shipping_address", "drop_address")}) IS TRUE)::BIGINT AS is_drop_house,
        (({is_watchlisted("card_bin", "target_bin")} AND amount_clean < 5) IS TRUE)::BIGINT AS is_bin_attack,
        ((hour({UTC_TIME}) < 6) IS TRUE)::BIGINT AS is_midnight_ghost
    FROM {silver_relation}"""
    # The labels sort from most to least severe, so least() picks the most severe verdict that applies.
    return f"""
    SELECT *, least(
        if(greatest(is_bot_agent, is_bad_ip, is_drop_house, is_bin_attack) = 1, '{BLOCK}', NULL),
        if(is_midnight_ghost = 1 OR billing_zip <> shipping_zip, '{CHALLENGE}', NULL),
        if(amount_clean > 2500, '{REVIEW}', NULL),
        '{CLEAR}') AS sql_baseline_flag
    FROM ({flags_sql})"""


def build_gold_sql(
    silver_relation: str, scope: str = "true", where: str = "true"
) -> str:
    """Build the gold query for a silver table or subquery. `where` is applied after the features are computed."""
    features_sql = with_row_features(
        f"({with_history_features(silver_relation, scope)})"
    )
    return f"SELECT {', '.join(schemas.GOLD.names)} FROM ({with_rule_verdict(f'({features_sql})')}) WHERE {where}"


def build_gold_on_arrival_sql(incoming_sql: str) -> str:
    """Build the gold query for incoming silver rows, using the history and all incoming loads up to each row's own."""
    return f"""
    WITH arriving AS MATERIALIZED ({incoming_sql}), seen AS (
        SELECT * FROM (SELECT DISTINCT ingested_at AS run FROM arriving)
        JOIN (SELECT *, true AS is_old FROM silver_history UNION ALL SELECT *, false FROM arriving)
            ON is_old OR ingested_at <= run
    )
    {build_gold_sql("seen", "run", "ingested_at = run AND NOT is_old")}"""


def build_features_per_load_sql(join_condition: str) -> str:
    """Build a query for each load's features over the rows that match a condition on `loaded` and `previous`."""
    lookback_relation = f"""(
        SELECT silver_history.*, loaded
        FROM (
            SELECT ingested_at AS loaded, lag(ingested_at) OVER (ORDER BY ingested_at) AS previous
            FROM silver_history GROUP BY ingested_at
        ) JOIN silver_history ON {join_condition})"""
    return f"SELECT * FROM ({with_history_features(lookback_relation, 'loaded')}) WHERE ingested_at = loaded"


FEATURED_HISTORY = with_history_features("silver_history")
SCREENED_HISTORY = with_rule_verdict("silver_history")
_BACKFILLED = build_features_per_load_sql(
    "ingested_at <= loaded AND ingested_at > coalesce(previous, loaded) - INTERVAL 48 HOUR"
)
_COUNTS = "DISTINCT transaction_id, customer_id, ingested_at, velocity_1h, velocity_24h, device_risk_score"
_OLD_AND_NEW_COUNTS = f"""
(SELECT {_COUNTS} FROM ({_BACKFILLED})) AS stored
JOIN (SELECT {_COUNTS} FROM ({FEATURED_HISTORY})) AS rebuilt USING (transaction_id, customer_id, ingested_at)
"""

ROW_FEATURES = f"""
SELECT transaction_id, account_age_minutes, hour_of_day, day_of_week, amount_to_balance_ratio, log_amount,
    zip_mismatch, is_high_risk_country, is_fresh_account
FROM ({with_row_features("silver_history")})
"""

VELOCITY_COUNTS = (
    f"SELECT transaction_id, velocity_1h, velocity_24h FROM ({FEATURED_HISTORY})"
)

RECENT_BEHAVIOUR = f"SELECT transaction_id, time_since_last_txn, avg_amount_deviation FROM ({FEATURED_HISTORY})"

DEVICE_USES = (
    f"SELECT transaction_id, device_id, device_risk_score FROM ({FEATURED_HISTORY})"
)

RULE_VERDICTS = f"SELECT transaction_id, {RULE_COLUMNS} FROM ({SCREENED_HISTORY})"

WATCHLIST_HITS = """
WITH offers AS (
    SELECT 'bad_ip' AS kind, ip_address AS listed_value, * FROM silver_history
    UNION ALL SELECT 'drop_address', shipping_address, * FROM silver_history
    UNION ALL SELECT 'target_bin', card_bin, * FROM silver_history WHERE amount_clean < 5
)
SELECT kind, listed_value, count(transaction_id) AS hits, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (is_fraud = 1) AS fraud_hits, coalesce(sum(amount_clean), 0) AS amount_total,
    max(transaction_timestamp) AS last_hit
FROM (SELECT DISTINCT kind, listed_value FROM watchlists) LEFT JOIN offers USING (kind, listed_value)
GROUP BY kind, listed_value
"""

RULE_RECALL_PER_WINDOW = f"""
SELECT greatest(1, ceil((epoch_us(newest) - epoch_us(transaction_timestamp)) / (360 * 3600e6)))::BIGINT AS window_no,
    any_value(newest) - to_hours(360 * window_no) AS window_start,
    count(*) AS txn_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(*) FILTER (is_fraud = 1 AND sql_baseline_flag = '{BLOCK}') AS frauds_blocked,
    count(*) FILTER (is_fraud = 1 AND sql_baseline_flag <> '{CLEAR}') AS frauds_caught,
    count(*) FILTER (is_fraud = 0 AND sql_baseline_flag = '{BLOCK}') AS honest_blocked,
    frauds_blocked / nullif(fraud_rows, 0) AS block_rate,
    frauds_caught / nullif(fraud_rows, 0) AS fraud_recall
FROM (SELECT *, max(transaction_timestamp) OVER () AS newest FROM ({SCREENED_HISTORY}))
WHERE transaction_timestamp IS NOT NULL
GROUP BY window_no
"""

_STRICT_POSTCODES = ", ".join(
    f"if(lower({trim_whitespace(name)}) IN ('', 'n/a', 'null', 'none'), NULL, {name}) AS {name}"
    for name in ("billing_zip", "shipping_zip")
)
VERDICTS_WITHOUT_PLACEHOLDERS = f"""
SELECT stored.sql_baseline_flag AS verdict, strict.sql_baseline_flag AS strict_verdict, count(*) AS txn_rows,
    count(*) FILTER (stored.is_fraud = 1) AS fraud_rows, count(*) FILTER (stored.is_fraud = 0) AS honest_rows
FROM ({SCREENED_HISTORY}) AS stored
JOIN ({with_rule_verdict(f"(SELECT DISTINCT * REPLACE ({_STRICT_POSTCODES}) FROM silver_history)")}) AS strict
    USING (transaction_id)
GROUP BY ALL
"""

INCREMENTAL_FEATURES = (
    f"SELECT transaction_id, ingested_at, {HISTORY_COLUMNS} FROM ({_BACKFILLED})"
)

FEATURE_UNDERCOUNTS = f"""
SELECT ingested_at, count(*) AS distinct_txns,
    count(*) FILTER (rebuilt.velocity_1h <> stored.velocity_1h) AS velocity_1h_differs,
    count(*) FILTER (rebuilt.velocity_24h <> stored.velocity_24h) AS velocity_24h_differs,
    count(*) FILTER (rebuilt.device_risk_score <> stored.device_risk_score) AS device_risk_differs,
    sum(rebuilt.velocity_24h - stored.velocity_24h)::BIGINT AS velocity_24h_shortfall,
    sum(rebuilt.device_risk_score - stored.device_risk_score)::BIGINT AS device_risk_shortfall
FROM {_OLD_AND_NEW_COUNTS}
GROUP BY ingested_at
"""

VELOCITY_CORRECTIONS = f"""
SELECT transaction_id, customer_id, stored.velocity_1h AS old_velocity_1h, rebuilt.velocity_1h AS new_velocity_1h,
    stored.velocity_24h AS old_velocity_24h, rebuilt.velocity_24h AS new_velocity_24h
FROM {_OLD_AND_NEW_COUNTS}
WHERE old_velocity_1h <> new_velocity_1h OR old_velocity_24h <> new_velocity_24h
"""
