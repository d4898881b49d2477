"""Independent DuckDB SQL reference queries for `tillwatch.plans.signals`."""

from __future__ import annotations

from tillwatch import schemas
from tillwatch.forensics.decision import (
    BLOCKED,
    CHALLENGED,
    CLEARED,
    DEFAULT_REASON,
    SIGNALS,
)
from tillwatch.plans.cleaning_sql import trim_whitespace
from tillwatch.plans.features_sql import UTC_TIME

_PREPARED_CTE = rf"""
prepared AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY group_key ORDER BY micros, transaction_id) AS turn
    FROM (
        SELECT *, {trim_whitespace("customer_id")} AS group_key, epoch_us(transaction_timestamp) AS micros,
            hour({UTC_TIME}) AS clock_hour, coalesce(amount_clean, 0) AS amount, coalesce(balance_clean, 0) AS balance,
            coalesce((micros - epoch_us(account_creation_date)) // 60000000, 0) AS age,
            coalesce([item.prob FOR item IN predicted_is_fraud_probs IF item.label = 1][1], 0) AS ai_fraud_score,
            if(amount > 0, regexp_extract(amount::TEXT, '[1-9]'), '0')::BIGINT AS first_digit
        FROM scored_transactions
    )
)"""

_MEASURED_CTE = """
measured AS (
    SELECT *,
        count(*) OVER customer AS customer_rows,
        avg((first_digit > 6)::INT) OVER customer AS stat_benford_hi_ratio,
        quantile_cont(amount, [0.25, 0.5, 0.75]) OVER past AS quartiles,
        if(count(DISTINCT amount) OVER past > 1, (amount - avg(amount) OVER past) / stddev(amount) OVER past, 0)
            AS amount_score,
        if(count(DISTINCT clock_hour) OVER past > 1,
            abs(clock_hour - avg(clock_hour) OVER past) / stddev(clock_hour) OVER past, 0) AS hour_score,
        cume_dist(ORDER BY amount) OVER (in_turn ROWS UNBOUNDED PRECEDING) AS stat_amount_percentile,
        turn - count(*) OVER (customer ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 3600000000 PRECEDING)
            AS stat_txns_last_1h,
        greatest((turn - 1) / greatest((lag(micros) OVER in_turn - min(micros) OVER customer) / 3600e6, 1), 0.01)
            AS hourly_rate,
        coalesce(avg(amount) OVER past, amount) AS usual_amount,
        coalesce(avg(balance) OVER past, balance) AS usual_balance,
        coalesce(lag(merchant_name) OVER in_turn, 'FIRST_TXN') || ' -> ' || merchant_name AS behavior_path,
        if(device_id NOTNULL, count(DISTINCT customer_id) OVER (PARTITION BY device_id), NULL)
            AS stat_device_shared_users,
        if(ip_address NOTNULL, count(DISTINCT customer_id) OVER (PARTITION BY ip_address), NULL) AS stat_ip_shared_users
    FROM prepared
    WINDOW customer AS (PARTITION BY group_key), in_turn AS (PARTITION BY group_key ORDER BY turn),
        past AS (PARTITION BY group_key ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

_ENTROPIES_CTE = """
entropies AS (
    SELECT group_key, -sum(share * log2(share + 1e-9)) AS entropy
    FROM (
        SELECT group_key, count(*) / sum(count(*)) OVER (PARTITION BY group_key) AS share
        FROM prepared WHERE merchant_category_code NOTNULL GROUP BY group_key, merchant_category_code
    )
    GROUP BY group_key
)"""

# Orthogonalize the centred columns (Gram-Schmidt) so the covariance matrix is diagonal.
_DISTANCES_CTE = """
distances AS (
    SELECT group_key, turn, sqrt(
        coalesce(x * x / nullif(var_samp(x) OVER (), 0), 0) + coalesce(y * y / nullif(var_samp(y) OVER (), 0), 0)
        + coalesce(z * z / nullif(var_samp(z) OVER (), 0), 0)) AS stat_mahalanobis_score
    FROM (
        SELECT * REPLACE (z - y * coalesce(sum(z * y) OVER () / nullif(sum(y * y) OVER (), 0), 0) AS z)
        FROM (
            SELECT * REPLACE (
                y - x * coalesce(sum(y * x) OVER () / nullif(sum(x * x) OVER (), 0), 0) AS y,
                z - x * coalesce(sum(z * x) OVER () / nullif(sum(x * x) OVER (), 0), 0) AS z)
            FROM (
                SELECT group_key, turn, amount - avg(amount) OVER () AS x, balance - avg(balance) OVER () AS y,
                    age - avg(age) OVER () AS z
                FROM prepared
            )
        )
    )
)"""

# Sum the Poisson PMF over the upper tail, truncating once the terms are negligible.
_POISSON_TAILS_CTE = """
tails AS (
    SELECT group_key, turn, sum(exp(events * ln(hourly_rate) - hourly_rate - lgamma(events + 1))) AS tail
    FROM (
        SELECT group_key, turn, hourly_rate, unnest(range(
            stat_txns_last_1h, (greatest(stat_txns_last_1h, hourly_rate) + 9 * sqrt(hourly_rate) + 25)::BIGINT
        )) AS events
        FROM measured
    )
    GROUP BY group_key, turn
)"""

_SIGNALS_CTE = """
scores AS (
    SELECT *,
        quartiles[3] + 1.5 * (quartiles[3] - quartiles[1]) AS upper_limit,
        if(abs(amount_score) > 1e-9, amount_score, 0) AS stat_zscore,
        if(spread >= 1e-9 AND abs(difference) >= 1e-9, 0.6745 * difference / spread, 0) AS stat_modified_zscore,
        if(tail < 1e-300, 0, least(tail, 1)) AS stat_poisson_pvalue,
        if(hour_score < 1e-9, 0, hour_score) AS stat_hour_deviation,
        coalesce((amount * usual_amount + balance * usual_balance)
            / nullif(sqrt(amount ^ 2 + balance ^ 2) * sqrt(usual_amount ^ 2 + usual_balance ^ 2), 0), 0)
            AS stat_cosine_similarity,
        coalesce(entropy, 0) AS stat_behavior_entropy,
        if(behavior_path NOTNULL, count(*) OVER (PARTITION BY behavior_path), NULL) AS path_rows
    FROM (
        SELECT *, amount - quartiles[2] AS difference, median(abs(amount - quartiles[2])) OVER (
            PARTITION BY group_key ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spread
        FROM measured
    )
    JOIN distances USING (group_key, turn) JOIN tails USING (group_key, turn) LEFT JOIN entropies USING (group_key)
), tests AS (
    SELECT *,
        customer_rows < 3 AS stat_low_sample_size,
        customer_rows > 2 AND amount - upper_limit > 1e-9 AS stat_is_iqr_anomaly,
        abs(stat_zscore) - 3 > 1e-9 AS stat_is_zscore_anomaly,
        abs(stat_modified_zscore) - 3.5 > 1e-9 AS stat_is_mad_anomaly,
        stat_amount_percentile > 0.98 AS stat_is_top_percentile,
        stat_txns_last_1h > 4 AS stat_is_velocity_anomaly,
        stat_poisson_pvalue < 0.01 AS stat_is_poisson_anomaly,
        clock_hour < 6 AND stat_hour_deviation - 2 > 1e-9 AS stat_is_odd_hour,
        round_even(amount, 0) % 100 = 0 AS stat_is_round_amount,
        round_even(amount, 0) % 500 > 489 AS stat_is_structuring,
        stat_mahalanobis_score - quantile_cont(stat_mahalanobis_score, 0.99) OVER () > 1e-9 AS stat_is_maha_anomaly,
        stat_behavior_entropy - quantile_cont(stat_behavior_entropy, 0.95) OVER () > 1e-9 AS stat_is_high_entropy,
        path_rows < 5 AS stat_is_rare_behavior_path,
        stat_benford_hi_ratio > 0.5 AS stat_is_benford_anomaly,
        stat_device_shared_users > 7 OR stat_ip_shared_users > 7 AS stat_is_fraud_ring
    FROM scores
), signals AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^stat_(is|low)_')),
        (COLUMNS('^stat_(?:is|low)_.*') IS TRUE)::BIGINT AS "\\0"
    FROM tests
)"""

# A score is at or above the 0.8 quantile if and only if its highest rank among ties reaches the quantile position.
_DECISIONS_CTE = f"""
decided AS (
    SELECT *,
        stat_is_iqr_anomaly + stat_is_zscore_anomaly + stat_is_mad_anomaly + stat_is_velocity_anomaly
            + stat_is_poisson_anomaly + stat_is_odd_hour + stat_is_structuring + stat_is_maha_anomaly
            + stat_is_fraud_ring AS stat_signal_count,
        round_even(100 * (55 * ai_fraud_score + 7 * (stat_is_velocity_anomaly + stat_is_fraud_ring)
            + 5 * stat_is_poisson_anomaly + 4 * stat_is_maha_anomaly
            + 3 * (stat_is_zscore_anomaly + stat_is_structuring) + 2 * stat_is_odd_hour), 0) / 100
            AS composite_risk_score,
        CASE WHEN composite_risk_score > 75 THEN 'CRITICAL' WHEN composite_risk_score > 55 THEN 'HIGH'
            WHEN composite_risk_score > 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_band,
        CASE WHEN ai_fraud_score >= 0.75 OR composite_risk_score >= 75 THEN '{BLOCKED}'
            WHEN 5 * (count(*) OVER (ORDER BY ai_fraud_score) - 1) >= 4 * (count(*) OVER () - 1)
                OR composite_risk_score >= 45 OR stat_is_velocity_anomaly + stat_is_fraud_ring > 0
                OR stat_signal_count > 1 THEN '{CHALLENGED}'
            ELSE '{CLEARED}' END AS final_ciso_decision
    FROM signals
)"""

# Shared WITH clause for any query that reads `prepared`, `signals` or `decided`.
WITH_SIGNALS = f"WITH {', '.join((_PREPARED_CTE, _MEASURED_CTE, _ENTROPIES_CTE, _DISTANCES_CTE, _POISSON_TAILS_CTE, _SIGNALS_CTE, _DECISIONS_CTE))}"


def _build_transaction_query(columns: str) -> str:
    return f"{WITH_SIGNALS} SELECT transaction_id, {columns} FROM decided"


WINDOW_INPUTS = _build_transaction_query(
    """group_key, ai_fraud_score, amount AS amount_clean, balance AS balance_clean, age AS account_age_minutes,
    stat_low_sample_size"""
)
IQR_FENCES = _build_transaction_query("upper_limit, stat_is_iqr_anomaly")
Z_SCORES = _build_transaction_query("stat_zscore, stat_is_zscore_anomaly")
MODIFIED_Z_SCORES = _build_transaction_query(
    "stat_modified_zscore, stat_is_mad_anomaly"
)
RUNNING_PERCENTILES = _build_transaction_query(
    "stat_amount_percentile, stat_is_top_percentile"
)
HOURLY_COUNTS = _build_transaction_query("stat_txns_last_1h, stat_is_velocity_anomaly")
POISSON_P_VALUES = _build_transaction_query(
    "hourly_rate, stat_poisson_pvalue, stat_is_poisson_anomaly"
)
HOUR_DEVIATIONS = _build_transaction_query("stat_hour_deviation, stat_is_odd_hour")
SPEND_COSINE_SIMILARITIES = _build_transaction_query("stat_cosine_similarity")
STRUCTURING_FLAGS = _build_transaction_query(
    "stat_is_round_amount, stat_is_structuring"
)
MAHALANOBIS_DISTANCES = _build_transaction_query(
    "stat_mahalanobis_score, stat_is_maha_anomaly"
)
CATEGORY_ENTROPIES = _build_transaction_query(
    "stat_behavior_entropy, stat_is_high_entropy"
)
MERCHANT_PATHS = _build_transaction_query(
    "behavior_path, path_rows, stat_is_rare_behavior_path"
)
BENFORD_HIGH_DIGIT_RATIOS = _build_transaction_query(
    "first_digit, stat_benford_hi_ratio, stat_is_benford_anomaly"
)
SHARED_USER_COUNTS = _build_transaction_query(
    "stat_device_shared_users, stat_ip_shared_users, stat_is_fraud_ring"
)
ALL_SIGNALS = _build_transaction_query(
    ", ".join(["ai_fraud_score", *schemas.NON_LEARNED_SIGNALS])
)
RISK_BANDS = _build_transaction_query(
    "stat_signal_count, composite_risk_score, risk_band"
)
DECISIONS = _build_transaction_query(
    "ai_fraud_score, composite_risk_score, final_ciso_decision"
)

_REASON_EXPRESSIONS = [
    "if(ai_fraud_score >= 0.75, printf('AI high score (%.2f)', ai_fraud_score), NULL)",
    *(
        f"if({signal.column} = 1, '{signal.reason}', NULL)"
        for signal in SIGNALS
        if signal.column in schemas.NON_LEARNED_SIGNALS
    ),
]
REASON_TEXTS = _build_transaction_query(
    f"coalesce(nullif(concat_ws(' | ', {', '.join(_REASON_EXPRESSIONS)}), ''), '{DEFAULT_REASON}') AS risk_reason"
)
