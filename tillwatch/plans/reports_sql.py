"""Independent DuckDB SQL reference queries for `tillwatch.plans.reports`."""

from __future__ import annotations

from tillwatch.plans.features_sql import UTC_TIME, with_rule_verdict
from tillwatch.plans.signals_sql import WITH_SIGNALS

_WITH_OUTCOMES = f"""{WITH_SIGNALS}, outcomes AS (
    SELECT *, is_fraud = 1 AS fraud, is_fraud = 0 AS honest, final_ciso_decision LIKE '%BLOCK' AS blocked,
        final_ciso_decision LIKE '%OTP' AS challenged, final_ciso_decision LIKE '%CLEAR' AS cleared
    FROM decided
)"""

DECISIONS_BY_LABEL = f"""{_WITH_OUTCOMES}
SELECT final_ciso_decision, is_fraud, count(*) AS txn_rows FROM outcomes WHERE is_fraud NOTNULL GROUP BY ALL
"""

BAND_TOTALS = f"""{_WITH_OUTCOMES}
SELECT risk_band, count(*) AS txn_rows, count(*) FILTER (fraud) AS fraud_rows, sum(amount) AS amount_total,
    sum(if(fraud, amount, 0)) AS fraud_amount, avg(composite_risk_score) AS mean_score,
    row_number() OVER (ORDER BY count(*) DESC, risk_band) AS size_rank
FROM outcomes GROUP BY risk_band
"""

ROWS_BY_SIGNAL_COUNT = f"""{_WITH_OUTCOMES}
SELECT stat_signal_count, count(*) AS txn_rows, count(*) FILTER (fraud) AS fraud_rows FROM outcomes GROUP BY ALL
"""

MANAGEMENT_SUMMARY = f"""{_WITH_OUTCOMES}
SELECT count(*) AS txn_rows, count(*) FILTER (fraud) AS fraud_rows,
    count(*) FILTER (fraud AND blocked) AS frauds_blocked, count(*) FILTER (fraud AND challenged) AS frauds_challenged,
    count(*) FILTER (fraud AND cleared) AS frauds_missed, count(*) FILTER (honest AND blocked) AS honest_blocked,
    count(*) FILTER (honest AND challenged) AS honest_challenged, count(*) FILTER (cleared) AS cleared_rows,
    frauds_blocked / nullif(fraud_rows, 0) AS block_rate,
    (frauds_blocked + frauds_challenged) / nullif(fraud_rows, 0) AS overall_recall,
    coalesce(sum(amount), 0) AS amount_total, coalesce(sum(amount) FILTER (fraud AND cleared), 0) AS missed_amount
FROM outcomes
"""

ATTACK_TYPE_TOTALS = f"""{_WITH_OUTCOMES}
SELECT attack_type, count(*) AS txn_rows, count(DISTINCT group_key) AS customers,
    count(*) FILTER (blocked) AS blocked_rows, count(*) FILTER (challenged) AS challenged_rows,
    count(*) FILTER (cleared) AS cleared_rows, (blocked_rows + challenged_rows) / txn_rows AS stop_rate,
    sum(amount) AS amount_total, sum(if(cleared, amount, 0)) AS cleared_amount
FROM outcomes GROUP BY attack_type
"""

COUNTRY_AND_CATEGORY_TOTALS = f"""{_WITH_OUTCOMES}
SELECT ['both', 'country', 'category'][grouping(merchant_country, merchant_category_code) + 1] AS breakdown,
    merchant_country, merchant_category_code, count(*) AS txn_rows, count(*) FILTER (fraud) AS fraud_rows,
    count(*) FILTER (blocked) AS blocked_rows, fraud_rows / txn_rows AS fraud_rate, sum(amount) AS amount_total,
    sum(if(fraud, amount, 0)) AS fraud_amount
FROM outcomes
GROUP BY GROUPING SETS (merchant_country, merchant_category_code, (merchant_country, merchant_category_code))
"""

DAILY_TOTALS = f"""{_WITH_OUTCOMES}
SELECT {UTC_TIME}::DATE AS txn_date, count(*) AS txn_rows, count(*) FILTER (blocked) AS blocked_rows,
    count(*) FILTER (challenged) AS challenged_rows, count(*) FILTER (fraud) AS fraud_rows,
    avg(blocked::INT) FILTER (fraud) AS block_rate, avg((NOT cleared)::INT) FILTER (fraud) AS fraud_recall,
    sum(amount) AS amount_total, sum(if(fraud AND cleared, amount, 0)) AS missed_amount
FROM outcomes GROUP BY txn_date
"""

VERDICTS_AGAINST_DECISIONS = f"""{_WITH_OUTCOMES}
SELECT sql_baseline_flag, final_ciso_decision, count(*) AS txn_rows, count(*) FILTER (fraud) AS fraud_rows,
    count(*) FILTER (honest) AS honest_rows, sum(if(fraud, amount, 0)) AS fraud_amount
FROM ({with_rule_verdict("outcomes")}) GROUP BY ALL
"""

TOP_CUSTOMERS = f"""{_WITH_OUTCOMES}
SELECT row_number() OVER (ORDER BY max_score DESC, blocked_rows DESC, customer_id) AS risk_rank, *
FROM (
    SELECT group_key AS customer_id, max(composite_risk_score) AS max_score, count(*) AS txn_rows,
        count(*) FILTER (blocked) AS blocked_rows, count(*) FILTER (challenged) AS challenged_rows,
        sum(if(blocked, amount, 0)) AS blocked_amount,
        first(transaction_id ORDER BY composite_risk_score DESC, transaction_id) AS top_transaction_id
    FROM outcomes GROUP BY group_key
)
QUALIFY risk_rank <= 100
"""

SIGNAL_PRECISION = f"""{WITH_SIGNALS}
SELECT signal_name, count(*) FILTER (fired = 1) AS fired_rows,
    count(*) FILTER (fired = 1 AND is_fraud = 1) AS frauds_caught,
    count(*) FILTER (fired = 1 AND is_fraud = 1 AND ai_fraud_score < 0.75) AS frauds_below_model,
    frauds_caught / nullif(fired_rows, 0) AS fraud_precision, avg(fired) FILTER (is_fraud = 1) AS fraud_recall
FROM (SELECT is_fraud, ai_fraud_score, COLUMNS('^stat_is_') FROM signals)
    UNPIVOT (fired FOR signal_name IN (COLUMNS('^stat_is_')))
GROUP BY signal_name
"""

THRESHOLD_SWEEP = f"""{WITH_SIGNALS}, cutoffs AS (
    SELECT quantile_pct::BIGINT AS quantile_pct, quantile_pct * (len(scores) - 1) AS hundredths,
        scores[hundredths // 100 + 1] AS low,
        low + (scores[(hundredths + 99) // 100 + 1] - low) * (hundredths % 100 / 100) AS threshold
    FROM (SELECT list_sort(list(ai_fraud_score)) AS scores, unnest([85, 90, 93, 95, 97]) AS quantile_pct FROM prepared)
)
SELECT quantile_pct, threshold, count(transaction_id) AS flagged_rows, count(*) FILTER (is_fraud = 1) AS frauds_caught,
    frauds_caught / (SELECT nullif(sum(is_fraud), 0) FROM prepared) AS fraud_recall,
    frauds_caught / nullif(flagged_rows, 0) AS fraud_precision
FROM cutoffs LEFT JOIN prepared ON ai_fraud_score >= threshold
GROUP BY quantile_pct, threshold
"""

SCORE_DISTRIBUTION = f"""{WITH_SIGNALS}
SELECT count(*) AS txn_rows, avg(score) AS score_mean, stddev_samp(score) AS score_std, min(score) AS score_min,
    quantile_cont(score, 0.25) AS score_p25, median(score) AS score_p50, quantile_cont(score, 0.75) AS score_p75,
    max(score) AS score_max
FROM (SELECT ai_fraud_score AS score FROM prepared)
"""

# ROC AUC is computed from the rank sum of the positive class (Mann-Whitney U).
RANKING_METRICS = f"""{WITH_SIGNALS}
SELECT count(*) AS labelled_rows, count(*) FILTER (is_fraud = 1) AS fraud_rows,
    (sum(mean_rank * is_fraud) - fraud_rows * (fraud_rows + 1) / 2)
        / nullif(fraud_rows * (labelled_rows - fraud_rows), 0) AS roc_auc,
    avg(precision_here) FILTER (is_fraud = 1) AS average_precision,
    avg(-ln(greatest(if(is_fraud = 1, ai_fraud_score, 1 - ai_fraud_score), 1e-15))) AS log_loss
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(is_fraud) OVER (ORDER BY ai_fraud_score DESC) AS precision_here
    FROM prepared WHERE is_fraud NOTNULL WINDOW rising AS (ORDER BY ai_fraud_score)
)
"""

CATEGORY_TRANSITIONS = f"""{WITH_SIGNALS}
SELECT from_category, to_category, count(*) AS moves, count(*) FILTER (is_fraud = 1) AS fraud_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS probability, (count(*) < 5)::BIGINT AS is_rare
FROM (
    SELECT is_fraud, merchant_category_code AS to_category,
        coalesce(lag(merchant_category_code) OVER (PARTITION BY group_key ORDER BY turn), 'FIRST_TXN') AS from_category
    FROM prepared
)
WHERE to_category NOTNULL GROUP BY from_category, to_category
"""

LATE_ARRIVALS_PER_LOAD = """
WITH placed AS (
    SELECT *, max(transaction_timestamp) OVER (ORDER BY ingested_at) - INTERVAL 360 HOURS AS window_start,
        transaction_timestamp < window_start AS is_late
    FROM scored_feed
)
SELECT ingested_at, window_start, count(*) AS arrived_rows, count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (is_late AND is_fraud = 1) AS late_frauds,
    coalesce(sum(amount_clean) FILTER (is_late), 0) AS late_amount
FROM placed GROUP BY ingested_at, window_start
"""
