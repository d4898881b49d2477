"""Independent DuckDB SQL reference queries for the training data and reports in `tillwatch.plans.model`."""

from __future__ import annotations

from tillwatch.model.dataset import FEATURES, TEXT_FEATURES
from tillwatch.plans.features_sql import FEATURED_HISTORY, with_row_features

HOLDOUT_START = (
    "(SELECT max(transaction_timestamp) - INTERVAL 360 HOUR FROM silver_history)"
)

WEIGHTED_TRAINING_ROWS = f"""
SELECT transaction_id, is_fraud, {", ".join(FEATURES)},
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS class_weight
FROM ({with_row_features(f"({FEATURED_HISTORY})")})
WHERE transaction_timestamp < {HOLDOUT_START} AND is_fraud + amount_clean + balance_clean NOTNULL
"""

_CELLS = " UNION ALL ".join(
    (
        f"SELECT recent, '{name}', {name}, NULL::DOUBLE FROM sides"
        if name in TEXT_FEATURES
        else f"SELECT recent, '{name}', NULL::VARCHAR, round({name}::DOUBLE, 6) FROM sides"
    )
    for name in FEATURES
)

FEATURE_STABILITY = f"""
WITH sides AS (
    SELECT false AS recent, {", ".join(FEATURES)} FROM ({WEIGHTED_TRAINING_ROWS})
    UNION ALL SELECT true, {", ".join(FEATURES)} FROM ({with_row_features(f"({FEATURED_HISTORY})")})
    WHERE transaction_timestamp >= {HOLDOUT_START}
), cells(recent, feature, text, number) AS ({_CELLS}),
ranked AS (
    SELECT feature, number, count(*) OVER (PARTITION BY feature ORDER BY number) AS up_to,
        count(*) OVER (PARTITION BY feature) AS total, unnest(range(1, 10)) AS tenths
    FROM cells WHERE NOT recent AND number NOTNULL
), edges AS (
    SELECT feature, list(edge) AS edges
    FROM (SELECT feature, min(number) AS edge FROM ranked WHERE 10 * up_to >= tenths * total GROUP BY feature, tenths)
    GROUP BY feature
), binned AS (
    SELECT feature, recent,
        if(number ISNULL, text, len([1 FOR edge IN coalesce(edges, []) IF edge < number])::VARCHAR) AS bin
    FROM cells LEFT JOIN edges USING (feature)
), bins AS (
    SELECT feature, bin, count(*) FILTER (NOT recent) AS old, count(*) FILTER (recent) AS new FROM binned GROUP BY ALL
), shares AS (
    SELECT *, least(sum(old) OVER own, sum(new) OVER own) > 0 AS comparable,
        greatest(old / sum(old) OVER own, 0.0001) AS t, greatest(new / sum(new) OVER own, 0.0001) AS w
    FROM bins WINDOW own AS (PARTITION BY feature)
)
SELECT feature, count(*) AS bins, sum(if(bin ISNULL, old, 0))::BIGINT AS training_nulls,
    sum(if(bin ISNULL, new, 0))::BIGINT AS window_nulls, sum(if(old = 0, new, 0))::BIGINT AS unseen_rows,
    sum((w - t) * ln(w / t)) FILTER (comparable) AS stability_index
FROM shares GROUP BY feature
"""

# Reads the stored `published` table because the classifier's scores cannot be reproduced in SQL.
DASHBOARD_OF_PUBLISHED = """
WITH outcomes AS (
    SELECT *, unnest(['total', 'attack', 'country', 'category', 'country_category', 'day']) AS breakdown,
        is_fraud = 1 AS fraud, regexp_extract(final_ciso_decision, '[A-Z]+$') AS outcome
    FROM published
)
SELECT breakdown, if(breakdown = 'attack', attack_type, NULL) AS attack_type,
    if(breakdown LIKE 'country%', merchant_country, NULL) AS merchant_country,
    if(breakdown LIKE '%category', merchant_category_code, NULL) AS merchant_category_code,
    if(breakdown = 'day', timezone('UTC', transaction_timestamp)::DATE, NULL) AS txn_date,
    count(*) AS txn_rows, count(*) FILTER (fraud) AS fraud_rows, count(*) FILTER (outcome = 'BLOCK') AS blocked_rows,
    count(*) FILTER (outcome = 'OTP') AS challenged_rows, count(*) FILTER (outcome = 'CLEAR') AS cleared_rows,
    count(*) FILTER (fraud AND outcome = 'BLOCK') AS frauds_blocked,
    count(*) FILTER (fraud AND outcome = 'OTP') AS frauds_challenged,
    count(*) FILTER (is_fraud = 0 AND outcome = 'BLOCK') AS honest_blocked,
    avg((outcome = 'BLOCK')::INT) FILTER (fraud) AS block_rate,
    avg((outcome <> 'CLEAR')::INT) FILTER (fraud) AS fraud_recall,
    sum(amount_clean) AS amount_total, sum(if(fraud, amount_clean, 0)) AS fraud_amount,
    sum(if(fraud AND outcome = 'CLEAR', amount_clean, 0)) AS missed_amount
FROM outcomes GROUP BY ALL
"""
