"""Independent DuckDB SQL reference queries for `tillwatch.plans.rings`."""

from __future__ import annotations

CUMULATIVE_USERS = """
SELECT *, ((device_users_so_far > 7 OR ip_users_so_far > 7) IS TRUE)::BIGINT AS is_ring_so_far
FROM (
    SELECT transaction_id,
        if(device_id NOTNULL AND transaction_timestamp NOTNULL, count(DISTINCT customer_id) OVER (
            PARTITION BY device_id ORDER BY transaction_timestamp NULLS LAST), NULL) AS device_users_so_far,
        if(ip_address NOTNULL AND transaction_timestamp NOTNULL, count(DISTINCT customer_id) OVER (
            PARTITION BY ip_address ORDER BY transaction_timestamp NULLS LAST), NULL) AS ip_users_so_far
    FROM silver_history
)
"""

_USES = "uses AS (SELECT DISTINCT customer_id, device_id FROM silver_history WHERE device_id NOTNULL)"

RING_MEMBERS = f"""
WITH RECURSIVE {_USES}, labels (customer_id, ring_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM silver_history
    UNION ALL
    SELECT other.customer_id, min(labels.ring_id)
    FROM labels JOIN uses USING (customer_id) JOIN uses AS other USING (device_id)
        JOIN recurring.labels AS held ON held.customer_id = other.customer_id AND labels.ring_id < held.ring_id
    GROUP BY other.customer_id
), rings AS (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_size,
        count(DISTINCT device_id) FILTER (device_id IN (SELECT device_id FROM uses GROUP BY ALL HAVING count(*) > 1))
            AS ring_devices,
        count(DISTINCT customer_id) FILTER (is_fraud = 1) AS ring_fraud_customers
    FROM labels JOIN silver_history USING (customer_id) GROUP BY ring_id
)
SELECT * FROM labels JOIN rings USING (ring_id)
"""

HOPS_TO_DROP_ADDRESSES = f"""
WITH RECURSIVE {_USES}, reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, customer_id
    FROM silver_history JOIN watchlists ON kind = 'drop_address' AND listed_value = shipping_address
    UNION ALL
    SELECT other.customer_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN uses USING (customer_id) JOIN uses AS other USING (device_id)
    WHERE other.customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other.customer_id
)
SELECT * FROM reached
"""

ENTITY_USES = """
SELECT * FROM (
    SELECT 'device' AS entity_kind, device_id AS entity, customer_id, ingested_at FROM silver_history
    UNION ALL SELECT 'ip', ip_address, customer_id, ingested_at FROM silver_history
)
WHERE entity NOTNULL
"""
