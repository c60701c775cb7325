-- Each order as last changed, with the times of its first poll and of its last real change.
WITH polls AS (SELECT DISTINCT *, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS state FROM service_orders),
changes AS (FROM polls QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY polled_at))
SELECT
    order_id, payplan_id, tariff, ordered_at, status, paid, billing_id,
    min(polled_at) OVER (PARTITION BY order_id) AS insert_stamp,
    nullif(polled_at, insert_stamp) AS update_stamp
FROM changes
QUALIFY polled_at = max(polled_at) OVER (PARTITION BY order_id)
