-- The orders created, updated or nullified within their windows before 1 April 2024.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC)
SELECT
    order_id, status, created_at, updated_at, nullified_at,
    (created_at::DATE IN ('2024-03-30', '2024-03-31')) IS TRUE AS by_created,
    (updated_at::DATE IN ('2024-03-30', '2024-03-31')) IS TRUE AS by_updated,
    (nullified_at::DATE IN ('2024-03-31', '2024-04-01')) IS TRUE AS by_nullified
FROM latest_orders
WHERE by_created OR by_updated OR by_nullified
