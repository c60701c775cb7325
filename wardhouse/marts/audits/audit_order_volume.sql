-- Orders per day of creation and system, as logged on 1 April 2024.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC)
SELECT
    created_at::DATE AS created_date,
    if(order_id LIKE '00%', 1, 2) AS source_system,
    DATE '2024-04-01' AS extract_date,
    count(*) AS row_total
FROM latest_orders
GROUP BY ALL
