-- Tariff and discount per order role; role 0 for an order without roles.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
roles AS (SELECT order_id, unnest(order_roles) AS r FROM latest_orders)
SELECT
    order_id,
    coalesce(r.role_no, 0) AS role_no,
    if(order_id LIKE '00%', 1, 2) AS source_system,
    nullif(r.role_obj_id, '') AS role_obj_id,
    coalesce(r.tariff, 0) AS role_tariff,
    coalesce(r.discount, 0) AS discount,
    ordered_at, created_at
FROM latest_orders LEFT JOIN roles USING (order_id)
