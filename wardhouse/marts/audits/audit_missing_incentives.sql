-- The paid HIS orders without any line in the incentive mart.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC)
SELECT order_id, patient_id, billing_id, ordered_at
FROM latest_orders
WHERE order_id NOT LIKE '00%' AND paid = '1' AND coalesce(len(mart_lines), 0) = 0
