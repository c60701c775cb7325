-- Surgical and forensic orders per day.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC)
SELECT ordered_at::DATE AS txn_date, kind AS service_kind, count(*) AS total, 0 AS is_sent
FROM latest_orders JOIN org_units USING (org_id)
WHERE kind IN ('surgery', 'forensic') AND status IN ('new', 'normal') AND ordered_at IS NOT NULL
GROUP BY ALL
