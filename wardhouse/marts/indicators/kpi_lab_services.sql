-- Laboratory orders per day and service name, with each day's sum.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
counts AS (
    SELECT ordered_at::DATE AS txn_date, coalesce(obj_name, '-') AS service_name, count(*) AS total
    FROM latest_orders JOIN org_units u USING (org_id) LEFT JOIN catalog_objects USING (obj_id)
    WHERE u.kind = 'lab' AND status IN ('new', 'normal') AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(total) OVER (PARTITION BY txn_date)::BIGINT AS day_total, 0 AS is_sent FROM counts
