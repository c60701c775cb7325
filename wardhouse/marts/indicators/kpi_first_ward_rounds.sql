-- Encounters per day of their first ward visit.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
first_visits AS (
    SELECT min(ordered_at) AS first_at
    FROM latest_orders JOIN catalog_objects USING (obj_id)
    WHERE obj_name ILIKE '%visit%' AND obj_name NOT ILIKE '%konsul%' AND status IN ('new', 'normal')
        AND ordered_at IS NOT NULL AND patient_id IS NOT NULL AND admission_id IS NOT NULL
    GROUP BY patient_id, admission_id
)
SELECT first_at::DATE AS txn_date, count(*) AS total, 0 AS is_sent FROM first_visits GROUP BY ALL
