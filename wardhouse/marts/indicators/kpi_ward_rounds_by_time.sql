-- Doctors' ward visits per day and time band.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC)
SELECT
    ordered_at::DATE AS txn_date,
    if(ordered_at::TIME < '10:00:00', 'before_10', if(ordered_at::TIME < '12:00:00', '10_to_12', 'after_12'))
        AS time_band,
    count(*) AS total,
    0 AS is_sent
FROM latest_orders JOIN catalog_objects USING (obj_id)
WHERE obj_name ILIKE '%visit%' AND obj_name NOT ILIKE '%konsul%'
    AND status IN ('new', 'normal') AND ordered_at IS NOT NULL
GROUP BY ALL
