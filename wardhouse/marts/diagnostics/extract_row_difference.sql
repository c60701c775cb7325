-- Request rows polled since 1 March that equal no earlier row.
WITH earlier AS (FROM lab_requests WHERE polled_at < '2024-03-01')
SELECT
    form_number, obj_id, order_no, order_id, status,
    EXISTS (
        FROM earlier e
        WHERE e.form_number = r.form_number AND e.obj_id = r.obj_id AND e.order_no = r.order_no
            AND e.order_id IS NOT DISTINCT FROM r.order_id
    ) AS key_known
FROM lab_requests r
WHERE polled_at >= '2024-03-01' AND NOT EXISTS (
    FROM earlier e
    WHERE e.form_number = r.form_number AND e.obj_id = r.obj_id AND e.order_no = r.order_no
        AND e.order_id IS NOT DISTINCT FROM r.order_id AND e.status IS NOT DISTINCT FROM r.status
)
