-- Request lines after loading one poll at a time, skipping polls that name another order.
WITH RECURSIVE polls AS (
    SELECT *, row_number() OVER (PARTITION BY form_number, obj_id, order_no ORDER BY polled_at) AS step
    FROM (SELECT DISTINCT form_number, obj_id, order_no, polled_at, status, order_id FROM lab_requests)
),
loaded AS (
    SELECT form_number, obj_id, order_no, step, p AS kept, 0::BIGINT AS skipped_polls FROM polls p WHERE step = 1
    UNION ALL
    SELECT form_number, obj_id, order_no, step, if(skipped, kept, poll), skipped_polls + skipped::INT
    FROM (
        SELECT
            p.form_number, p.obj_id, p.order_no, p.step, p AS poll, kept, skipped_polls,
            kept.status IS DISTINCT FROM 'new' AND kept.order_id IS DISTINCT FROM p.order_id AS skipped
        FROM loaded l
        JOIN polls p
            ON p.form_number = l.form_number AND p.obj_id = l.obj_id AND p.order_no = l.order_no AND p.step = l.step + 1
    )
)
SELECT form_number, obj_id, order_no, kept.status, kept.order_id, kept.polled_at AS accepted_at, skipped_polls
FROM loaded
QUALIFY step = max(step) OVER (PARTITION BY form_number, obj_id, order_no)
