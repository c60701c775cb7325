-- The latest state of the request lines first polled since 1 March.
SELECT form_number, obj_id, order_no, form_kind, patient_id, status, order_id, created_at, diagnosis
FROM lab_requests
QUALIFY min(polled_at) OVER (PARTITION BY form_number, obj_id, order_no) >= '2024-03-01'
    AND row_number() OVER (PARTITION BY form_number, obj_id, order_no ORDER BY polled_at DESC) = 1
