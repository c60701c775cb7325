-- Each request line with its first approval, its standing results and its billing.
WITH lines AS (
    SELECT *, min(polled_at) FILTER (status = 'approved') OVER line AS approved_at
    FROM lab_requests
    WINDOW line AS (PARTITION BY form_number, obj_id, order_no)
    QUALIFY row_number() OVER (line ORDER BY polled_at DESC) = 1
),
corrected AS (
    SELECT DISTINCT ON (patient_id, admission_id, lab_ref, obj_id)
        *, regexp_extract(order_ref, '^[^^]*(\^[^^]*)?') AS lab_ref
    FROM observations
    WHERE feed = 'lab'
    ORDER BY obs_id DESC
),
results AS (
    SELECT patient_id, admission_id, lab_ref, count(*) AS standing, max(observed_at) AS resulted_at
    FROM corrected WHERE status <> 'nullified' GROUP BY ALL
),
billed AS (
    SELECT order_id, min(final_at) AS billed_at
    FROM (SELECT DISTINCT ON (order_id) order_id, billing_id FROM service_orders ORDER BY polled_at DESC)
    JOIN (SELECT DISTINCT ON (transaction_id) * FROM billing_transactions ORDER BY polled_at DESC) USING (billing_id)
    WHERE status = 'normal' AND bill_status = 'final' AND billing_id <> ''
    GROUP BY ALL
)
SELECT
    form_number, obj_id, order_no, form_kind, status, created_at AS requested_at, approved_at,
    coalesce(standing, 0) AS result_count, resulted_at,
    if(resulted_at < created_at, 0, date_sub('second', created_at, resulted_at)) AS turnaround_seconds, billed_at
FROM lines LEFT JOIN results USING (patient_id, admission_id, lab_ref) LEFT JOIN billed USING (order_id)
