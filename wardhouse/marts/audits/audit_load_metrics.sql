-- The rows of every poll, split into repeated, inserted, modified and unchanged ones.
WITH delivered (table_name, record, polled_at, state) AS (
    SELECT 'patient_records', json_array(patient_id), polled_at, json_array(*COLUMNS(* EXCLUDE (polled_at)))
    FROM patient_records
    UNION ALL
    SELECT 'admissions', json_array(patient_id, admission_id), polled_at, json_array(*COLUMNS(* EXCLUDE (polled_at)))
    FROM admissions
    UNION ALL
    SELECT 'service_orders', json_array(order_id), polled_at, json_array(*COLUMNS(* EXCLUDE (polled_at)))
    FROM service_orders
    UNION ALL
    SELECT
        'lab_requests', json_array(form_number, obj_id, order_no), polled_at,
        json_array(*COLUMNS(* EXCLUDE (polled_at)))
    FROM lab_requests
    UNION ALL
    SELECT 'billing_transactions', json_array(transaction_id), polled_at, json_array(*COLUMNS(* EXCLUDE (polled_at)))
    FROM billing_transactions
),
polls AS (
    SELECT *, lag(state) OVER (PARTITION BY table_name, record ORDER BY polled_at) AS previous
    FROM (SELECT table_name, record, polled_at, state::VARCHAR AS state, count(*) AS copies FROM delivered GROUP BY ALL)
)
SELECT
    table_name, polled_at,
    sum(copies)::BIGINT AS source_rows,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (previous IS NULL) AS inserted,
    count(*) FILTER (previous <> state) AS modified,
    count(*) FILTER (previous = state) AS unchanged
FROM polls
GROUP BY ALL
