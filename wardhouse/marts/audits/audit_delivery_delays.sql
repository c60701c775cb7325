-- Records per number of days between their creation and their first poll.
WITH first_polls (table_name, polled_at, created_at) AS (
    (SELECT DISTINCT ON (patient_id, admission_id) 'admissions', polled_at, admitted_at FROM admissions ORDER BY 2)
    UNION ALL
    (SELECT DISTINCT ON (order_id) 'service_orders', polled_at, created_at FROM service_orders ORDER BY 2)
    UNION ALL
    (
        SELECT DISTINCT ON (form_number, obj_id, order_no) 'lab_requests', polled_at, created_at
        FROM lab_requests
        ORDER BY 2
    )
),
delays AS (
    SELECT table_name, (polled_at::DATE - created_at::DATE)::INT AS days_late, count(*) AS records
    FROM first_polls
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT coalesce(sum(records), 0)::BIGINT
        FROM delays later
        WHERE later.table_name = delays.table_name AND later.days_late > delays.days_late
    ) AS later_records
FROM delays
