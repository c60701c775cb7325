-- Each order with the version of its patient that was in force when it was placed.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
polls AS (
    SELECT DISTINCT * REPLACE (
        coalesce(gender, '') AS gender, coalesce(occupation, '-') AS occupation, trim(postcode, ' ') AS postcode
    )
    FROM patient_records
),
changes AS (
    SELECT *, lag(polled_at) OVER timeline IS NULL AS is_new
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS state FROM polls)
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY polled_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
),
versions AS (
    SELECT
        patient_id, medical_no,
        row_number() OVER (ORDER BY polled_at, is_new, patient_id) AS patient_sk,
        polled_at AS scd_start,
        lead(polled_at) OVER (PARTITION BY patient_id ORDER BY polled_at) AS scd_end,
        (scd_end IS NULL)::INT AS scd_active
    FROM changes
)
SELECT order_id, o.patient_id, ordered_at, patient_sk, medical_no, scd_active
FROM latest_orders o
LEFT JOIN versions v
    ON v.patient_id = o.patient_id AND scd_start <= ordered_at AND ordered_at < coalesce(scd_end, 'infinity')
