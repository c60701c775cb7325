-- Real patients' queue tickets, with their unit and the surrogate key of the patient's active version.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
polls AS (
    SELECT DISTINCT * REPLACE (
        coalesce(gender, '') AS gender, coalesce(occupation, '-') AS occupation, trim(postcode, ' ') AS postcode
    )
    FROM patient_records
),
versions AS (
    SELECT *, lag(polled_at) OVER timeline IS NULL AS is_new
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS state FROM polls)
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY polled_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
),
active AS (
    SELECT patient_id, medical_no, is_test, row_number() OVER (ORDER BY polled_at, is_new, patient_id) AS patient_sk
    FROM versions
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY patient_id)
)
SELECT
    patient_id, admission_id, queue_id, patient_sk, medical_no, org_id, org_name, parent_id, queue_no, status,
    queued_at, called_at, nurse_start_at, nurse_stop_at, analyst_start_at, analyst_stop_at
FROM (SELECT patient_id, admission_id, unnest(tickets, recursive := true) FROM encounters)
JOIN active USING (patient_id)
LEFT JOIN org_units USING (org_id)
WHERE medical_no IS NOT NULL AND is_test IS NOT TRUE
