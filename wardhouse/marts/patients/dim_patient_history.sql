-- Every version of every patient, numbered by start, changed before new, and patient.
WITH polls AS (
    SELECT DISTINCT
        * REPLACE (
            coalesce(gender, '') AS gender,
            coalesce(occupation, '-') AS occupation,
            trim(postcode, ' ') AS postcode,
            coalesce(employee_id, 0) AS employee_id
        ),
        (p.employee_id IS NOT NULL)::INT AS is_employee
    FROM patient_records p
),
states AS (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS state FROM polls),
versions AS (
    SELECT *, lag(polled_at) OVER timeline IS NULL AS is_new
    FROM states
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY polled_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT
    row_number() OVER (ORDER BY polled_at, is_new, patient_id) AS patient_sk,
    patient_id, medical_no, patient_name, gender, national_id, phone, address, postcode, occupation,
    employee_id, is_employee, status,
    polled_at AS scd_start,
    lead(polled_at) OVER (PARTITION BY patient_id ORDER BY polled_at) AS scd_end,
    (scd_end IS NULL)::INT AS scd_active
FROM versions
