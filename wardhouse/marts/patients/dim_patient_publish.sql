-- The published patient versions, with what publishing the polls since 1 March did to each.
WITH polls AS (
    SELECT DISTINCT * REPLACE (
        coalesce(gender, '') AS gender, coalesce(occupation, '-') AS occupation, trim(postcode, ' ') AS postcode
    )
    FROM patient_records
),
states AS (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS state FROM polls),
versions AS (
    SELECT *, lag(polled_at) OVER timeline IS NULL AS is_new
    FROM states
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY polled_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
)
SELECT
    patient_id,
    polled_at AS scd_start,
    row_number() OVER (ORDER BY polled_at, is_new, patient_id) AS patient_sk,
    medical_no,
    CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') THEN try_cast(birth_date AS DATE) END AS birth_date,
    lead(polled_at) OVER (PARTITION BY patient_id ORDER BY polled_at) AS scd_end,
    (scd_end IS NULL)::INT AS scd_active,
    CASE
        WHEN polled_at >= '2024-03-01' THEN 'inserted'
        WHEN scd_end >= '2024-03-01' THEN 'modified'
        ELSE 'unchanged'
    END AS change_type
FROM versions
