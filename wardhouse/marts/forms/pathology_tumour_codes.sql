-- Real patients' pathology diagnoses, with tumour site and behaviour codes.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
answers AS (
    SELECT DISTINCT ON (order_ref, obj_id)
        order_ref, obj_id, patient_id, admission_id,
        is_long IS DISTINCT FROM '1' AS is_short,
        if(is_long = '1', long_value, obs_value) AS value
    FROM observations
    WHERE feed = 'form' AND panel_id = 905
    ORDER BY obs_id DESC
),
diagnoses AS (
    SELECT
        *,
        CASE
            WHEN is_short THEN value
            WHEN (picked ->> 'diag_code') LIKE 'NONE%' THEN picked ->> 'diag_naratif'
            ELSE replace((picked ->> 'diag_name') || ' ' || (picked ->> 'diag_code'), 'NONE_0', '')
        END AS diagnosis
    FROM (SELECT *, try_cast(value AS JSON) AS picked FROM answers WHERE obj_id IN ('68724', '68725'))
)
SELECT
    order_ref, obj_id, patient_id, p.medical_no, diagnosis,
    if(obj_id = '68724' AND regexp_matches(diagnosis, 'C\d'), regexp_extract(diagnosis, 'C\d+\.?\d*'), '-')
        AS topography,
    if(obj_id = '68725' AND contains(diagnosis, '/'), diagnosis[strpos(diagnosis, '/') + 1:], '-') AS behaviour
FROM diagnoses LEFT JOIN patients p USING (patient_id)
WHERE p.is_test IS NOT TRUE
