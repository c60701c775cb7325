-- The last version of each requested laboratory result of a real patient.
WITH requests AS (SELECT DISTINCT ON (form_number, obj_id, order_no) * FROM lab_requests ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
results AS (
    SELECT
        *,
        parts[1] AS lab_no,
        coalesce(parts[2], parts[1]) AS test_code,
        parts[-1] AS test_name,
        array_to_string(parts[1:2], '^') AS lab_ref
    FROM (SELECT *, split(order_ref, '^') AS parts FROM observations WHERE feed = 'lab')
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admission_id, lab_no, test_code, test_name, obj_id ORDER BY obs_id DESC
    ) = 1
),
requested AS (SELECT patient_id, admission_id, lab_ref, min(created_at) AS requested_at FROM requests GROUP BY ALL)
SELECT
    patient_id, admission_id, lab_no, test_code, test_name, obj_id, obs_id, p.medical_no, requested_at,
    obs_value, obs_unit, abnormal_flag, observed_at
FROM results JOIN requested USING (patient_id, admission_id, lab_ref) LEFT JOIN patients p USING (patient_id)
WHERE p.is_test IS NOT TRUE
