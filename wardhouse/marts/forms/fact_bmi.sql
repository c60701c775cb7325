-- The last recorded body mass index of each real patient's encounter.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
last_measurements AS (
    SELECT *, if(is_long = '1', long_value, obs_value) AS value
    FROM observations
    WHERE feed = 'form' AND obj_id IN ('41923', '42022') AND admission_id IS NOT NULL
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY patient_id, admission_id)
)
SELECT
    patient_id, admission_id, observed_at,
    max(order_ref) AS order_ref,
    max(value) FILTER (obj_id = '41923') AS bmi,
    max(status) FILTER (obj_id = '41923') AS bmi_status,
    max(value) FILTER (obj_id = '42022') AS bmi_detail,
    max(status) FILTER (obj_id = '42022') AS detail_status
FROM last_measurements
WHERE patient_id IN (SELECT patient_id FROM patients WHERE medical_no IS NOT NULL AND is_test IS NOT TRUE)
GROUP BY 1, 2, 3
