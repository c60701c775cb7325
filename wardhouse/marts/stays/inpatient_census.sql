-- The uninsured inpatients at the end of each day of the first quarter of 2024.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day)
SELECT day AS report_date, patient_id, admission_id, medical_no, org_id, admitted_at
FROM encounters JOIN days ON admitted_at::DATE <= day
WHERE admission_type = 'inpatient' AND payplan_id <> 71
    AND (discharged_at IS NULL OR discharged_at::DATE > day OR admitted_at::DATE = day AND discharged_at::DATE = day)
