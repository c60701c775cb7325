-- The record numbers that several patients hold.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC)
SELECT
    medical_no,
    count(*) AS patients,
    min(patient_id) AS lowest_patient_id,
    max(patient_id) AS highest_patient_id,
    (SELECT count(*) FROM appointments a WHERE a.medical_no = p.medical_no) AS appointments
FROM patients p
WHERE medical_no <> ''
GROUP BY medical_no
HAVING count(*) > 1
