-- Real patients' laboratory request lines, with their test and their three units.
WITH requests AS (SELECT DISTINCT ON (form_number, obj_id, order_no) * FROM lab_requests ORDER BY polled_at DESC),
encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC)
SELECT
    form_number, obj_id, order_no, patient_id, admission_id, p.medical_no, e.admitted_at, r.status, r.order_id,
    c.obj_name,
    nullif(c.standard_code, '') AS standard_code,
    trim(r.diagnosis, ' ') AS diagnosis,
    (SELECT org_name FROM org_units u WHERE u.org_id = r.org_id) AS org_name,
    (SELECT org_name FROM org_units u WHERE u.org_id = r.dest_org_id) AS dest_org_name,
    (SELECT org_name FROM org_units u WHERE u.org_id = r.approval_org_id) AS approval_org_name
FROM requests r
JOIN catalog_objects c USING (obj_id)
JOIN encounters e USING (patient_id, admission_id)
JOIN patients p USING (patient_id)
WHERE form_kind = 'lab' AND trim(obj_id, ' ') <> '' AND e.admitted_at IS NOT NULL
    AND p.medical_no IS NOT NULL AND p.is_test IS NOT TRUE
