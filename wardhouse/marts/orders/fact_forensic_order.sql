-- The forensic unit's orders with their patient, admission and service.
WITH latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC)
SELECT
    order_id, patient_id, admission_id, p.medical_no, e.admitted_at, ordered_at, org_name, obj_id, obj_name,
    o.status, paid
FROM (FROM latest_orders WHERE org_id = 429) o
LEFT JOIN org_units USING (org_id)
LEFT JOIN catalog_objects USING (obj_id)
LEFT JOIN patients p USING (patient_id)
LEFT JOIN encounters e USING (patient_id, admission_id)
