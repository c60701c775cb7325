SELECT 'patient_records' AS table_name, count(DISTINCT patient_id) AS records, max(polled_at) AS last_active_at
FROM patient_records
UNION ALL SELECT 'admissions', count(DISTINCT (patient_id, admission_id)), max(polled_at) FROM admissions
UNION ALL SELECT 'service_orders', count(DISTINCT order_id), max(polled_at) FROM service_orders
UNION ALL SELECT 'lab_requests', count(DISTINCT (form_number, obj_id, order_no)), max(polled_at) FROM lab_requests
UNION ALL SELECT 'billing_transactions', count(DISTINCT transaction_id), max(polled_at) FROM billing_transactions
UNION ALL SELECT 'unit_records', count(DISTINCT org_id), max(polled_at) FROM unit_records
UNION ALL SELECT 'observations', count(DISTINCT obs_id), max(observed_at) FROM observations
UNION ALL SELECT 'prescriptions', count(*), max(greatest(
    created_at, list_max([dispense.dispensed_at FOR dispense IN dispenses]), timing.finished_at, timing.given_at
)) FROM prescriptions
