-- Per link between two tables: the records that name a parent, and those whose parent was never delivered.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
requests AS (SELECT DISTINCT ON (form_number, obj_id, order_no) * FROM lab_requests ORDER BY polled_at DESC),
transactions AS (SELECT DISTINCT ON (transaction_id) * FROM billing_transactions ORDER BY polled_at DESC),
named (child_table, parent_table, id) AS (
    SELECT 'admissions', 'patient_records', patient_id::VARCHAR FROM encounters
    UNION ALL SELECT 'admissions', 'org_units', org_id::VARCHAR FROM encounters
    UNION ALL SELECT 'appointments', 'patient_records', 'no. ' || medical_no FROM appointments
        WHERE trim(medical_no, ' ') <> ''
    UNION ALL SELECT 'service_orders', 'admissions', patient_id || '/' || nullif(admission_id, 0) FROM latest_orders
    UNION ALL SELECT 'service_orders', 'catalog_objects', obj_id FROM latest_orders WHERE trim(obj_id, ' ') <> ''
    UNION ALL SELECT 'prescriptions', 'admissions', patient_id || '/' || nullif(admission_id, 0) FROM prescriptions
    UNION ALL SELECT 'lab_requests', 'admissions', patient_id || '/' || nullif(admission_id, 0) FROM requests
    UNION ALL SELECT 'billing_transactions', 'admissions', patient_id || '/' || nullif(admission_id, 0)
        FROM transactions
),
delivered (parent_table, id, is_found) AS (
    SELECT 'patient_records', unnest([patient_id::VARCHAR, 'no. ' || medical_no]), true FROM patient_records
    UNION SELECT 'org_units', org_id::VARCHAR, true FROM org_units
    UNION SELECT 'catalog_objects', obj_id, true FROM catalog_objects
    UNION SELECT 'admissions', patient_id || '/' || admission_id, true FROM admissions
)
SELECT
    child_table, parent_table,
    count(id) AS linked_records,
    count(id) FILTER (is_found IS NULL) AS broken_records,
    count(DISTINCT id) FILTER (is_found IS NULL) AS missing_parents
FROM named LEFT JOIN delivered USING (parent_table, id)
GROUP BY ALL
