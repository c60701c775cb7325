-- Approved pathology requests with the transactions of the first ledger that billed them.
WITH requests AS (SELECT DISTINCT ON (form_number, obj_id, order_no) * FROM lab_requests ORDER BY polled_at DESC),
latest_orders AS (SELECT DISTINCT ON (order_id) * FROM service_orders ORDER BY polled_at DESC),
transactions AS (SELECT DISTINCT ON (transaction_id) * FROM billing_transactions ORDER BY polled_at DESC),
form_types (form_kind, form_type) AS (
    VALUES
        ('his', 'Histopatologi'), ('htk', 'Histokimia'), ('imuno', 'Imunohistokimia'),
        ('patmol', 'Patologi Molekuler'), ('sito', 'Sitopatologi')
),
approved AS (
    SELECT form_number, obj_id, patient_id, admission_id, form_type, ehr_obj_id
    FROM requests JOIN form_types USING (form_kind) LEFT JOIN catalog_objects USING (obj_id)
    WHERE status = 'approved' AND trim(obj_id, ' ') <> ''
    QUALIFY order_no = min(order_no) OVER (PARTITION BY form_number, obj_id)
),
candidates AS (
    SELECT DISTINCT
        a.form_number, a.obj_id, t.transaction_id, t.billing_id, t.final_at,
        CASE
            WHEN t.ledger = 'his' AND o.paid = '1' AND o.obj_id = a.obj_id THEN 1
            WHEN t.ledger = 'ehr_insured' AND o.status <> 'nullified' AND o.obj_id = a.ehr_obj_id THEN 2
            WHEN t.ledger = 'ehr_self' AND o.status <> 'nullified' AND o.obj_id = a.ehr_obj_id THEN 3
        END AS tier
    FROM approved a JOIN latest_orders o USING (patient_id, admission_id) JOIN transactions t USING (billing_id)
),
best AS (FROM candidates QUALIFY tier = min(tier) OVER (PARTITION BY form_number, obj_id))
SELECT
    form_number, obj_id,
    coalesce(transaction_id, '0') AS transaction_id,
    patient_id, admission_id, form_type,
    if(tier = 1, obj_id, coalesce(ehr_obj_id, '-')) AS billed_obj_id,
    coalesce(billing_id, '0') AS billing_id,
    final_at
FROM approved LEFT JOIN best USING (form_number, obj_id)
