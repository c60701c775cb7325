-- How far the collection of each real patient's corporate HIS transaction has come.
WITH transactions AS (SELECT DISTINCT ON (transaction_id) * FROM billing_transactions ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC)
SELECT
    transaction_id, company_id, p.patient_name, p.medical_no, e.admitted_at, final_at,
    if(payment_id IS NULL, if(invoice_id IS NULL, 'Belum ada invoice', 'Sudah Ditagihkan'), 'Sudah Dibayarkan')
        AS invoice_status
FROM transactions t JOIN patients p USING (patient_id) LEFT JOIN encounters e USING (patient_id, admission_id)
WHERE ledger = 'his' AND t.payplan_id = 17 AND p.medical_no IS NOT NULL AND p.is_test IS NOT TRUE
