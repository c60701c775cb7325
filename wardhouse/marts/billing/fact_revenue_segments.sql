-- The transactions on final bills, each in the first revenue segment that fits.
WITH transactions AS (SELECT DISTINCT ON (transaction_id) * FROM billing_transactions ORDER BY polled_at DESC),
encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
segmented AS (
    SELECT
        transaction_id, billing_id, e.admission_type AS patient_type, amount, final_at,
        CASE
            WHEN ledger = 'his' AND t.payplan_id = 17 AND company_id = 0 THEN ['perusahaan', 'reguler', 'penunjang']
            WHEN coalesce(e.admission_type, '') NOT IN ('outpatient', 'inpatient') THEN NULL
            WHEN ledger = 'ehr_self' AND t.payplan_id = 8 THEN ['umum', 'reguler']
            WHEN ledger = 'ehr_insured' AND t.payplan_id = 71 THEN ['jkn', 'reguler']
            WHEN ledger = 'ehr_insured' AND t.payplan_id <> 8
                THEN [if(t.payplan_id IN (10, 11, 35), 'asuransi', 'perusahaan'), 'reguler']
            WHEN ledger = 'his' AND t.payplan_id = 17 AND payer_kind IN ('payor1_pay', 'payor2_pay', 'payor3_pay')
                AND company_id <> 0 AND company_type IS NOT NULL
                THEN [if(lower(company_type) = 'asuransi', 'asuransi', 'perusahaan'), 'eksekutif']
            WHEN ledger = 'his' AND t.payplan_id = 8 AND payer_kind = 'patient_pay' THEN ['umum', 'eksekutif']
        END AS segment
    FROM transactions t LEFT JOIN encounters e USING (patient_id, admission_id)
    WHERE t.status = 'normal' AND bill_status = 'final'
)
SELECT
    transaction_id, billing_id, patient_type,
    segment[1] AS payer_group,
    segment[2] AS service_class,
    coalesce(segment[3], 'pelayanan') AS revenue_type,
    amount, final_at
FROM segmented
WHERE segment IS NOT NULL
