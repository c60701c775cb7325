-- Distinct patients per day and payer class.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC)
SELECT
    admitted_at::DATE AS txn_date,
    if(payplan_id = 71, 'BPJS', 'Non BPJS') AS payer_class,
    count(DISTINCT patient_id) AS total,
    0 AS is_sent
FROM encounters
WHERE status NOT IN ('cancelled', 'nullified') AND admitted_at IS NOT NULL
GROUP BY ALL
