-- Distinct emergency patients per day.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC)
SELECT admitted_at::DATE AS txn_date, count(DISTINCT patient_id) AS total, 0 AS is_sent
FROM encounters JOIN org_units USING (org_id)
WHERE kind = 'emergency' AND status NOT IN ('cancelled', 'nullified') AND admitted_at IS NOT NULL
GROUP BY ALL
