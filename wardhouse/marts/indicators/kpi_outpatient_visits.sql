-- Outpatient visits per day and clinic, with each day's sum.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
counts AS (
    SELECT admitted_at::DATE AS txn_date, coalesce(org_name, '-') AS clinic_name, count(*) AS total
    FROM encounters JOIN org_units USING (org_id)
    WHERE kind = 'clinic' AND admission_type = 'outpatient' AND status NOT IN ('cancelled', 'nullified')
        AND admitted_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(total) OVER (PARTITION BY txn_date)::BIGINT AS day_total, 0 AS is_sent FROM counts
