-- Real patients' waits to be called, in whole minutes, per day and unit.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
waits AS (
    SELECT queued_at::DATE AS queue_date, org_id, greatest(date_sub('minute', queued_at, called_at), 0) AS minutes
    FROM (
        SELECT unnest(tickets, recursive := true)
        FROM encounters ANTI JOIN (FROM patients WHERE is_test) USING (patient_id)
    )
    WHERE queued_at IS NOT NULL AND called_at IS NOT NULL
)
SELECT
    queue_date, org_id,
    count(*) AS called,
    list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes,
    list(minutes ORDER BY minutes)[(count(*) * 9 + 9) // 10] AS p90_minutes,
    max(minutes) AS longest_minutes
FROM waits
GROUP BY 1, 2
