-- Workload, duration, handlers and registration type of each timed prescription.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
workload AS (
    SELECT
        prescription_id,
        count(*) FILTER (trim(l.drug_id, ' ') <> 'RACIKAN') AS plain,
        sum(try_cast(regexp_extract(l.quantity, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(37, 11)))
            FILTER (trim(l.drug_id, ' ') = 'RACIKAN') AS compounded
    FROM (SELECT prescription_id, unnest(prescribed) AS l FROM prescriptions)
    WHERE l.status = 'normal'
    GROUP BY 1
),
logins AS (SELECT DISTINCT ON (user_id) user_id, employee_name FROM staff ORDER BY employee_id),
booked AS (
    SELECT DISTINCT patient_id, admission_id, 'ONLINE' AS registration
    FROM encounters e
    JOIN appointments a
        ON a.medical_no = e.medical_no AND a.org_id = e.org_id AND a.appointment_at::DATE = e.admitted_at::DATE
    WHERE a.status = 'normal'
)
SELECT
    prescription_id,
    coalesce(plain, 0) AS plain_items,
    coalesce(compounded, 0)::DECIMAL(30, 4) AS compounded_qty,
    if(timing.finished_at < timing.dispensed_at, 0, date_sub('second', timing.dispensed_at, timing.finished_at))
        AS turnaround_seconds,
    if(year(timing.checked_at) = 1000, NULL, timing.checked_at) AS checked_at,
    coalesce((SELECT employee_name FROM logins WHERE user_id = timing.dispensed_by), '-') AS dispensed_name,
    coalesce((SELECT employee_name FROM logins WHERE user_id = timing.prepared_by), '-') AS prepared_name,
    coalesce((SELECT employee_name FROM logins WHERE user_id = timing.checked_by), '-') AS checked_name,
    coalesce((SELECT employee_name FROM logins WHERE user_id = timing.finished_by), '-') AS finished_name,
    coalesce((SELECT employee_name FROM logins WHERE user_id = timing.given_by), '-') AS given_name,
    coalesce(registration, 'OFFLINE') AS registration
FROM prescriptions LEFT JOIN workload USING (prescription_id) LEFT JOIN booked USING (patient_id, admission_id)
WHERE timing IS NOT NULL
