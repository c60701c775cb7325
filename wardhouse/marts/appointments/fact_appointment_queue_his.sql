-- Live HIS visits of real patients, each with its first same-day booking or else its own details.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
first_tickets AS (
    SELECT patient_id, admission_id, if(t.org_id = org_id AND t.status = 'finish', t.queue_no, NULL) AS ticket_no
    FROM (SELECT patient_id, admission_id, org_id, unnest(tickets) AS t FROM encounters)
    QUALIFY row_number() OVER (PARTITION BY patient_id, admission_id ORDER BY t.queued_at NULLS LAST, t.queue_id) = 1
)
SELECT
    patient_id, admission_id,
    coalesce(a.appointment_id, 0) AS appointment_id,
    if(a.appointment_id IS NULL, e.admitted_at, a.appointment_at) AS appointment_at,
    if(a.appointment_id IS NULL, e.doctor_id, a.doctor_id) AS doctor_id,
    if(a.appointment_id IS NULL, ticket_no, a.queue_no) AS queue_no,
    coalesce(a.booking_method, '-') AS booking_method,
    if(e.payplan_id = 71, 'JKN', 'Non JKN') AS patient_type
FROM encounters e
JOIN units USING (org_id)
LEFT JOIN patients p USING (patient_id)
LEFT JOIN first_tickets USING (patient_id, admission_id)
LEFT JOIN appointments a
    ON a.medical_no = e.medical_no AND a.org_id = e.org_id AND a.appointment_at::DATE = e.admitted_at::DATE
WHERE source_system = 2 AND e.status NOT IN ('nullified', 'cancelled') AND e.medical_no <> '' AND p.is_test IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY patient_id, admission_id ORDER BY a.created_at NULLS LAST, a.appointment_id) = 1
