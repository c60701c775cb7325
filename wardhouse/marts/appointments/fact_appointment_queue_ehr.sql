-- Live EHR visits with their earliest same-day bookings, queue numbers and eligibility letters.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
visits AS (
    SELECT e.*, u.poli_code
    FROM encounters e JOIN units u USING (org_id)
    WHERE source_system = 1 AND status NOT IN ('nullified', 'cancelled') AND admitted_at IS NOT NULL
    QUALIFY admission_id = max(admission_id) OVER (PARTITION BY patient_id, admitted_at)
),
lowest_tickets AS (
    SELECT patient_id, admission_id, first(t.queue_no ORDER BY t.queue_no NULLS FIRST) AS ticket_no
    FROM (SELECT *, unnest(tickets) AS t FROM visits)
    WHERE t.org_id = org_id
    GROUP BY ALL
),
last_letters AS (
    SELECT patient_id, admission_id, first(l.sep_no ORDER BY l.sent_at DESC, l.sep_no DESC NULLS LAST) AS sep_no
    FROM (SELECT *, unnest(letters) AS l FROM visits)
    WHERE l.sent_at::DATE = admitted_at::DATE
    GROUP BY ALL
)
SELECT
    patient_id, admission_id,
    coalesce(a.appointment_id, 0) AS appointment_id,
    patient_id || '-' || admission_id AS booking_code,
    if(v.payplan_id = 71, 'JKN', 'Non JKN') AS patient_type,
    coalesce(poli_code, '-') AS poli_code,
    coalesce(if(a.appointment_id IS NULL OR a.queue_no = 0, ticket_no, a.queue_no), 0) AS queue_no,
    coalesce(sep_no, '-') AS sep_no
FROM visits v
LEFT JOIN lowest_tickets USING (patient_id, admission_id)
LEFT JOIN last_letters USING (patient_id, admission_id)
LEFT JOIN (FROM appointments WHERE status = 'normal') a
    ON a.medical_no = v.medical_no AND a.org_id = v.org_id AND a.appointment_at::DATE = v.admitted_at::DATE
QUALIFY rank() OVER (PARTITION BY patient_id, admission_id ORDER BY a.created_at NULLS FIRST) = 1
