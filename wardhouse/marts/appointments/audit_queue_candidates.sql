-- The competing tickets, bookings and registrations of EHR visits, ranked three ways.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
visits AS (
    SELECT e.* FROM encounters e JOIN org_units USING (org_id)
    WHERE admitted_at IS NOT NULL AND status NOT IN ('nullified', 'cancelled')
        AND (org_id IN (687, 1872, 2418) OR parent_id IN (687, 1872, 2418)) IS NOT TRUE
),
own_tickets AS (
    SELECT patient_id, admission_id, t.queue_id, t.queue_no
    FROM (SELECT *, unnest(tickets) AS t FROM visits) WHERE t.org_id = org_id
)
SELECT
    patient_id, admission_id, coalesce(appointment_id, 0) AS appointment_id, queue_id,
    if(v.payplan_id = 71, 'JKN', 'Non JKN') AS patient_type,
    (dense_rank() OVER (encounter ORDER BY t.queue_no NULLS FIRST))::INT AS ticket_rank,
    (dense_rank() OVER (encounter ORDER BY a.created_at NULLS FIRST))::INT AS booking_rank,
    (dense_rank() OVER (registration ORDER BY admission_id DESC))::INT AS admission_rank,
    ticket_rank = 1 AND booking_rank = 1 AND admission_rank = 1 AS is_chosen
FROM visits v
LEFT JOIN own_tickets t USING (patient_id, admission_id)
LEFT JOIN appointments a
    ON a.status = 'normal' AND a.medical_no = v.medical_no AND a.org_id = v.org_id
    AND a.appointment_at::DATE = v.admitted_at::DATE
WINDOW encounter AS (PARTITION BY patient_id, admission_id), registration AS (PARTITION BY patient_id, admitted_at)
QUALIFY count(*) OVER registration > 1
