-- The practice hours and quota reported for each outpatient visit.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
visits AS (
    SELECT
        e.patient_id, e.admission_id, e.admitted_at, e.payplan_id, a.appointment_id, a.appointment_at, a.slot,
        CASE
            WHEN a.appointment_id IS NULL THEN 'walk-in'
            WHEN a.booking_method = 'online' THEN 'slot'
            WHEN a.booking_method IN ('langsung', 'rawat_inap') THEN if(a.slot.start_at IS NULL, 'booked', 'slot')
            ELSE 'other'
        END AS basis
    FROM encounters e
    LEFT JOIN (FROM appointments WHERE status = 'normal') a
        ON a.medical_no = e.medical_no AND a.org_id = e.org_id AND a.appointment_at::DATE = e.admitted_at::DATE
    WHERE e.admission_type = 'outpatient'
    QUALIFY row_number() OVER (
        PARTITION BY e.patient_id, e.admission_id ORDER BY a.created_at NULLS FIRST, a.appointment_id
    ) = 1
)
SELECT
    patient_id, admission_id,
    coalesce(appointment_id, 0) AS appointment_id,
    CASE basis
        WHEN 'slot' THEN strftime(slot.start_at, '%H:%M:%S')
        ELSE strftime(if(basis = 'booked', appointment_at, admitted_at) + INTERVAL 30 MINUTE, '%H:00:00')
    END AS practice_start,
    CASE basis
        WHEN 'slot' THEN strftime(slot.end_at, '%H:%M:%S')
        ELSE strftime(if(basis = 'walk-in', admitted_at, appointment_at) + INTERVAL 2 HOUR, '%H:00:00')
    END AS practice_end,
    CASE
        WHEN basis = 'walk-in' THEN if(payplan_id = 71, 50, 0)
        ELSE if(slot.quota IS NULL OR payplan_id IS NULL, 0, slot.quota)
    END AS quota,
    CASE
        WHEN basis = 'walk-in' THEN if(payplan_id = 71, 5, 0)
        ELSE if(slot.quota IS NULL OR payplan_id IS NULL, 0, slot.quota - slot.used)
    END AS quota_left
FROM visits
