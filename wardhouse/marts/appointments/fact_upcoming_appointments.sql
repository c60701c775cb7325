-- The live appointments of 1 and 2 April 2024, with identity, card and phone numbers.
WITH patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
holders AS (SELECT DISTINCT ON (medical_no) *, split(telecom, '|') AS phones FROM patients ORDER BY patient_id),
cards AS (
    SELECT patient_id, max(rtrim(card_no, ' ')) AS card_no
    FROM encounters
    WHERE payplan_id = 71 AND length(rtrim(card_no, ' ')) = 13
    GROUP BY 1
)
SELECT
    a.appointment_id, source_system, a.appointment_at,
    coalesce(h.patient_id, 0) AS patient_id,
    coalesce(a.national_id, if(source_system = 1, h.national_id, NULL), '-') AS national_id,
    coalesce(nullif(a.card_no, ''), if(source_system = 1, c.card_no, NULL), '-') AS card_no,
    coalesce(nullif(phones[-2], ''), phones[1], '-') AS phone
FROM appointments a
JOIN units USING (org_id)
LEFT JOIN holders h ON h.medical_no = a.medical_no
LEFT JOIN cards c ON c.patient_id = h.patient_id
WHERE a.appointment_at::DATE IN ('2024-04-01', '2024-04-02')
    AND a.medical_no <> ''
    AND a.status NOT IN ('cancelled', 'nullified')
    AND (source_system = 2 OR a.payplan_id = 71)
    AND h.is_test IS NOT TRUE
