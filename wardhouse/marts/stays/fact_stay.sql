-- Whether each real patient's encounter had a placement in a census location.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
patients AS (SELECT DISTINCT ON (patient_id) * FROM patient_records ORDER BY polled_at DESC),
units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
census_locations AS (FROM (SELECT org_id, unnest(locations, recursive := true) FROM org_units) WHERE census = '1'),
stayed AS (
    SELECT DISTINCT e.patient_id, e.admission_id
    FROM (SELECT *, unnest(stays) AS s FROM encounters) e
    JOIN units u ON u.org_id = e.org_id
    JOIN census_locations c ON c.org_id = s.org_id AND c.location_id = s.location_id
    WHERE s.status <> 'nullified' AND (u.source_system = 2 OR s.status <> 'reserved' AND s.org_id <> 104)
)
SELECT
    e.patient_id, e.admission_id, u.source_system, e.medical_no, e.admitted_at,
    if(stayed.patient_id IS NULL, 'n', 'y') AS stay_ind,
    CASE e.admission_type WHEN 'inpatient' THEN 'y' WHEN 'outpatient' THEN 'n' END AS admission_stay_ind
FROM encounters e
JOIN units u ON u.org_id = e.org_id
LEFT JOIN stayed ON stayed.patient_id = e.patient_id AND stayed.admission_id = e.admission_id
LEFT JOIN patients p ON p.patient_id = e.patient_id
WHERE p.is_test IS NOT TRUE
