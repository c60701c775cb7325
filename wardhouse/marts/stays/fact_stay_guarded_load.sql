-- EHR stay flags after loading one poll at a time, ignoring polls that would undo a stay.
WITH RECURSIVE units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
census_locations AS (FROM (SELECT org_id, unnest(locations, recursive := true) FROM org_units) WHERE census = '1'),
polls AS (
    SELECT
        patient_id, admission_id, polled_at, medical_no, admitted_at,
        EXISTS (
            SELECT 1
            FROM (SELECT unnest(a.stays) AS s)
            JOIN census_locations c ON c.org_id = s.org_id AND c.location_id = s.location_id
            WHERE s.org_id <> 104 AND s.status NOT IN ('nullified', 'reserved')
        ) AS stayed,
        row_number() OVER (PARTITION BY patient_id, admission_id ORDER BY polled_at) AS step
    FROM (SELECT DISTINCT * FROM admissions) a JOIN units USING (org_id)
    WHERE source_system = 1
),
loaded AS (
    SELECT patient_id, admission_id, step, p AS kept, 0::BIGINT AS ignored_polls FROM polls p WHERE step = 1
    UNION ALL
    SELECT patient_id, admission_id, step, if(ignored, kept, poll), ignored_polls + ignored::INT
    FROM (
        SELECT
            p.patient_id, p.admission_id, p.step, p AS poll, kept, ignored_polls,
            kept.stayed AND NOT p.stayed
                AND kept.medical_no IS NOT DISTINCT FROM p.medical_no
                AND kept.admitted_at IS NOT DISTINCT FROM p.admitted_at AS ignored
        FROM loaded l
        JOIN polls p ON p.patient_id = l.patient_id AND p.admission_id = l.admission_id AND p.step = l.step + 1
    )
)
SELECT
    patient_id, admission_id, kept.medical_no, kept.admitted_at,
    if(kept.stayed, 'y', 'n') AS stay_ind,
    kept.polled_at AS accepted_at,
    ignored_polls
FROM loaded
QUALIFY step = max(step) OVER (PARTITION BY patient_id, admission_id)
