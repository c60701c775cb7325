-- Time in census locations per live EHR encounter, and whether that makes it a stay.
WITH encounters AS (SELECT DISTINCT ON (patient_id, admission_id) * FROM admissions ORDER BY polled_at DESC),
units AS (
    SELECT org_id, poli_code, if(list_has_any([org_id, parent_id], [687, 1872, 2418]), 2, 1) AS source_system
    FROM org_units
),
census_locations AS (FROM (SELECT org_id, unnest(locations, recursive := true) FROM org_units) WHERE census = '1'),
timed AS (
    SELECT
        patient_id, admission_id,
        sum(greatest(date_sub('second', s.start_at, s.stop_at), 0)) AS seconds,
        bool_or(s.org_id <> 104) AS on_ward
    FROM (SELECT patient_id, admission_id, unnest(stays) AS s FROM encounters)
    JOIN census_locations c ON c.org_id = s.org_id AND c.location_id = s.location_id
    WHERE s.status NOT IN ('nullified', 'reserved')
    GROUP BY ALL
)
SELECT
    patient_id, admission_id,
    coalesce(seconds, 0)::BIGINT AS stay_seconds,
    printf('%02d:%02d:%02d', stay_seconds // 3600, stay_seconds // 60 % 60, stay_seconds % 60) AS stay_hours,
    if(on_ward OR seconds >= 28800, 'y', 'n') AS stay_ind
FROM encounters JOIN units USING (org_id) LEFT JOIN timed USING (patient_id, admission_id)
WHERE source_system = 1 AND status NOT IN ('cancelled', 'nullified')
